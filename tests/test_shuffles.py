"""Overlapping AOIs multiply rows; nothing may be shuffled after that."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from hydrolens.operators import forecast as fc
from hydrolens.operators import imagery as im
from hydrolens.sources.pixel_archive import pixel_archive

BOX = "minx double, miny double, maxx double, maxy double"


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def _scenes(spark):
    rows = [(1, 1, 0.0, 0.0, 1.0, 1.0), (2, 1, 0.0, 0.0, 1.0, 1.0), (3, 7, 0.0, 0.0, 0.3, 0.3)]
    return spark.createDataFrame(rows, f"scene_id long, month int, {BOX}").select(
        "*", F.make_date(F.lit(2018), "month", F.lit(5)).cast("timestamp_ntz").alias("acquired_at"))


def _pixels(spark, rows):
    pixels = spark.createDataFrame(rows, "scene_id long, px int, py int, lon double, lat double, green double, nir double")
    return pixels.select("*", *(F.lit(0.5).alias(b) for b in im.BANDS if b not in ("green", "nir")))


def test_water_is_summed_up_per_place_before_aois_multiply_it(spark):
    # AOI 1 touches all footprints, AOI 2 none of scene 3's, which has a pixel outside its footprint
    bounds = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0), (2, 0.4, 0.4, 9.0, 1.0)], f"aoi_id long, {BOX}")
    seen = [(1, 0, 0, 0.5, 0.5, 0.9, 0.1), (1, 0, 0, 0.5, 0.5, 0.9, 0.1), (2, 0, 0, 0.5, 0.5, 0.1, 0.9), (3, 0, 0, 0.5, 0.5, 0.9, 0.1), (3, 1, 0, 0.6, 0.5, 0.9, 0.1)]
    found = im.water_occurrence(bounds, _scenes(spark), _pixels(spark, seen))
    assert {tuple(r) for r in found.collect()} == {(1, 0.5, 0.5, 3, 2, 2 / 3, 2), (1, 0.6, 0.5, 1, 1, 1.0, 1), (2, 0.5, 0.5, 2, 1, 0.5, 1)}
    assert "hashpartitioning(aoi_id" not in _plan(found)


def test_clipping_shuffles_pixels_once(spark):
    bounds = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0), (2, 0.4, 0.4, 9.0, 1.0)], f"aoi_id long, {BOX}")
    scenes = _scenes(spark)
    pixels = _pixels(spark, [(1, 0, 0, 0.5, 0.5, 0.9, 0.1), (3, 300, 0, 0.5, 0.5, 0.9, 0.1), (4, 0, 0, 0.5, 0.5, 0.9, 0.1)])
    clipped = im.clip_pixels(im.match_scenes(bounds, scenes), bounds, pixels, scenes=scenes)
    assert _plan(clipped).count("Exchange hashpartitioning") == 1
    assert {(r.aoi_id, r.scene_id) for r in clipped.collect()} == {(1, 1), (2, 1), (1, 3)}


def test_archived_pixels_are_shuffled_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scenes = _scenes(spark).select("*", *(F.lit("a").alias(c) for c in ("collection", "platform")), F.lit(None).cast("double").alias("cloud_cover"))
        landed = pixel_archive(_pixels(spark, [(1, 0, 0, 0.5, 0.5, 0.9, 0.1)] * 2 + [(4, 0, 0, 0.5, 0.5, 0.9, 0.1)]), scenes)
        assert landed.count() == 1
        assert _plan(landed).count("SortMergeJoin") == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_forecast_series_stay_where_the_cells_are(spark):
    steps = [(f"2018-0{m}-01", e, s, x, 0, float(s * (x + 1))) for m in (1, 2) for e in (0, 1) for s in (1, 2) for x in (0, 9)]
    cube = spark.createDataFrame(steps, "day string, member int, step_days int, ix int, iy int, tp double").withColumn("issue_date", F.to_date("day"))
    weights = spark.createDataFrame([(1, 0, 0, 1.0), (2, 0, 0, 1.0), (2, 9, 0, 3.0), (3, 9, 0, 0.5)], "aoi_id long, ix int, iy int, weight double")
    mean = fc.ensemble_mean(fc.daily_increments(fc.zonal_cumulative(cube, weights)))
    assert {(r.aoi_id, r.tp) for r in mean.collect()} == {(1, 1.0), (2, 7.75), (3, 10.0)} and mean.count() == 12
    plan = _plan(mean)
    assert "hashpartitioning(aoi_id, issue_date" not in plan and "hashpartitioning(issue_date" in plan


def test_many_pixels_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(im, "TASK_PIXELS", 1)
    spread = im.pixels_once(_pixels(spark, [(1, i, 0, 0.5, 0.5, 0.9, 0.1) for i in range(321)]), _scenes(spark))
    assert ", 321)" in _plan(spread)
