"""Odd uploads and posts are quarantined, and late, same-day or misplaced rows are kept. All rows
here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from hydrolens.operators import imagery as im
from hydrolens.plans import jobs
from tests.helpers import compare, data_dir, spark_rows


def test_pixels_outside_the_footprint_stay(spark):
    pairs = spark.createDataFrame([(1, 9)], "aoi_id long, scene_id long")
    bounds = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], "aoi_id long, minx double, miny double, maxx double, maxy double")
    pixels = spark.createDataFrame([(9, 0, 0, 0.1, 0.1), (9, 1, 0, 0.9, 0.9), (9, 1, 0, 0.9, 0.9), (9, 2, 0, 1.0, 0.5)], "scene_id long, px int, py int, lon double, lat double")
    pixels = pixels.select("*", *(F.lit(0.5).alias(b) for b in im.BANDS))
    for size in (0.01, 0.05, 3.0):
        assert {(r.px, r.py) for r in im.clip_pixels(pairs, bounds, pixels, size).collect()} == {(0, 0), (1, 0)}


def test_constellations_together_equal_each_alone(spark):
    root = data_dir("sf0.001")
    both = spark_rows(jobs.scene_water_pixels_by_constellation(spark, root, ["sentinel-2", "landsat-8"]))
    each = [r for c in ("sentinel-2", "landsat-8") for r in spark_rows(jobs.scene_water_pixels_by_constellation(spark, root, [c]))]
    assert both and compare(both, each, ["aoi_id", "scene_id"]) == []


def test_stored_baselines_give_the_same_events(spark):
    root = data_dir("sf0.001")
    targets = {r.aoi_id for r in jobs.target_aois(spark, root).collect()}
    stored = [r for r in spark_rows(jobs.precipitation_events_stored_baselines(spark, root)) if r["aoi_id"] in targets]
    fresh = [r for r in spark_rows(jobs.precipitation_events(spark, root)) if r["aoi_id"] in targets]
    for r in stored + fresh:
        r.pop("keyed_values")
    assert stored and compare(stored, fresh, ["aoi_id", "datetime"]) == []
