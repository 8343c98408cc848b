"""Writers, landing jobs, streams and the campaign launcher: reruns and restarts never lose or
repeat rows, and the streams end where the batch jobs do."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hydrolens.plans import campaign, jobs
from hydrolens.sources import ingest
from hydrolens.sources.tables import Tables
from hydrolens.streaming import jobs as st
from tests.helpers import compare, data_dir, duck, spark_rows


def test_rain_landing_replaces_a_year(spark, tmp_path):
    rain = spark.read.parquet(os.path.join(data_dir("odd"), "rain.parquet"))
    path = str(tmp_path / "rain")
    ingest.land_rain(rain, path)
    ingest.land_rain(rain.filter(F.year("date") == 2015), path)
    landed = spark.read.parquet(path)
    assert landed.count() == ingest.clean_rain_cube(rain).count()
    summary = {r.year: r for r in ingest.rain_summary(rain).collect()}
    assert sum(r.rows for r in summary.values()) == rain.count()
    assert sum(r.repeated_rows for r in summary.values()) == rain.count() - ingest.clean_rain_cube(rain).count()


def test_scene_landing_adds_new_rows_once(spark, tmp_path):
    scenes = spark.read.parquet(os.path.join(data_dir("odd"), "scenes.parquet"))
    path = str(tmp_path / "scenes")
    early = scenes.filter(F.col("ingested_at") < "2018-01-01")
    ingest.land_scenes(early, path)
    ingest.land_scenes(scenes, path)
    landed = spark.read.parquet(path)
    assert landed.count() == landed.select("scene_id").distinct().count() == ingest.clean_scene_catalogue(scenes).count()


def test_forecast_summary_counts(spark):
    root = data_dir("odd")
    fc = spark.read.parquet(os.path.join(root, "seasonal_forecast.parquet"))
    rows = ingest.forecast_summary(fc).collect()
    want = duck(root).execute(
        """SELECT count(*) FROM (SELECT issue_date, member, ix, iy FROM seasonal_forecast
           GROUP BY ALL HAVING bool_and(coalesce(tp = 0 AND NOT isnan(tp), false)))"""
    ).fetchall()[0][0]
    assert sum(r.all_zero_members for r in rows) == want
    nulls = duck(root).execute("SELECT count(*) FROM seasonal_forecast WHERE tp IS NULL OR isnan(tp)").fetchall()[0][0]
    assert sum(r.nulls for r in rows) == nulls


def _split_by(spark, df, order_col, n, folder):
    """Write a table as n files in ``order_col`` order, as they would arrive."""
    order = Window.orderBy(order_col, *[c for c in df.columns if c != order_col])
    ordered = df.withColumn("_rank", F.ntile(n).over(order))
    for i in range(1, n + 1):
        ordered.filter(F.col("_rank") == i).drop("_rank").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(1, n + 1)]


def _arrive(parts, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for p in parts[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(inbox, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


def test_ndvi_stream_equals_batch(spark, tmp_path):
    root = data_dir("odd")
    t = Tables(spark, root)
    parts = _split_by(spark, t.scenes, "ingested_at", 4, str(tmp_path / "parts"))
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(parts, inbox, 4)
    st.start_ndvi_events(spark, t.aois, t.pixels, inbox, out, ck, files_per_batch=1).awaitTermination()
    got = spark_rows(st.landed_ndvi_events(spark, out), ["keyed_values"])
    want = spark_rows(jobs.ndvi_events(spark, root), ["keyed_values"])
    assert compare(got, want, ["aoi_id", "scene_id"]) == []


def test_rain_stream_equals_backcast(spark, tmp_path):
    root = data_dir("odd")
    t = Tables(spark, root)
    parts = _split_by(spark, t.rain, "date", 6, str(tmp_path / "parts"))
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(parts, inbox, 3)
    st.start_rain_partials(spark, t.aois, t.grid("rain"), inbox, out, ck, files_per_batch=1).awaitTermination()
    _arrive(parts, inbox, 6)
    st.start_rain_partials(spark, t.aois, t.grid("rain"), inbox, out, ck, files_per_batch=2).awaitTermination()
    baseline = jobs.aoi_rain_baseline(spark, root)
    got = spark_rows(st.current_spi(spark, out, t.aois, baseline))
    want = spark_rows(jobs.spi_backcast(spark, root))
    assert compare(got, want, ["aoi_id", "month_start"], tol=1e-9) == []


def test_campaign_resumes_without_repeats(spark, tmp_path):
    root = data_dir("sf0.1")
    t = Tables(spark, root)
    events, state = str(tmp_path / "events"), str(tmp_path / "state")
    assert campaign.run_campaign(t, events, state, offset=20, batch_size=8, max_batches=1) == 1
    ran = campaign.run_campaign(t, events, state, offset=20, batch_size=8)
    assert ran >= 1
    assert campaign.run_campaign(t, events, state, offset=20, batch_size=8) == 0
    landed = spark.read.parquet(events)
    want = spark_rows(campaign.campaign_events(t, offset=20), ["keyed_values"])
    got = spark_rows(landed.drop("label", "year"), ["keyed_values"])
    assert compare(got, want, ["aoi_id", "datetime"], tol=1e-9) == []
