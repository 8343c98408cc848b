"""AOI uploads, posted events, baseline properties and property write-back."""

import json

import pytest
from pyspark.sql import functions as F

from hydrolens.operators import events as ev
from hydrolens.plans import jobs
from tests.helpers import data_dir

# Made-up GeoJSON uploads for the test.
SQUARE = [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]
TRIANGLE = [[[0, 0], [1, 0], [0, 1]]]


def feature(geom_type, coords, props_=None, fid=None, labels=None, ftype="Feature"):
    f = {"type": ftype, "geometry": {"type": geom_type, "coordinates": coords}, "properties": props_ or {}}
    if fid is not None:
        f["id"] = fid
    if labels is not None:
        f["labels"] = labels
    return f


def upload(*features):
    return json.dumps({"type": "FeatureCollection", "features": list(features)})


def uploads_df(spark, rows):
    df = spark.createDataFrame(rows, "upload_id long, t string, body string")
    return df.select("upload_id", F.to_timestamp("t").cast("timestamp_ntz").alias("uploaded_at"), "body")


def catalogue(spark):
    return spark.createDataFrame(
        [(1, ["basin"], "Polygon", [[[{"x": 5.0, "y": 5.0}] * 4]], '{"name": "old"}'), (2, ["basin"], "Polygon", [[[{"x": 6.0, "y": 6.0}] * 4]], None)],
        "aoi_id long, labels array<string>, geom_type string, polygons array<array<array<struct<x:double,y:double>>>>, properties string",
    )


def posts_df(spark, rows):
    df = spark.createDataFrame(rows, "post_id long, t string, body string")
    return df.select("post_id", F.to_timestamp("t").cast("timestamp_ntz").alias("received_at"), "body")


def test_latency_percentiles_are_values_of_the_group(spark):
    events = jobs.event_posts_ingest(spark, data_dir("sf0.01"))
    got = ev.arrival_latency(events).collect()
    delays = {}
    for r in events.select(F.explode("labels").alias("label"), F.year("datetime").alias("year"),
                           F.expr("timestampdiff(MICROSECOND, CAST(datetime AS TIMESTAMP_NTZ), received_at) / 3.6e9").alias("d")).collect():
        delays.setdefault((r.label, r.year), []).append(r.d)
    import math

    for r in got:
        vals = sorted(delays[(r.label, r.year)])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(vals) + 1e-9


@pytest.mark.parametrize("name", ["rain_baseline_refresh", "bias_ratio_refresh", "forecast_baseline_refresh", "baseline_refresh_all"])
def test_refresh_jobs_touch_only_targets(spark, name):
    root = data_dir("sf0.01")
    out = {r.aoi_id: r.properties for r in getattr(jobs, name)(spark, root).collect()}
    targets = {r.aoi_id for r in jobs.target_aois(spark, root).collect()}
    stored = {r.aoi_id: r.properties for r in spark.read.parquet(f"{root}/aois.parquet").collect()}
    assert out.keys() == stored.keys()
    keys = {"rain_baseline_refresh": {"CHIRPS_SPI"}, "bias_ratio_refresh": {"seas2chirps"}, "forecast_baseline_refresh": {"SEAS_SPI"},
            "baseline_refresh_all": {"CHIRPS_SPI", "seas2chirps", "SEAS_SPI"}}[name]
    for aoi_id, text in out.items():
        if aoi_id in targets:
            before = json.loads(stored[aoi_id]) if stored[aoi_id] else {}
            after = json.loads(text)
            assert keys <= set(after)
            assert {k: v for k, v in after.items() if k not in keys} == {k: v for k, v in before.items() if k not in keys}
        else:
            assert text == stored[aoi_id]
