"""Stored and recomputed events side by side; the rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from hydrolens.operators.events import main_value, reconcile


def test_reconcile(spark):
    schema, day = "aoi_id long, label string, datetime date, keyed_values string", dt.date(2020, 1, 1)
    stored = spark.createDataFrame([
        (1, "ndvi", day, '{"mean_value": 0.5, "x": -Infinity}'), (1, "ndvi", day, '{"mean_value": 999.0}'),
        (2, "total_precipitation", day, '{"CHIRPS_SPI_actual":-Infinity}'), (3, "other", day, '{"mean_value": 1}'),
        (4, "ndvi", day, '{"mean_value": "0.5"}'),
    ], schema).select("aoi_id", "label", "datetime", main_value(F.col("label"), F.col("keyed_values")).alias("value"))
    computed = spark.createDataFrame([(1, "ndvi", day, 0.25), (1, "ndvi", day, 0.75), (5, "ndvi", day, None)], "aoi_id long, label string, datetime date, value double")
    found = {r.aoi_id: tuple(r)[3:] for r in reconcile(stored, computed).collect()}
    assert found == {
        1: ("both", 2, 2, 0.5, 0.5), 2: ("orphan", 1, 0, None, None), 3: ("orphan", 1, 0, None, None),
        4: ("orphan", 1, 0, None, None), 5: ("missing", 0, 1, None, None),
    }
