"""Landing the raw cubes and the scene catalogue as clean, partitioned Parquet tables, with
validation summaries computed in the same pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.indices import nan_to_null
from hydrolens.sources.sinks import _fs_exists, write_partitions_replacing

RAIN_KEY = ["date", "ix", "iy"]
FORECAST_KEY = ["issue_date", "member", "step_days", "ix", "iy"]


def clean_rain_cube(rain: DataFrame) -> DataFrame:
    """One row per (date, ix, iy) with NaN as NULL and the ``year`` partition column."""
    return (
        rain.select(*RAIN_KEY, nan_to_null(F.col("precip")).alias("precip"))
        .dropDuplicates(RAIN_KEY)
        .withColumn("year", F.year("date"))
    )


def rain_summary(rain: DataFrame) -> DataFrame:
    """Rows, repeated rows, NULLs, NaNs and negative values of the raw cube, per year."""
    per_key = rain.groupBy(*RAIN_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("precip").isNull()).alias("nulls"),
        F.count_if(F.isnan("precip")).alias("nans"),
        F.count_if(F.col("precip") < 0).alias("negatives"),
    )
    return per_key.groupBy(F.year("date").alias("year")).agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.sum("nulls").alias("nulls"),
        F.sum("nans").alias("nans"),
        F.sum("negatives").alias("negatives"),
    )


def land_rain(rain: DataFrame, path: str) -> DataFrame:
    """Write the clean cube partitioned by year; re-landing a year replaces that partition."""
    clean = clean_rain_cube(rain)
    write_partitions_replacing(clean, path, ["year"])
    return clean


def clean_forecast_cube(forecast: DataFrame) -> DataFrame:
    return (
        forecast.select(*FORECAST_KEY, nan_to_null(F.col("tp")).alias("tp"))
        .dropDuplicates(FORECAST_KEY)
        .withColumn("issue_year", F.year("issue_date"))
    )


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Per issue year: NULL values, members whose cumulative values are all 0 (per cell) and
    steps where the cumulative value decreases."""
    cell_member = Window.partitionBy("issue_date", "member", "ix", "iy").orderBy("step_days")
    steps = clean_forecast_cube(forecast).withColumn("prev", F.lag("tp").over(cell_member))
    per_member = steps.groupBy("issue_year", "issue_date", "member", "ix", "iy").agg(
        F.count_if(F.col("tp").isNull()).alias("nulls"),
        F.bool_and(F.col("tp").eqNullSafe(F.lit(0.0))).alias("all_zero"),
        F.count_if(F.col("tp") < F.col("prev")).alias("decreasing"),
    )
    return per_member.groupBy("issue_year").agg(
        F.sum("nulls").alias("nulls"),
        F.count_if("all_zero").alias("all_zero_members"),
        F.sum("decreasing").alias("decreasing_steps"),
    )


def land_forecast(forecast: DataFrame, path: str) -> DataFrame:
    clean = clean_forecast_cube(forecast)
    write_partitions_replacing(clean, path, ["issue_year"])
    return clean


SCENE_COLUMNS = [
    "scene_id", "item_id", "collection", "platform", "acquired_at", "acquired_date", "cloud_cover",
    "orbit_state", "minx", "miny", "maxx", "maxy", "ingested_at",
]


def scene_problem():
    """Why a catalogue row is invalid, or NULL."""
    cc = F.col("cloud_cover")
    return (
        F.when((F.col("minx") > F.col("maxx")) | (F.col("miny") > F.col("maxy")), F.lit("inverted_box"))
        .when(cc.isNotNull() & ~F.isnan(cc) & ((cc < 0) | (cc > 100)), F.lit("cloud_cover_out_of_range"))
    )


def checked_scenes(scenes: DataFrame) -> DataFrame:
    return scenes.dropDuplicates(["scene_id"]).withColumn("acquired_date", F.to_date("acquired_at")).withColumn(
        "problem", scene_problem()
    )


def clean_scene_catalogue(scenes: DataFrame) -> DataFrame:
    """One row per valid scene with all catalogue columns as stored and ``acquired_date``."""
    return checked_scenes(scenes).filter(F.col("problem").isNull()).select(*SCENE_COLUMNS)


def scene_quarantine(scenes: DataFrame) -> DataFrame:
    return checked_scenes(scenes).filter(F.col("problem").isNotNull())


def land_scenes(scenes: DataFrame, path: str) -> DataFrame:
    """Append new valid scenes to the landed catalogue (partitioned by collection and year);
    scenes already landed are not written again."""
    clean = clean_scene_catalogue(scenes).withColumn("year", F.year("acquired_date"))
    spark = scenes.sparkSession
    if _fs_exists(spark, path):
        landed = spark.read.parquet(path).select("scene_id")
        clean = clean.join(landed, "scene_id", "left_anti")
    clean.write.mode("append").partitionBy("collection", "year").parquet(path)
    return clean
