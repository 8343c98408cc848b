"""Drought where means hide it: dry parts of wet areas, and dry members of a mild ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.indices import spi
from hydrolens.operators import forecast as fc
from hydrolens.operators import rain as rn

# An index at or below this is a drought.
DRY = -1.0


def cell_indices(rain: DataFrame, start: rn.DateLike = rn.RAIN_BASELINE_START, end: rn.DateLike = rn.RAIN_BASELINE_END) -> DataFrame:
    """``ix``, ``iy``, ``month_start`` and ``spi`` of every rain cell, each against its own record in the period.

    Months without any value have no total and no row; partial months are not rescaled."""
    monthly = rn.clean_rain(rain).groupBy("ix", "iy", F.trunc("date", "month").alias("month_start")).agg(F.sum("precip").alias("tp")).where("tp is not null")
    # a cell's months of one name are a few dozen rows
    same_month = Window.partitionBy("ix", "iy", F.month("month_start"))
    known = F.when(rn.between_dates("month_start", start, end), F.col("tp"))
    return monthly.select(
        "ix", "iy", "month_start", spi(F.col("tp"), F.avg(known).over(same_month), F.stddev_samp(known).over(same_month)).alias("spi"))


def drought_area_share(indices: DataFrame, weights: DataFrame, threshold: float = DRY) -> DataFrame:
    """``aoi_id``, ``month_start`` and ``dry_share``, the part of an AOI's covered cells that is in drought.

    Cells count by how much of them the AOI covers; cells without an index do not count, and AOIs
    without any that month have no row. Minus infinity is dry."""
    known = indices.where("spi is not null").join(weights, ["ix", "iy"])
    dry = F.when(F.col("spi") <= threshold, F.col("weight")).otherwise(0.0)
    return known.groupBy("aoi_id", "month_start").agg((F.sum(dry) / F.sum("weight")).alias("dry_share"))


def drought_probability(
    increments: DataFrame, threshold: float = DRY, start: rn.DateLike = fc.FORECAST_BASELINE_START, end: rn.DateLike = fc.FORECAST_BASELINE_END
) -> DataFrame:
    """``aoi_id``, ``issue_date``, ``horizon``, ``members`` and ``probability``, the share of ensemble members
    that forecast a dry month, 1 to 6 months after the issue month.

    ``increments`` are daily forecasts by member, without members that are zero throughout. A member's
    month is judged against all members' totals of the same AOI, issue month and lead in the period."""
    month = fc.valid_month(F.col("issue_date"), F.col("step_days"))
    issue = fc.issue_keys(increments)
    totals = increments.groupBy(*issue, "member", month.alias("valid_month")).agg(F.sum("tp").alias("tp"))
    # months are numbered per issue, whichever members reach them
    lead = F.dense_rank().over(Window.partitionBy(*issue).orderBy("valid_month"))
    ranked = totals.withColumn("lead", lead).where((F.col("lead") <= fc.LEADS) & F.col("tp").isNotNull()).withColumn("issue_month", F.month("issue_date"))
    baseline = ranked.where(rn.between_dates("issue_date", start, end)).groupBy("aoi_id", "issue_month", "lead").agg(
        F.avg("tp").alias("mean"), F.stddev_samp("tp").alias("std"))
    index = spi(F.col("tp"), F.col("mean"), F.col("std"))
    scored = ranked.where("lead > 1").join(baseline, ["aoi_id", "issue_month", "lead"], "left").withColumn("index", index).where("index is not null")
    return scored.groupBy(*fc.ISSUE, (F.col("lead") - 1).cast("int").alias("horizon")).agg(
        F.count("*").alias("members"), (F.count_if(F.col("index") <= threshold) / F.count("*")).alias("probability"))
