"""Observed rainfall: cleaning the cube, zonal series per AOI, monthly totals, baselines and
the observed rainfall index.

Space is reduced first (cube rows join the small cell-weight table and collapse to one row per
AOI and day with partial aggregation), so all later steps work on per-AOI series whose size is
independent of the grid resolution.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.indices import nan_to_null, spi
from hydrolens.operators.aoi import eligible_for_rain
from hydrolens.sources.tables import GridSpec

DateLike = str | dt.date | None

# Default baseline period of the observed rainfall statistics.
RAIN_BASELINE_START = "1981-01-01"
RAIN_BASELINE_END = "2019-12-31"

# The early part of a month not covered by a forecast issued on the 1st: days 1 to 12.
EARLY_MONTH_LAST_DAY = 12


def between_dates(col: str, start: DateLike, end: DateLike):
    """Inclusive date filter; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(str(start)).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(str(end)).cast("date"))
    return cond


def clean_rain(rain: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per (date, ix, iy) with NaN as NULL. Re-landed days are exact copies, so any
    copy may be kept. Landed (already clean) cubes can skip the de-duplication shuffle."""
    out = rain.select("date", "ix", "iy", nan_to_null(F.col("precip")).alias("precip"))
    return out.dropDuplicates(["date", "ix", "iy"]) if deduplicate else out


def zonal_daily(
    rain: DataFrame,
    weights: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Daily coverage-weighted mean rainfall per AOI: ``(aoi_id, date, precip)``.

    ``precip = sum(w * precip) / sum(w)`` over covered cells with a value that day; NULL when
    every covered cell that has a row is NULL. Dates without any covered row are absent.

    Rain packs so well that a file of a few megabytes can hold many million rows, which Spark would
    take for a small table and gather to broadcast it. The merge hint keeps both sides distributed;
    dealing the cube by cell serves the de-duplication and the join with one shuffle.
    """
    cube = rain.filter(between_dates("date", start, end)).repartition("ix", "iy")
    cube = clean_rain(cube, deduplicate)
    joined = cube.join(weights.hint("merge"), ["ix", "iy"])
    return joined.groupBy("aoi_id", "date").agg(
        (
            F.sum(F.col("weight") * F.col("precip"))
            / F.sum(F.when(F.col("precip").isNotNull(), F.col("weight")))
        ).alias("precip")
    )


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Monthly sums of the daily series: ``(aoi_id, month_start, tp)``; NULL days are skipped
    and an all-NULL month sums to 0. Partial months are not rescaled."""
    return daily.groupBy("aoi_id", F.trunc("date", "month").alias("month_start")).agg(
        F.coalesce(F.sum("precip"), F.lit(0.0)).alias("tp")
    )


def early_month_totals(daily: DataFrame, last_day: int = EARLY_MONTH_LAST_DAY) -> DataFrame:
    """Rain on days 1..``last_day`` of each month: ``(aoi_id, month_start, early_tp)``."""
    return (
        daily.filter(F.dayofmonth("date") <= last_day)
        .groupBy("aoi_id", F.trunc("date", "month").alias("month_start"))
        .agg(F.coalesce(F.sum("precip"), F.lit(0.0)).alias("early_tp"))
    )


def rain_baseline(
    monthly: DataFrame, start: DateLike = RAIN_BASELINE_START, end: DateLike = RAIN_BASELINE_END
) -> DataFrame:
    """Per AOI and calendar month: mean, sample std, exact median, min and max of the monthly
    totals whose month starts in the period."""
    return (
        monthly.filter(between_dates("month_start", start, end))
        .groupBy("aoi_id", F.month("month_start").alias("month"))
        .agg(
            F.avg("tp").alias("mean"),
            F.stddev_samp("tp").alias("std"),
            F.median("tp").alias("median"),
            F.min("tp").alias("min"),
            F.max("tp").alias("max"),
        )
    )


def spi_backcast(monthly: DataFrame, baseline: DataFrame, eligible: DataFrame) -> DataFrame:
    """Observed index per eligible AOI and month: ``(aoi_id, month_start, tp, spi)``."""
    return (
        monthly.join(eligible.select("aoi_id"), "aoi_id", "left_semi")
        .withColumn("month", F.month("month_start"))
        .join(baseline.select("aoi_id", "month", "mean", "std"), ["aoi_id", "month"], "left")
        .select("aoi_id", "month_start", "tp", spi(F.col("tp"), F.col("mean"), F.col("std")).alias("spi"))
    )


def observed_spi(
    aois: DataFrame,
    rain: DataFrame,
    weights: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    baseline_start: DateLike = RAIN_BASELINE_START,
    baseline_end: DateLike = RAIN_BASELINE_END,
) -> DataFrame:
    """The observed rainfall index from raw tables: the baseline uses the whole record within
    its own period, the index covers days in [start, end]."""
    daily = zonal_daily(rain, weights)
    baseline = rain_baseline(monthly_totals(daily), baseline_start, baseline_end)
    window = monthly_totals(daily.filter(between_dates("date", start, end)))
    return spi_backcast(window, baseline, eligible_for_rain(aois))


def completeness(daily: DataFrame, rain: DataFrame, weights: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per AOI with coverage: days of the record without a usable value.

    ``n_days`` is the number of distinct dates in the cube window (a scalar subquery evaluated
    once); ``missing_days`` counts those dates where the AOI has no row or a NULL mean.
    """
    n_days = rain.filter(between_dates("date", start, end)).select(F.countDistinct("date")).scalar()
    have = (
        daily.filter(between_dates("date", start, end))
        .groupBy("aoi_id")
        .agg(F.count("precip").alias("have"))
    )
    covered = weights.select("aoi_id").distinct()
    return (
        covered.join(have, "aoi_id", "left")
        .select(
            "aoi_id",
            n_days.cast("long").alias("n_days"),
            (n_days - F.coalesce(F.col("have"), F.lit(0))).cast("long").alias("missing_days"),
        )
        .withColumn("missing_fraction", F.try_divide(F.col("missing_days").cast("double"), F.col("n_days").cast("double")))
    )


def drought_spells(backcast: DataFrame, threshold: float = -1.0) -> DataFrame:
    """Maximal runs of consecutive months whose index is non-NULL and at most ``threshold``.

    Gaps-and-islands: among dry months, ``month_index - row_number`` is constant along a run.
    Each window partition is one AOI's monthly series.
    """
    dry = backcast.filter(F.col("spi").isNotNull() & (F.col("spi") <= threshold))
    m = F.year("month_start") * 12 + F.month("month_start")
    per_aoi = Window.partitionBy("aoi_id").orderBy("month_start")
    return (
        dry.withColumn("run", m - F.row_number().over(per_aoi))
        .groupBy("aoi_id", "run")
        .agg(
            F.min("month_start").alias("start_month"),
            F.max("month_start").alias("end_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.min("spi").alias("min_spi"),
        )
        .drop("run")
    )


def cell_window(rain: DataFrame, grid: GridSpec, start: DateLike, end: DateLike, box: Sequence[float]) -> DataFrame:
    """Cube rows in [start, end] whose cell overlaps the box (minx, miny, maxx, maxy) with
    positive area; cleaned. The cell-index range is computed up front so the scan gets plain
    integer range filters it can push down."""
    minx, miny, maxx, maxy = (float(v) for v in box)
    ix_lo = math.floor((minx - grid.x0) / grid.dx) - 1
    ix_hi = math.floor((maxx - grid.x0) / grid.dx) + 1
    iy_lo = math.floor((miny - grid.y0) / grid.dy) - 1
    iy_hi = math.floor((maxy - grid.y0) / grid.dy) + 1
    cx0, cy0 = grid.cell_x0(F.col("ix")), grid.cell_y0(F.col("iy"))
    exact = (cx0 < maxx) & (cx0 + grid.dx > minx) & (cy0 < maxy) & (cy0 + grid.dy > miny)
    return clean_rain(
        rain.filter(between_dates("date", start, end))
        .filter(F.col("ix").between(ix_lo, ix_hi) & F.col("iy").between(iy_lo, iy_hi))
        .filter(exact)
    )


def daily_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of non-NULL daily AOI rain per calendar
    month (rank error about 1/accuracy of the group size), with the exact count."""
    q = F.percentile_approx("precip", [0.5, 0.9, 0.99], accuracy)
    return (
        daily.filter(F.col("precip").isNotNull())
        .groupBy("aoi_id", F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("aoi_id", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
