"""Seasonal ensemble forecast: zonal reduction of the cumulative cube, daily increments,
ensemble mean, monthly lead totals, forecast baselines and the forecast rainfall indices.

The series of all AOIs are many times larger than the cube, as AOIs overlap and cells are wide. So
only the cube is shuffled: AOIs are grouped into zones, and each zone gets the cells it needs, dealt by
(issue_date, zone). The spatial reduction, the de-accumulation window, the member filter, the ensemble
mean, the monthly totals and the lead ranking all happen where the cells are. Series carry their
``zone`` for that; it tells nothing else, and series without one work as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.indices import POS_INF, guard, nan_to_null, zscore
from hydrolens.operators.rain import DateLike, between_dates

# Default baseline period of the forecast statistics (on issue date).
FORECAST_BASELINE_START = "1993-01-01"
FORECAST_BASELINE_END = "2019-12-31"

# Step 1 of a forecast issued on the 1st is valid on the 14th: valid = issue + 12 + step days.
VALID_DATE_OFFSET_DAYS = 12
# Number of valid months kept per issue.
LEADS = 7
# Scale of the early-month part: 13 of 30.5 days (the 1st to the 13th, inclusive).
EARLY_MONTH_SCALE = 13 / 30.5

ISSUE = ["aoi_id", "issue_date"]

# Side of a zone in cells. AOIs that start in one zone are reduced together.
ZONE_CELLS = 4

# Values of AOI series that one task works out, about.
TASK_VALUES = 1_000_000


def issue_keys(series: DataFrame) -> list[str]:
    """The keys of one issue of one AOI, with the zone if the series has it."""
    return [*ISSUE, "zone"] if "zone" in series.columns else ISSUE


def _tasks(forecast: DataFrame, weights: DataFrame) -> int:
    """How many tasks the series of all AOIs need. The cube alone would suggest far too few."""
    rows, cells = forecast.select(F.count("*"), F.count_distinct("ix", "iy")).first()
    series = weights.select(F.count_distinct("aoi_id")).first()[0] * rows / max(cells, 1)
    return max(int(forecast.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(series / TASK_VALUES))


def zonal_cumulative(
    forecast: DataFrame, weights: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Coverage-weighted mean of the cumulative forecast per (aoi_id, issue_date, member,
    step_days), with the AOI's ``zone``; NaN counts as NULL and cells without a value do not count."""
    cube = forecast.filter(between_dates("issue_date", start, end)).select(
        "issue_date", "member", "step_days", "ix", "iy", nan_to_null(F.col("tp")).alias("tp")
    )
    corner = [F.floor(F.min(c) / ZONE_CELLS).cast("int") for c in ("ix", "iy")]
    zones = weights.groupBy("aoi_id").agg(F.hash(*corner).alias("zone"))
    zoned = weights.join(zones, "aoi_id")
    # a forecast cell is wide, so AOIs have few; every task can hold the weights
    cells = F.broadcast(zoned.select("ix", "iy", "zone").distinct())
    dealt = cube.join(cells, ["ix", "iy"]).repartition(_tasks(forecast, weights), "issue_date", "zone")
    return (
        dealt.join(F.broadcast(zoned), ["zone", "ix", "iy"])
        .groupBy("aoi_id", "issue_date", "zone", "member", "step_days")
        .agg(
            (
                F.sum(F.col("weight") * F.col("tp"))
                / F.sum(F.when(F.col("tp").isNotNull(), F.col("weight")))
            ).alias("tp")
        )
    )


def _increments_with_flag(cumulative: DataFrame) -> DataFrame:
    member = Window.partitionBy(*issue_keys(cumulative), "member")
    ordered = member.orderBy("step_days")
    inc = F.col("tp") - F.lag("tp", 1, 0.0).over(ordered)
    return cumulative.withColumn("tp", inc).withColumn(
        "_keep", F.bool_or(~F.col("tp").eqNullSafe(F.lit(0.0))).over(member)
    ).withColumn("_steps", F.count(F.lit(1)).over(member))


def daily_increments(cumulative: DataFrame) -> DataFrame:
    """Daily forecast rain: each step minus the previous present step (0 before the first);
    a NULL spoils its own and the next increment. Members whose increments are all exactly 0
    are removed (a NULL counts as non-zero)."""
    return _increments_with_flag(cumulative).filter("_keep").drop("_keep", "_steps")


def dropped_members(cumulative: DataFrame) -> DataFrame:
    """The (aoi_id, issue_date, member) groups removed by :func:`daily_increments`."""
    return (
        _increments_with_flag(cumulative)
        .filter(~F.col("_keep"))
        .groupBy(*issue_keys(cumulative), "member")
        .agg(F.first("_steps").cast("long").alias("steps"))
    )


def ensemble_mean(increments: DataFrame) -> DataFrame:
    """Mean daily increment over surviving members per (aoi_id, issue_date, step_days)."""
    return increments.groupBy(*issue_keys(increments), "step_days").agg(F.avg("tp").alias("tp"))


def valid_month(issue_date: Column, step_days: Column) -> Column:
    return F.trunc(F.date_add(issue_date, step_days + VALID_DATE_OFFSET_DAYS), "month")


def lead_months(ensemble: DataFrame, leads: int = LEADS) -> DataFrame:
    """Monthly totals of the ensemble mean by valid month, the first ``leads`` valid months of
    each issue ranked 1.. : ``(aoi_id, issue_date, valid_month, lead, tp)``."""
    monthly = ensemble.groupBy(
        *issue_keys(ensemble), valid_month(F.col("issue_date"), F.col("step_days")).alias("valid_month")
    ).agg(F.coalesce(F.sum("tp"), F.lit(0.0)).alias("tp"))
    rank = F.row_number().over(Window.partitionBy(*issue_keys(ensemble)).orderBy("valid_month"))
    return (
        monthly.withColumn("lead", rank.cast("int"))
        .filter(F.col("lead") <= leads)
        .select("aoi_id", "issue_date", "valid_month", "lead", "tp")
    )


def forecast_leads(forecast: DataFrame, weights: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The whole chain from the cumulative cube to lead-month totals."""
    cumulative = zonal_cumulative(forecast, weights, start, end)
    return lead_months(ensemble_mean(daily_increments(cumulative)))


def forecast_baseline(
    leads: DataFrame, start: DateLike = FORECAST_BASELINE_START, end: DateLike = FORECAST_BASELINE_END
) -> DataFrame:
    """Per AOI, issue calendar month and lead: mean, sample std, min and max of the lead
    totals of issues in the period."""
    return (
        leads.filter(between_dates("issue_date", start, end))
        .groupBy("aoi_id", F.month("issue_date").alias("issue_month"), "lead")
        .agg(
            F.avg("tp").alias("mean"),
            F.stddev_samp("tp").alias("std"),
            F.min("tp").alias("min"),
            F.max("tp").alias("max"),
        )
    )


def bias_ratio(daily: DataFrame, ensemble: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Mean observed daily rain over mean ensemble-mean daily forecast rain per AOI
    (``seas2chirps``); stored for reference, never applied. No unit conversion."""
    num = (
        daily.filter(between_dates("date", start, end))
        .groupBy("aoi_id")
        .agg(F.avg("precip").alias("num"), F.lit(None).cast("double").alias("den"))
    )
    den = (
        ensemble.filter(between_dates("issue_date", start, end))
        .groupBy("aoi_id")
        .agg(F.lit(None).cast("double").alias("num"), F.avg("tp").alias("den"))
    )
    both = num.unionByName(den).groupBy("aoi_id").agg(F.max("num").alias("num"), F.max("den").alias("den"))
    return both.filter(F.col("num").isNotNull() | F.col("den").isNotNull()).select(
        "aoi_id",
        F.when(F.col("den") != 0, F.col("num") / F.when(F.col("den") != 0, F.col("den"))).alias("seas2chirps"),
    )


def _with_issue_month_baseline(leads: DataFrame, baseline: DataFrame) -> DataFrame:
    return leads.withColumn("issue_month", F.month("issue_date")).join(
        baseline.select("aoi_id", "issue_month", "lead", F.col("mean").alias("f_mean"), F.col("std").alias("f_std")),
        ["aoi_id", "issue_month", "lead"],
        "left",
    )


def spi_forecast(leads: DataFrame, baseline: DataFrame, issues: DataFrame) -> DataFrame:
    """Six-month forecast index per AOI and issue: leads 2..7 as guarded z-scores against the
    baseline of the issue's calendar month, packed into a map with keys ``lead - 1``.

    ``issues`` is ``(aoi_id, issue_date)`` of the issues to report (eligible AOIs, observed
    months)."""
    scored = (
        _with_issue_month_baseline(leads.filter(F.col("lead").between(2, LEADS)), baseline)
        .join(issues, ISSUE, "left_semi")
        .withColumn("z", guard(zscore(F.col("tp"), F.col("f_mean"), F.col("f_std")), F.col("tp")))
    )
    return scored.groupBy(*ISSUE).agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct((F.col("lead") - 1).alias("k"), F.col("z").alias("v"))))
        ).alias("forecast_spi")
    )


def spi_mixed(leads: DataFrame, forecast_bl: DataFrame, rain_bl: DataFrame, early: DataFrame, issues: DataFrame) -> DataFrame:
    """Index of the issue month: the first lead's z-score blended with the z-score of the rain
    already observed on days 1..12, against the observed baseline scaled by 13/30.5.

    A NULL side counts as 0 and the sum is still halved; +inf plus -inf is NULL. The guards
    then test the forecast total only."""
    first = (
        _with_issue_month_baseline(leads.filter(F.col("lead") == 1), forecast_bl)
        .join(issues, ISSUE, "left_semi")
        .join(
            early.select("aoi_id", F.col("month_start").alias("valid_month"), "early_tp"),
            ["aoi_id", "valid_month"],
            "left",
        )
        .join(
            rain_bl.select("aoi_id", F.col("month").alias("issue_month"), F.col("mean").alias("r_mean"), F.col("std").alias("r_std")),
            ["aoi_id", "issue_month"],
            "left",
        )
    )
    fz = zscore(F.col("tp"), F.col("f_mean"), F.col("f_std"))
    ez = zscore(
        F.coalesce(F.col("early_tp"), F.lit(0.0)),
        F.col("r_mean") * EARLY_MONTH_SCALE,
        F.col("r_std") * EARLY_MONTH_SCALE,
    )
    total = F.coalesce(fz, F.lit(0.0)) + F.coalesce(ez, F.lit(0.0))
    mixed = F.when(~F.isnan(total), total / 2)
    return first.select(*ISSUE, guard(mixed, F.col("tp")).alias("mixed_spi"))


def forecast_skill(forecast_idx: DataFrame, leads: DataFrame, backcast: DataFrame) -> DataFrame:
    """Per AOI and horizon k: forecast index of lead k+1 against the observed index of the
    month it forecast; pairs with a NULL, infinite or 999 value are skipped."""
    pairs = (
        forecast_idx.select(*ISSUE, F.explode("forecast_spi").alias("horizon", "f"))
        .join(
            leads.select(*ISSUE, (F.col("lead") - 1).alias("horizon"), "valid_month"),
            ISSUE + ["horizon"],
        )
        .join(
            backcast.select("aoi_id", F.col("month_start").alias("valid_month"), F.col("spi").alias("o")),
            ["aoi_id", "valid_month"],
        )
    )

    def ok(c: Column) -> Column:
        return c.isNotNull() & (F.abs(c) != F.lit(POS_INF)) & (c != 999.0)

    return (
        pairs.filter(ok(F.col("f")) & ok(F.col("o")))
        .groupBy("aoi_id", "horizon")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(F.col("f") - F.col("o"))).alias("mae"),
            F.avg(F.col("f") - F.col("o")).alias("bias"),
        )
        .withColumn("horizon", F.col("horizon").cast("int"))
    )
