"""Report views combining several flows per AOI and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.indices import WET_NO_SPREAD

_PANEL_VALUES = (("spi", "double"), ("ndvi", "double"), ("moisture", "double"), ("water", "long"))


def _panel_part(df: DataFrame, month_start, **values) -> DataFrame:
    return df.select(
        "aoi_id",
        month_start.alias("month_start"),
        *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in _PANEL_VALUES],
    )


def monthly_panel(backcast: DataFrame, ndvi: DataFrame, moisture: DataFrame, water: DataFrame) -> DataFrame:
    """One row per (aoi_id, month_start) present in any input: the observed index, mean NDVI,
    mean soil moisture and largest water extent of the month. The four inputs are stacked and
    aggregated in a single shuffle instead of three outer joins."""

    def month(c: str):
        return F.trunc(F.col(c), "month")

    stacked = (
        _panel_part(backcast, F.col("month_start"), spi=F.col("spi"))
        .unionByName(_panel_part(ndvi, month("datetime"), ndvi=F.col("mean_value")))
        .unionByName(_panel_part(moisture, month("datetime"), moisture=F.col("mean_value")))
        .unionByName(_panel_part(water, month("datetime"), water=F.col("water_pixels")))
    )
    return stacked.groupBy("aoi_id", "month_start").agg(
        F.max("spi").alias("spi"),
        F.avg("ndvi").alias("ndvi_mean"),
        F.avg("moisture").alias("moisture_mean"),
        F.max("water").alias("water_max"),
    )


def rain_response(water: DataFrame, spi: DataFrame, members: DataFrame, most_lag: int = 6) -> DataFrame:
    """How monthly water extent follows the rainfall index of the basins around it, 0 to ``most_lag``
    months earlier: ``(aoi_id, basin_id, lag, n, correlation)``.

    ``water`` is ``(aoi_id, month_start, water_max)``, ``spi`` is ``(aoi_id, month_start, spi)`` and
    ``members`` pairs water bodies with basins, ``(aoi_id, basin_id)``. Months without a finite index
    or an extent are skipped, and so are those with the placeholder 999. The correlation (Pearson) is
    NULL where either side never changes. Joined by basin and month, a basin of very many water bodies
    is spread over its months."""
    usable = spi.where(F.col("spi").isNotNull() & ~F.isnan("spi") & (F.abs("spi") != float("inf")) & (F.col("spi") != WET_NO_SPREAD))
    rain = usable.select(F.col("aoi_id").alias("basin_id"), F.col("month_start").alias("rain_month"), "spi")
    lagged = water.where("water_max is not null").join(members, "aoi_id").withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(most_lag))))
    pairs = lagged.withColumn("rain_month", F.add_months("month_start", -F.col("lag"))).join(rain, ["basin_id", "rain_month"])
    moves = (F.min("water_max") < F.max("water_max")) & (F.min("spi") < F.max("spi"))
    extent = F.col("water_max").cast("double")
    correlation = F.try_divide(F.covar_pop(extent, "spi"), F.stddev_pop(extent) * F.stddev_pop("spi"))  # corr fails on a side that never changes
    return pairs.groupBy("aoi_id", "basin_id", "lag").agg(F.count("*").alias("n"), F.when(moves, correlation).alias("correlation"))


def ndvi_anomaly(ndvi: DataFrame) -> DataFrame:
    """Monthly mean NDVI per AOI as a z-score against the same calendar month in all years
    (NULL when the spread is NULL or 0). Each window partition is one AOI and calendar month."""
    monthly = ndvi.groupBy("aoi_id", F.trunc("datetime", "month").alias("month_start")).agg(F.avg("mean_value").alias("ndvi"))
    same_month = Window.partitionBy("aoi_id", F.month("month_start"))
    mean, std = F.avg("ndvi").over(same_month), F.stddev_samp("ndvi").over(same_month)
    return monthly.select(
        "aoi_id",
        "month_start",
        "ndvi",
        F.when(std.isNotNull() & (std != 0), (F.col("ndvi") - mean) / F.when(std != 0, std)).alias("z"),
    )


def water_monthly(water: DataFrame) -> DataFrame:
    """Scenes, largest and smallest water extent per AOI, constellation and month."""
    return water.groupBy("aoi_id", "constellation", F.trunc("datetime", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("scenes"),
        F.max("water_pixels").alias("water_max"),
        F.min("water_pixels").alias("water_min"),
    )
