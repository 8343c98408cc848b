"""Index arithmetic as column expressions: z-scores with the drought-index guards and
normalised band differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")

# Stand-in value stored when a month is wet but its baseline has no spread (infinite z-score).
WET_NO_SPREAD = 999.0


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so aggregates skip it instead of propagating it."""
    return F.when(~F.isnan(c), c)


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """``(value - mean) / std`` with a zero ``std`` giving +inf, -inf or NULL by the sign of
    ``value - mean``; a NULL input gives NULL. The division only runs where ``std`` is non-zero."""
    return (
        F.when(mean.isNull() | std.isNull() | value.isNull(), F.lit(None).cast("double"))
        .when(std != 0, (value - mean) / F.when(std != 0, std))
        .when(value > mean, F.lit(POS_INF))
        .when(value < mean, F.lit(NEG_INF))
    )


def guard(z: Column, rain: Column) -> Column:
    """The drought-index guards: +inf with rain > 0 is stored as 999, and a missing index
    for a month without rain is 0. Other values, -inf included, pass through."""
    return (
        F.when((z == F.lit(POS_INF)) & (rain > 0), F.lit(WET_NO_SPREAD))
        .when(z.isNull() & (rain == 0), F.lit(0.0))
        .otherwise(z)
    )


def spi(value: Column, mean: Column, std: Column) -> Column:
    """Standardised rainfall index of a monthly total against its baseline, guards applied."""
    return guard(zscore(value, mean, std), value)


def normalized_difference(a: Column, b: Column) -> Column:
    """``(a - b) / (a + b)``; NULL when a band is NULL or the sum is 0."""
    return F.try_divide(a - b, a + b)


def ndvi(nir: Column, red: Column) -> Column:
    """Normalised difference vegetation index (Rouse et al. 1974)."""
    return normalized_difference(nir, red)


def ndwi(green: Column, nir: Column) -> Column:
    """Normalised difference water index (McFeeters 1996)."""
    return normalized_difference(green, nir)


def is_water(green: Column, nir: Column) -> Column:
    """The default water rule: NDWI > 0; missing bands or a zero sum mean not water."""
    return F.coalesce(ndwi(green, nir) > 0, F.lit(False))
