"""AOI catalogue operators: validation, eligibility, bounds, centroids, region search and
campaign selection. All of them are per-row expressions over the catalogue except the final
de-duplication and numbering of campaign lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions import geometry as geo

# Labels that make an AOI eligible for the precipitation flow (matched exactly).
RAIN_LABELS = ("agricultural_area", "basin")


def validation_report(aois: DataFrame) -> DataFrame:
    """One row per AOI with the first failing shape check (NULL when valid)."""
    return aois.select("aoi_id", geo.validation_error().alias("error"))


def usable_aois(aois: DataFrame) -> DataFrame:
    """AOIs whose shape passes validation; every spatial operator starts from these."""
    return aois.filter(geo.is_usable())


def lookup_aois(aois: DataFrame, ids) -> DataFrame:
    """AOIs selected by id: ``ids`` is a list of ids or a DataFrame with an ``aoi_id`` column
    (a semi-join, so a large id list is never collected)."""
    if isinstance(ids, DataFrame):
        return aois.join(ids.select("aoi_id"), "aoi_id", "left_semi")
    return aois.filter(F.col("aoi_id").isin([int(x) for x in ids]))


def has_label(*labels: str):
    """Labels contain one of ``labels`` exactly (case and spaces matter)."""
    wanted = F.array(*[F.lit(x) for x in labels])
    return F.coalesce(F.arrays_overlap(F.col("labels"), wanted), F.lit(False))


def eligible_for_rain(aois: DataFrame) -> DataFrame:
    """Usable AOIs labelled ``agricultural_area`` or ``basin``."""
    return usable_aois(aois).filter(has_label(*RAIN_LABELS))


def rain_rejects(aois: DataFrame) -> DataFrame:
    """The complement of :func:`eligible_for_rain`, with the reason, so one bad AOI never fails
    a whole batch."""
    err = geo.validation_error()
    return aois.select(
        "aoi_id",
        F.when(err.isNotNull(), err)
        .when(~has_label(*RAIN_LABELS), F.lit("ineligible_labels"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())


def aoi_bounds(aois: DataFrame) -> DataFrame:
    """Bounding box of each usable AOI over all parts and rings (holes included)."""
    b = geo.bounds()
    return usable_aois(aois).select(
        "aoi_id",
        b.minx.alias("minx"),
        b.miny.alias("miny"),
        b.maxx.alias("maxx"),
        b.maxy.alias("maxy"),
    )


def aoi_centroids(aois: DataFrame) -> DataFrame:
    """Area-weighted centroid of each usable AOI (a Point is itself)."""
    c = geo.area_and_centroid()
    return usable_aois(aois).select("aoi_id", c.x.alias("x"), c.y.alias("y"))


def aois_in_region(aois: DataFrame, region: Sequence[Sequence[float]] = geo.DEFAULT_REGION) -> DataFrame:
    """Usable AOIs sharing at least one point with the query polygon ``region`` (one ring of
    (x, y) pairs, closed implicitly). A cheap box test runs before the exact edge test."""
    rminx, rminy, rmaxx, rmaxy = geo.ring_bounds(region)
    b = geo.bounds()
    box_hit = (b.minx <= rmaxx) & (b.maxx >= rminx) & (b.miny <= rmaxy) & (b.maxy >= rminy)
    ring = geo.ring_literal(region)
    return (
        usable_aois(aois)
        .filter(box_hit)
        .filter(geo.intersects_ring("polygons", ring))
        .select("aoi_id")
    )


def target_aois(aois: DataFrame, region: Sequence[Sequence[float]] = geo.DEFAULT_REGION) -> DataFrame:
    """AOIs a baseline campaign runs on: basins intersecting ``region`` plus agricultural areas
    anywhere. An AOI with both labels inside the region is listed twice, as the campaign lists
    them; callers that compute per AOI de-duplicate with :func:`distinct_targets`."""
    usable = usable_aois(aois)
    basins = (
        usable.filter(has_label("basin"))
        .join(aois_in_region(aois, region), "aoi_id", "left_semi")
        .select("aoi_id", F.lit("basin").alias("kind"))
    )
    farms = usable.filter(has_label("agricultural_area")).select(
        "aoi_id", F.lit("agricultural_area").alias("kind")
    )
    return basins.unionByName(farms)


def distinct_targets(aois: DataFrame, region: Sequence[Sequence[float]] = geo.DEFAULT_REGION) -> DataFrame:
    return target_aois(aois, region).select("aoi_id").distinct()


def with_position(df: DataFrame, order_col: str, pos_col: str = "pos") -> DataFrame:
    """Number rows 0, 1, ... in ascending ``order_col`` without gathering them in one task.

    Rows are range-partitioned and sorted; each partition numbers its own rows, and a table of
    per-partition counts (one row per partition) gives every partition its starting offset.
    """
    sorted_df = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    mid = F.monotonically_increasing_id()
    numbered = sorted_df.select(
        "*",
        F.shiftright(mid, 33).alias("_part"),
        (mid - F.shiftleft(F.shiftright(mid, 33), 33)).alias("_local"),
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def aoi_page(
    aois: DataFrame,
    region: Sequence[Sequence[float]] = geo.DEFAULT_REGION,
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """A sorted page of distinct target AOI ids; ``pos`` is the position in the full list."""
    numbered = with_position(distinct_targets(aois, region), "aoi_id")
    page = numbered.filter(F.col("pos") >= offset)
    if limit is not None:
        page = page.filter(F.col("pos") < offset + limit)
    return page.select("aoi_id", "pos")
