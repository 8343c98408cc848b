"""Coverage of grid cells by AOI polygons, the weights of every zonal reduction.

The exact covered area of a cell is the integral, along the polygon boundary, of the part of
the cell lying under each edge: with the edge clipped to the cell's column as x runs from xa to
xb, an edge contributes ``-(xb - xa) * mean(clamp(y - cell_bottom, 0, dy))``. Summing over the
edges of a ring gives the ring's area inside the cell (sign fixed by the ring's orientation, holes
subtracting).

An edge only has partial contributions in the rows it passes through; every row below it gets the
full ``-(xb - xa) * dy``. Instead of emitting those full rows per edge, each edge emits one
"carry" value just below its lowest row, and a running sum down each grid column spreads it.
The work is therefore proportional to the boundary length plus the number of covered cells,
never to edges times cells, and each window partition is one grid column of one AOI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.operators.aoi import usable_aois
from hydrolens.session import stored
from hydrolens.sources.tables import GridSpec

# Weights below this are rounding noise of the edge sums.
MIN_WEIGHT = 1e-10


def _ring_edges(aois: DataFrame) -> DataFrame:
    """One row per non-vertical polygon edge, with ``sgn`` fixing orientation so contributions
    add for outer rings and subtract for holes. The ring's signed area is computed once per
    ring (bound with a one-element transform) and carried on each edge."""
    rings = (
        aois.filter(F.col("geom_type") != "Point")
        .select("aoi_id", F.explode("polygons").alias("poly"))
        .select("aoi_id", F.posexplode("poly").alias("k", "ring"))
    )
    n = "size(ring)"
    twice_area = (
        f"aggregate(sequence(0, {n} - 1), 0D, (acc, i) -> acc + "
        f"(ring[i].x - ring[0].x) * (ring[(i + 1) % {n}].y - ring[0].y) - "
        f"(ring[(i + 1) % {n}].x - ring[0].x) * (ring[i].y - ring[0].y))"
    )
    edges = (
        f"transform(sequence(0, {n} - 1), i -> named_struct("
        f"'x1', ring[i].x, 'y1', ring[i].y, 'x2', ring[(i + 1) % {n}].x, 'y2', ring[(i + 1) % {n}].y, "
        f"'sgn', signum(a2) * (CASE WHEN k = 0 THEN 1D ELSE -1D END)))"
    )
    per_ring = F.expr(f"element_at(transform(array({twice_area}), a2 -> {edges}), 1)")
    return (
        rings.select("aoi_id", F.explode(per_ring).alias("e"))
        .select("aoi_id", "e.x1", "e.y1", "e.x2", "e.y2", "e.sgn")
        .filter((F.col("sgn") != 0) & (F.col("x1") != F.col("x2")))
    )


def _mean_clamped_height(ua, ub, h: float):
    """Mean of clamp(u, 0, h) for u varying linearly from ua to ub (numerically stable)."""
    lo, hi = F.least(ua, ub), F.greatest(ua, ub)
    a = F.least(F.greatest(lo, F.lit(0.0)), F.lit(h))
    b = F.least(F.greatest(hi, F.lit(0.0)), F.lit(h))
    above = F.greatest(hi - F.greatest(lo, F.lit(h)), F.lit(0.0))
    length = hi - lo
    integral = (b - a) * (a + b) / 2 + F.lit(h) * above
    return F.when(length > 0, integral / F.when(length > 0, length)).otherwise(a)


def cell_weights(aois: DataFrame, grid: GridSpec) -> DataFrame:
    """Fraction of each grid cell covered by each usable AOI: ``(aoi_id, ix, iy, weight)``.

    Planar degrees; MultiPolygon parts add; a Point gives weight 1 to the cell holding it.
    Only cells with positive coverage are returned.

    Each clipped edge emits its partial contributions (rows it crosses) and one carry just
    below; after one shuffle on (aoi_id, ix), a running sum down the column gives the covered
    area of those rows, and the rows between two of them (fully covered or empty) are filled
    in with the running carry.
    """
    usable = usable_aois(aois)
    h = grid.dy
    cell_area = grid.dx * grid.dy
    seg = (
        _ring_edges(usable)
        .withColumn("ex_lo", F.least("x1", "x2"))
        .withColumn("ex_hi", F.greatest("x1", "x2"))
        .withColumn("ix", F.explode(F.sequence(grid.col_of(F.col("ex_lo")), grid.col_of(F.col("ex_hi")))))
        .withColumn("cx0", grid.cell_x0(F.col("ix")))
        .withColumn("xa", F.greatest("ex_lo", "cx0"))
        .withColumn("xb", F.least("ex_hi", F.col("cx0") + F.lit(grid.dx)))
        .filter(F.col("xb") > F.col("xa"))
        .withColumn("slope", (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1")))
        .withColumn("ya", F.col("y1") + (F.col("xa") - F.col("x1")) * F.col("slope"))
        .withColumn("yb", F.col("y1") + (F.col("xb") - F.col("x1")) * F.col("slope"))
        # signed width in the edge's direction, times the ring's orientation fix
        .withColumn("w", (F.col("xb") - F.col("xa")) * F.signum(F.col("x2") - F.col("x1")) * F.col("sgn"))
        .withColumn("r_lo", grid.row_of(F.least("ya", "yb")))
        .withColumn("r_hi", grid.row_of(F.greatest("ya", "yb")))
    )

    # One generated row per crossed cell row, plus the carry row just below (iy = r_lo - 1).
    cy0 = grid.cell_y0(F.col("iy"))
    carry_row = F.col("iy") == F.col("r_lo") - 1
    sparse = (
        seg.select("aoi_id", "ix", "w", "ya", "yb", "r_lo", F.explode(F.sequence(F.col("r_lo") - 1, F.col("r_hi"))).alias("iy"))
        .select(
            "aoi_id",
            "ix",
            "iy",
            F.when(carry_row, F.lit(0.0))
            .otherwise(-F.col("w") * _mean_clamped_height(F.col("ya") - cy0, F.col("yb") - cy0, h))
            .alias("d"),
            F.when(carry_row, -F.col("w") * h).otherwise(F.lit(0.0)).alias("c"),
        )
        .repartition("aoi_id", "ix")
        .groupBy("aoi_id", "ix", "iy")
        .agg(F.sum("d").alias("d"), F.sum("c").alias("c"))
    )
    column = Window.partitionBy("aoi_id", "ix").orderBy(F.col("iy").desc())
    carried = sparse.select(
        "aoi_id",
        "ix",
        "iy",
        "d",
        F.sum("c").over(column.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("s"),
        F.lead("iy").over(column).alias("next_iy"),
    )
    # Each sparse row yields its own weight plus, when the next row down is further away, the
    # rows in between, which all carry the same running coverage. One generator keeps this a
    # single pass over the sparse rows.
    here = F.struct(F.col("iy").alias("iy"), ((F.col("d") + F.col("s")) / cell_area).alias("weight"))
    has_gap = F.col("next_iy").isNotNull() & (F.col("next_iy") < F.col("iy") - 1) & (F.col("s") / cell_area > MIN_WEIGHT)
    gap = F.when(
        has_gap,
        F.transform(
            F.sequence(F.col("next_iy") + 1, F.col("iy") - 1),
            lambda r: F.struct(r.alias("iy"), (F.col("s") / cell_area).alias("weight")),
        ),
    ).otherwise(F.array().cast("array<struct<iy:int,weight:double>>"))
    polys = (
        carried.select("aoi_id", "ix", F.explode(F.concat(F.array(here), gap)).alias("t"))
        .select("aoi_id", "ix", "t.iy", "t.weight")
        .filter(F.col("weight") > MIN_WEIGHT)
        .withColumn("weight", F.least(F.col("weight"), F.lit(1.0)))
    )
    # Spark may test a cell for NULL before it drops unusable shapes, which can lack the point
    point = F.get(F.get(F.get("polygons", F.lit(0)), F.lit(0)), F.lit(0))
    points = usable.filter(F.col("geom_type") == "Point").select(
        "aoi_id",
        grid.col_of(point["x"]).alias("ix"),
        grid.row_of(point["y"]).alias("iy"),
        F.lit(1.0).alias("weight"),
    )
    return polys.unionByName(points)


def shared_footprints(weights: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Group AOIs whose zonal means are identical: same cells with proportional weights.

    Returns ``(members, footprint_weights)``: ``members`` maps each ``aoi_id`` to a footprint
    id ``fid`` (the smallest aoi_id sharing it) and ``footprint_weights`` has the weights of
    each footprint under the column name ``aoi_id``, so every zonal operator runs per footprint
    unchanged. On a coarse grid many small AOIs fall inside the same cell; their series are then
    computed once, and :func:`expand_footprints` copies results back to every member.

    With ``materialize`` the weights are written once to the shared folder, and so is the footprint
    of each AOI, so that no later step computes them again.
    """
    if materialize:
        weights = stored(weights, "weights")
    totals = weights.groupBy("aoi_id").agg(F.sum("weight").alias("whole"))
    normalised = weights.join(totals, "aoi_id").withColumn("wn", F.col("weight") / F.col("whole"))
    # A footprint is told by its number of cells and two independent sums over their hashes, which
    # aggregate partially, so no row or task ever holds all cells of an AOI.
    cell = F.xxhash64("ix", "iy", "wn")
    per_aoi = normalised.groupBy("aoi_id").agg(
        F.count("*").alias("cells"), F.bit_xor(cell).alias("mixed"), F.sum(cell.cast("decimal(20,0)")).alias("added")
    )
    fp = ["cells", "mixed", "added"]
    ids = per_aoi.groupBy(*fp).agg(F.min("aoi_id").alias("fid"))
    tagged = per_aoi.join(ids, fp).select("aoi_id", "fid")
    if materialize:
        tagged = stored(tagged, "footprints")
    members = tagged.select("aoi_id", "fid")
    footprint_weights = (
        normalised.join(tagged.filter(F.col("aoi_id") == F.col("fid")).select("aoi_id"), "aoi_id")
        .select("aoi_id", "ix", "iy", F.col("wn").alias("weight"))
    )
    return members, footprint_weights


def expand_footprints(df: DataFrame, members: DataFrame) -> DataFrame:
    """Per-footprint results (keyed ``aoi_id`` = footprint id) copied to every member AOI, without their zone."""
    cols = [c for c in df.columns if c not in ("aoi_id", "zone")]
    # two numbers for each AOI go to every task, rather than all series to the tasks of their members
    return df.withColumnRenamed("aoi_id", "fid").join(F.broadcast(members), "fid").select("aoi_id", *cols)
