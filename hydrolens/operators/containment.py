"""Which polygons hold which points, without comparing every point with every polygon.

Each polygon is laid on a grid whose cells fit its size, so a continent and a farm both take a few
hundred cells. A cell that no edge enters is wholly inside or wholly outside, so points in inner cells
match by key alone; only points in cells on the border are tested against the outline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions import geometry as geo

# A polygon's longer side spans more than half this many cells of its level, and at most this many.
CELLS = 32

# Edges are widened by this many degrees, so that rounding never leaves a border cell out.
MARGIN = 1e-9


def _cell(value: Column, level: Column) -> Column:
    """Cell of a coordinate at a level; its cells are 2 to the power of ``level`` degrees wide."""
    return F.floor(value / F.pow(F.lit(2.0), level)).cast("long")


def _levelled(shapes: DataFrame) -> DataFrame:
    """``aoi_id``, ``polygons``, ``level`` and box of each polygon; points hold nothing."""
    b = geo.bounds()
    boxed = shapes.where("geom_type != 'Point'").select(
        "aoi_id", "polygons", *(getattr(b, c).alias(c) for c in ("minx", "miny", "maxx", "maxy")))
    side = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"), F.lit(1e-6))
    return boxed.withColumn("level", F.ceil(F.log2(side / CELLS)).cast("int"))


def _border_cells(levelled: DataFrame) -> DataFrame:
    """``aoi_id``, ``level``, ``cx``, ``cy`` of all cells that an edge enters or touches."""
    ring = levelled.select("aoi_id", "level", F.explode(F.flatten("polygons")).alias("ring"))
    ends = "transform(sequence(0, size(ring) - 1), i -> struct(ring[i] AS a, ring[(i + 1) % size(ring)] AS b))"
    edge = ring.select("aoi_id", "level", F.inline(F.expr(ends)))
    low, high = F.least("a.x", "b.x"), F.greatest("a.x", "b.x")
    column = F.explode(F.sequence(_cell(low - MARGIN, F.col("level")), _cell(high + MARGIN, F.col("level")))).alias("cx")
    edge = edge.select("aoi_id", "level", "a", "b", column)
    # the part of the edge within this column of cells
    size = F.pow(F.lit(2.0), F.col("level"))
    slope = F.coalesce(F.try_divide(F.col("b.y") - F.col("a.y"), F.col("b.x") - F.col("a.x")), F.lit(0.0))

    def height(x: Column) -> Column:
        inside = F.least(F.greatest(x, F.least("a.x", "b.x")), F.greatest("a.x", "b.x"))
        return F.col("a.y") + (inside - F.col("a.x")) * slope

    ya, yb = height(F.col("cx") * size), height((F.col("cx") + 1) * size)
    steep = F.abs(F.col("b.x") - F.col("a.x")) < MARGIN  # all heights of the edge lie in one column
    bottom = F.when(steep, F.least("a.y", "b.y")).otherwise(F.least(ya, yb))
    top = F.when(steep, F.greatest("a.y", "b.y")).otherwise(F.greatest(ya, yb))
    rows = F.explode(F.sequence(_cell(bottom - MARGIN, F.col("level")), _cell(top + MARGIN, F.col("level")))).alias("cy")
    return edge.select("aoi_id", "level", "cx", rows).distinct()


def points_in_polygons(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """``point_id`` and ``aoi_id`` of every polygon that holds a point, its outer boundary included.

    ``points`` has ``point_id``, ``x`` and ``y``; a point without coordinates lies nowhere. ``shapes``
    are usable AOIs. Holes are outside, their edge is not.
    """
    levelled = _levelled(shapes)
    border = _border_cells(levelled)
    levels = [r.level for r in levelled.select("level").distinct().collect()]  # 30 at most, from metres to the globe
    located = points.where("x is not null and y is not null").withColumn("level", F.explode(F.lit(levels).cast("array<int>"))).select(
        "point_id", "x", "y", "level", _cell(F.col("x"), F.col("level")).alias("cx"), _cell(F.col("y"), F.col("level")).alias("cy"))
    on_border = located.join(border, ["level", "cx", "cy"]).join(levelled.select("aoi_id", "polygons"), "aoi_id")
    tested = on_border.where(geo.holds_point("polygons", "x", "y")).select("point_id", "aoi_id")
    inner = located.join(_inner_cells(levelled, border), ["level", "cx", "cy"]).select("point_id", "aoi_id")
    return inner.unionByName(tested)


def _inner_cells(levelled: DataFrame, border: DataFrame) -> DataFrame:
    """Cells wholly inside: no edge enters them, and their centre is inside."""
    level = F.col("level")
    cells = levelled.select("aoi_id", "level", "polygons", "miny", "maxy", F.explode(F.sequence(_cell(F.col("minx"), level), _cell(F.col("maxx"), level))).alias("cx"))
    cells = cells.select("aoi_id", "level", "cx", F.explode(F.sequence(_cell(F.col("miny"), level), _cell(F.col("maxy"), level))).alias("cy"))
    clear = cells.join(border, ["aoi_id", "level", "cx", "cy"], "left_anti")
    # neighbours in a column with no border between them are all inside or all outside, so one test serves a run
    column = Window.partitionBy("aoi_id", "level", "cx").orderBy("cy")
    runs = clear.withColumn("run", F.col("cy") - F.row_number().over(column)).groupBy("aoi_id", "level", "cx", "run").agg(
        F.min("cy").alias("low"), F.max("cy").alias("high"))
    size = F.pow(F.lit(2.0), level)
    middle = runs.withColumn("x", (F.col("cx") + 0.5) * size).withColumn("y", (F.col("low") + 0.5) * size)
    inside = middle.join(levelled.select("aoi_id", "polygons"), "aoi_id").where(geo.holds_point("polygons", "x", "y"))
    return inside.select("aoi_id", "level", "cx", F.explode(F.sequence("low", "high")).alias("cy"))
