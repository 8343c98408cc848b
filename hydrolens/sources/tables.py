"""Reading the raw tables and the grid specification of each cube."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "aois",
    "aoi_uploads",
    "grid_specs",
    "rain",
    "seasonal_forecast",
    "scenes",
    "pixels",
    "event_posts",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class GridSpec:
    """A regular lon/lat grid: cell (ix, iy) covers [x0+ix*dx, x0+(ix+1)*dx) x [y0+iy*dy, ...)."""

    x0: float
    y0: float
    dx: float
    dy: float

    def cell_x0(self, ix):
        return F.lit(self.x0) + ix.cast("double") * F.lit(self.dx)

    def cell_y0(self, iy):
        return F.lit(self.y0) + iy.cast("double") * F.lit(self.dy)

    def col_of(self, x):
        return F.floor((x - F.lit(self.x0)) / F.lit(self.dx)).cast("int")

    def row_of(self, y):
        return F.floor((y - F.lit(self.y0)) / F.lit(self.dy)).cast("int")


def grid_spec(grid_specs: DataFrame, cube: str) -> GridSpec:
    """The grid of one cube.

    ``grid_specs`` holds one row per cube, so reading the matching row to the driver is a
    bounded metadata read, like reading a schema; the numbers then become literals that
    Catalyst folds into every expression and pushes into scans.
    """
    row = grid_specs.filter(F.col("cube") == cube).select("x0", "y0", "dx", "dy").first()
    if row is None:
        raise ValueError(f"no grid specification for cube {cube!r}")
    return GridSpec(float(row.x0), float(row.y0), float(row.dx), float(row.dy))


class Tables:
    """Lazy access to the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def grid(self, cube: str) -> GridSpec:
        return grid_spec(self.grid_specs, cube)
