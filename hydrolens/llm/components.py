"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.session import checkpoint_root


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for edges ``a``, ``b``.

    Alternates two steps until nothing changes: every node sends its smallest neighbour first to
    the larger and then to the smaller ones. The number of rounds grows with the logarithm of the
    longest chain, each round only takes minima and joins, and its result is checkpointed.
    Loops and repeated edges change nothing; nodes without a link to another are left out.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("to"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        small = large.join(least, F.col("a") == F.col("node"))
        links = (
            small.select(F.col("b").alias("a"), F.col("to").alias("b")).union(least.select("node", "to"))
            .where("a != b").distinct().checkpoint()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
