"""Exact nearest neighbours by a block matrix join with small-integer tiles.

Vectors are packed into blocks. Blocks of queries meet blocks of candidates on a grid, so both
sides are copied a bounded number of times and every pair meets once. A tile multiplies the 8-bit
versions of its vectors, which gives each distance within a known error; only pairs that can still
be among a query's nearest are computed on the original vectors, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and in a block of candidates.
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096

#: Pairs whose distances are computed exactly at a time.
EXACT_PAIRS = 1 << 16


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, empty or zero and has finite components only."""
    v = F.col(vector)
    return vectors.where(
        v.isNotNull() & (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(v, lambda x: x != 0)
    )


def _quantised(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit versions, their scales and squared norms, and the length of what rounding lost."""
    scale = np.abs(v).max(axis=1) / 127
    small = np.rint(v / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, (back**2).sum(axis=1), np.sqrt(((v - back) ** 2).sum(axis=1)) * (1 + 1e-9)


def _packed(rows: DataFrame, blocks: int, key: str) -> DataFrame:
    """Vectors dealt into ``blocks`` blocks: per block its ids and its vectors as bytes."""

    def pack(_, block: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(block["v"].to_numpy()).astype(np.float64)
        return pd.DataFrame({key: [block[key].iloc[0]], "ids": [block["id"].to_numpy().tobytes()], "vectors": [vectors.tobytes()]})

    dealt = rows.select(F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias(key), "id", "v")
    return dealt.groupBy(key).applyInPandas(pack, f"{key} int, ids binary, vectors binary")


def _near_pairs(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> np.ndarray:
    """Which candidates can be among each query's ``k`` nearest, judged by the 8-bit versions."""
    q8, q_scale, q_norm, q_lost = _quantised(q)
    c8, c_scale, c_norm, c_lost = _quantised(c)
    # candidates that lost much more than most would loosen the limit of all; they are always kept
    wide = (c_lost > 4 * np.median(c_lost)) | (c_norm > 1e30)
    lost = q_lost + np.max(c_lost, where=~wide, initial=0)
    error = 2e-6 * (q_norm + np.max(c_norm, where=~wide, initial=0)) + 1e-37
    # products of 8-bit integers stay exact in single precision up to 1,000 components
    kind = np.float32 if q.shape[1] <= 1000 else np.float64
    with np.errstate(over="ignore", invalid="ignore"):
        # squared distances less the query's own squared length
        about = q8.astype(kind) @ c8.astype(kind).T
        about *= c_scale.astype(kind)
        about *= (-2 * q_scale).astype(kind)[:, None]
        about += c_norm.astype(kind)
    seen = np.flatnonzero(np.isin(c_ids, q_ids))
    own = q_ids[:, None] == c_ids[seen]
    about[:, wide] = np.inf
    about[:, seen] = np.where(own, np.inf, about[:, seen])
    # the k-th smallest of the least values of disjoint groups is no less than the k-th smallest value
    groups = about.shape[1] // 16
    least = about[:, : 16 * groups].reshape(len(q), 16, groups).min(axis=1) if groups >= k else about
    at = min(k, least.shape[1]) - 1
    kth = np.partition(least, at, axis=1)[:, at].astype(np.float64)
    limit = (np.sqrt(np.maximum(kth + q_norm + error, 0)) + 2 * lost) ** 2 * (1 + 1e-6) - q_norm + error
    limit[q_norm > 1e30] = np.inf
    near = ~(about > limit[:, None])
    near[:, wide] = True
    near[:, seen] &= ~own
    return near


def nearest_in_tile(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's ``k`` nearest of the candidates as arrays of query ids, ids and distances."""
    row, col = np.nonzero(_near_pairs(q_ids, q, c_ids, c, k))
    # whole queries at a time, so that few vectors are held even where most pairs are near
    ends = np.searchsorted(row, np.arange(len(q)), side="right")
    start = 0
    while start < len(row):
        fits = int(np.searchsorted(ends, start + EXACT_PAIRS, side="right")) - 1
        end = int(ends[max(fits, row[start])])
        r, i = row[start:end], col[start:end]
        exact = np.sqrt(((c[i] - q[r]) ** 2).sum(axis=1))
        order = np.lexsort((c_ids[i], exact, r))
        r, i, exact = r[order], i[order], exact[order]
        best = np.arange(len(r)) - np.searchsorted(r, r) < k
        yield q_ids[r[best]], c_ids[i[best]], exact[best]
        start = end


def nearest_neighbours(candidates: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's ``k`` nearest.

    A query never finds its own id. With fewer candidates all are returned; ties go to the smaller
    id. Vectors that are null, empty, zero or not finite take no part, nor do rows with a null id;
    rows that repeat an id and vector count once. All vectors must have one length. Other columns
    of the inputs are ignored.
    """

    def rows(table: DataFrame) -> DataFrame:
        return usable(table.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("v")), "v").where("id is not null").distinct()

    asked, found = rows(queries), rows(candidates)
    q_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    c_blocks = max(1, -(-found.count() // CANDIDATE_BLOCK))
    left = _packed(asked, q_blocks, "q_block")
    # each query block is sent to every candidate block: the queries are the smaller side
    left = left.select("q_block", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
                       F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("c_block"))
    tiles = _packed(found, c_blocks, "c_block").join(left, "c_block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples():
                q_ids, c_ids = np.frombuffer(tile.q_ids, np.int64), np.frombuffer(tile.ids, np.int64)
                q = np.frombuffer(tile.q_vectors).reshape(len(q_ids), -1)
                c = np.frombuffer(tile.vectors).reshape(len(c_ids), -1)
                for query, found_id, score in nearest_in_tile(q_ids, q, c_ids, c, k):
                    yield pd.DataFrame({"query_id": query, "vec_id": found_id, "score": score})

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        tiles.select("q_ids", "q_vectors", "ids", "vectors").mapInPandas(search, "query_id long, vec_id long, score double")
        .dropDuplicates(["query_id", "vec_id", "score"]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
