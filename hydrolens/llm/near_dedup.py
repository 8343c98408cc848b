"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them.

A register holds the smallest of a document's hashed shingles on an exponential scale, so registers
of two sets merge by maximum and agree about as often as the sets overlap. Documents whose registers
agree on a whole band meet in a bucket. How all registers of a pair compare gives the likelihood of
each overlap; pairs that may reach the threshold are checked on their full sets.

Copies with equal sets are one node from the start. A bucket first links its members to two of them,
which connects groups of near copies without forming all their pairs. Members of buckets that are
still in different components are then compared by their rarest shingles, which finds every link
left between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.components import smallest_reachable
from hydrolens.session import stored

BANDS, ROWS = 24, 4  # misses 3 in a million pairs that are exactly at the threshold
#: Steps of the registers' exponential scale.
BASE = 1.001
#: Least shared part of two sets of shingles, in percent.
PERCENT = 80
#: Pairs whose likeliest overlap is below this are not checked: six standard errors of 96 registers.
LEAST_ESTIMATE = 0.55
KEPT_WORDS = 300_000

_RANDOM = np.random.default_rng(20)
_FACTORS = (_RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_OFFSETS = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)
_MIX = _RANDOM.integers(0, 2**63, 2 + ROWS, dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, hashes: dict, size: int = 2) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words count as one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z only, ASCII space only
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1)
    mixed = np.full(n, len(words) if len(words) < size else size, np.uint64)
    for k in range(min(size, len(h))):
        mixed = (mixed ^ h[k : k + n]) * _MIX[0]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row each."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    keys = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        mixed = keys * factor + offset
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        least[:, i] = np.minimum.reduceat(mixed, starts)
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketches(size: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                if len(hashes) > KEPT_WORDS:
                    hashes.clear()
                part = batch.iloc[at : at + 500]
                sets = [shingle_set(t, hashes, size) for t in part["text"]]
                some = [i for i, s in enumerate(sets) if len(s)]
                rows = np.zeros((len(sets), BANDS * ROWS), np.uint16)
                if some:
                    rows[some] = registers([sets[i] for i in some])
                bands = np.arange(BANDS, dtype=np.uint64) * _MIX[1]
                for k in range(ROWS):
                    bands = (bands ^ rows[:, k::ROWS].astype(np.uint64)) * _MIX[2 + k]
                    bands ^= bands >> np.uint64(31)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "n_shingles": [len(s) for s in sets],
                    "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "registers": [r.tobytes() for r in rows], "bands": list(bands.view(np.int64)),
                })

    return sketch


def likeliest_overlap(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity under which the registers' larger, smaller and equal counts are likeliest."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    overlap = np.linspace(0, 1, 101)[None, :] * most

    def part(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    up, down = part(share - (1 - share) * overlap), part(1 - share - share * overlap)
    even = np.maximum(1 - up - down, 1e-9)
    likelihood = above * np.log(up) + below * np.log(down) + (a.shape[1] - above - below) * np.log(even)
    return np.take_along_axis(overlap, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _overlaps(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series(dtype="float64")
    rows = [np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b)]
    return pd.Series(np.concatenate([
        likeliest_overlap(rows[0][i : i + 2000], rows[1][i : i + 2000], n_a.to_numpy()[i : i + 2000], n_b.to_numpy()[i : i + 2000])
        for i in range(0, len(a), 2000)
    ]))


def _full_sets(nodes: DataFrame, sets: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node`` and ``shingles``, the whole shingle sets of some nodes."""

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 200):
                if len(hashes) > KEPT_WORDS:
                    hashes.clear()
                part = batch.iloc[at : at + 200]
                found = [shingle_set(t, hashes, size) for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in found], "shingles": [s.view(np.int64) for s in found]})

    texts = docs.join(nodes, F.col("doc_id") == F.col("node"), "left_semi").select("doc_id", "text")
    keys = sets.select("node", F.col("set_key").alias("key"))
    return (
        texts.mapInPandas(full, "doc_id long, set_key binary, shingles array<long>")
        .join(keys, (F.col("doc_id") == F.col("node")) & (F.col("set_key") == F.col("key")))
        .dropDuplicates(["node"]).select("node", "shingles")
    )


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sizes and registers allow the overlap."""
    overlap = F.pandas_udf(_overlaps, "double")
    a, b = (sets.select(*(F.col(c).alias(f"{c}_{k}") for c in ("node", "n_shingles", "registers"))) for k in "ab")
    return (
        pairs.join(a, F.col("a") == F.col("node_a")).join(b, F.col("b") == F.col("node_b"))
        .where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
        .where(overlap("registers_a", "registers_b", "n_shingles_a", "n_shingles_b") >= LEAST_ESTIMATE).select("a", "b")
    )


def _confirmed(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap enough."""
    one, two = (whole.select(F.col("node").alias(f"node_{k}"), F.col("shingles").alias(f"shingles_{k}")) for k in "ab")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        pairs.join(one, F.col("a") == F.col("node_a")).join(two, F.col("b") == F.col("node_b"))
        .where(100 * both >= percent * (F.size("shingles_a") + F.size("shingles_b") - both)).select("a", "b")
    )


def _pairs_between(parts: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Every pair ``a``, ``b`` of different components that can overlap enough, and few others.

    With shingles in one order, rarest first, two such sets share a shingle so early in both that
    enough is left behind it for the rest of the overlap. Copies that share only common passages do
    not, so no group forms all its pairs.
    """
    shingles = parts.join(whole, "node").select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    times = shingles.groupBy("shingle").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
    ranked = (
        shingles.join(times.select("shingle", "times", (F.col("low") != F.col("high")).alias("mixed")), "shingle")
        .groupBy("node", "component", "n").agg(F.sort_array(F.collect_list(F.struct("times", "shingle", "mixed"))).alias("order"))
    )
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    early = ranked.select("node", "component", "n", F.posexplode(F.slice("order", F.lit(1), first.cast("int"))).alias("at", "s")).where("s.mixed").select(
        "node", "component", "n", "at", F.col("s.shingle").alias("shingle"))
    early = stored(early, "early-shingles")
    # of each shingle's components the largest stays on one side, so its members do not meet
    largest = early.groupBy("shingle", "component").agg(F.count("*").alias("members")).groupBy("shingle").agg(
        F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1")
    x = early.join(largest, "shingle").where("component != largest").select("shingle", *(F.col(c).alias(f"{c}_x") for c in ("node", "component", "n", "at")))
    left = F.least(F.col("n") - F.col("at"), F.col("n_x") - F.col("at_x"))
    return (
        early.join(x, "shingle").where((F.col("component") != F.col("component_x")) & ((100 + percent) * left >= percent * (F.col("n") + F.col("n_x"))))
        .select(F.least("node", "node_x").alias("a"), F.greatest("node", "node_x").alias("b")).distinct()
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles share at least ``percent`` of
    their union; ``component_id`` is the smallest ``doc_id`` reachable over links, ``kept`` marks
    the document that has it. Words are split at ASCII white space and compared without the case
    of A to Z. A text with fewer words than ``size`` is one shingle; null, empty and blank texts have
    none and are linked with nothing. Rows with a null ``doc_id`` are linked with nothing and have
    no component. Repeated rows get one component and are all kept if it is theirs. Columns of
    ``docs`` other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(
        docs.mapInPandas(_sketches(size), "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>"),
        "sketches",
    )
    sets = (
        rows.where("doc_id is not null and n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"), F.first("bands").alias("bands"))
    )
    sets = stored(sets, "sets")
    members = sets.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    stars = members.join(shared, "band").select(F.explode(F.array("low", "high")).alias("a"), F.col("node").alias("b")).where("a != b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    met = members.join(shared.select("band"), "band")
    whole = stored(_full_sets(met.select("node").distinct(), sets, docs, size), "shingles")
    links = stored(_confirmed(_likely(stars, sets, percent), whole, percent), "links")
    parts = smallest_reachable(links)

    # buckets whose members are not all connected yet
    placed = met.join(parts.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").select(
        "band", "node", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one != other").select("band")
    open_ = stored(placed.join(apart, "band").select("node", "component").distinct(), "open")
    more = stored(_confirmed(_pairs_between(open_, whole, percent), whole, percent), "more-links")
    if more.limit(1).count():
        parts = smallest_reachable(links.union(more))

    keys = sets.select("set_key", "node").join(parts.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    return (
        rows.select("doc_id", "n_shingles", "set_key").join(keys, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Of repeated rows one stays. Documents without words, and those with a null id, all stay.
    """
    kept = near_duplicates(docs, size, percent).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))
