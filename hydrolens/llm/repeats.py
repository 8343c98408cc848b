"""Passages that occur more than once anywhere in a corpus, removed word by word.

A window of consecutive words counts as repeated if the same words also start elsewhere. Comparing
all windows would move the corpus several times over, so every window names an anchor, the smallest
hash among its short word groups: equal windows have equal anchors, and neighbouring windows share
one. The windows of an anchor form a span. Spans whose anchor occurs once are done; spans that occur
again as a whole are repeated throughout; single windows are compared only where spans with a common
anchor differ, at the edges of a repeated passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.session import stored

WINDOW = 35
#: Words in the groups that anchors are chosen from.
GROUP = 4
KEPT_WORDS = 300_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


class Hashed:
    """Hashes of any run of words of one text, from sums over its prefixes."""

    def __init__(self, text: str | None, known: dict[bytes, int]):
        if len(known) > KEPT_WORDS:
            known.clear()
        words = (text or "").encode("utf-8", "replace").split()
        self.n = len(words)
        powers = np.full(self.n + 1, _BASE, np.uint64)
        powers[0] = 1
        back = np.full(self.n + 1, _INVERSE, np.uint64)
        back[0] = 1
        self.back = np.cumprod(back)
        own = np.fromiter(map(known.__getitem__, words), np.uint64, self.n)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(own * np.cumprod(powers)[:-1])])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` up to ``end``; the length counts too."""
        found = (self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64)
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))

    def spans(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows, anchor and hash of each span."""
        if self.n < window:
            return (np.empty(0, np.int64),) * 4
        at = np.arange(self.n - GROUP + 1)
        groups = self.runs(at, at + GROUP)
        view = sliding_window_view(groups, window - GROUP + 1)
        chosen = np.concatenate([i + view[i : i + 50_000].argmin(axis=1) + np.arange(len(view[i : i + 50_000])) for i in range(0, len(view), 50_000)])
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        n = np.diff(np.append(first, len(chosen)))
        return first, n, groups[chosen[first]].view(np.int64), self.runs(first, first + n + window - 1).view(np.int64)


def _without(text: str | None, marks, window: int) -> tuple[str | None, int, int]:
    """The text without the words of marked windows, its words before, and the words removed."""
    n = len((text or "").encode("utf-8", "replace").split())
    if marks is None or not len(marks):
        return text, n, 0
    cover = np.zeros(n + 1, np.int64)
    for mark in marks:
        cover[mark["at"]] += 1
        cover[mark["at"] + mark["n"] + window - 1] -= 1
    gone = np.cumsum(cover[:-1]) > 0
    kept, last = [], 0
    for m, out in zip(_WORD.finditer(text), gone):
        if out:
            kept.append(text[last : m.start()])
            last = m.end()
    return re.sub(r"([\x20\x09-\x0D])[\x20\x09-\x0D]+", r"\1", "".join(kept) + text[last:]), n, int(gone.sum())


def repeated_windows(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Repeated windows of ``rows`` (``id``, ``row``, ``text``): per ``id`` and ``row`` a list ``marks``
    of first windows ``at`` and numbers of windows ``n``."""

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = [Hashed(t, known).spans(window) for t in part["text"]]
                n = [len(f[0]) for f in found]
                at, count, anchor, span = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), n), "row": np.repeat(part["row"].to_numpy(), n),
                                    "at": at, "n": count, "anchor": anchor, "span": span})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                out = []
                for text, wanted in zip(part["text"], part["wanted"]):
                    own = Hashed(text, known)
                    for w in wanted:
                        at = np.arange(w["at"], w["at"] + w["n"])
                        out.append((np.full(len(at), w["span"]), at - w["at"], own.runs(at, at + window).view(np.int64)))
                span, offset, found = (np.concatenate(x) for x in zip(*out))
                yield pd.DataFrame({"span": span, "offset": offset, "window": found})

    all_spans = stored(rows.mapInPandas(spans, "id long, row long, at int, n int, anchor long, span long"), "spans")
    shared = all_spans.groupBy("anchor").agg(F.count("*").alias("times"), F.min("span").alias("low"), F.max("span").alias("high")).where("times > 1")
    hits = stored(all_spans.join(shared.select("anchor", (F.col("low") == F.col("high")).alias("alike")), "anchor").drop("anchor"), "shared-spans")
    differing = hits.where("not alike")
    kinds = differing.groupBy("span").agg(F.count("*").alias("times"), F.min(F.struct("id", "row", "at", "n")).alias("one"))
    wanted = kinds.groupBy(F.col("one.id").alias("of_id"), F.col("one.row").alias("of_row")).agg(
        F.collect_list(F.struct("span", F.col("one.at").alias("at"), F.col("one.n").alias("n"))).alias("wanted"))
    single = stored(
        rows.join(wanted, (F.col("id") == F.col("of_id")) & (F.col("row") == F.col("of_row")))
        .select("text", "wanted").mapInPandas(windows, "span long, offset int, window long").dropDuplicates(["span", "offset"]), "windows")
    again = single.groupBy("window").agg(F.count("*").alias("times")).where("times > 1").select("window")
    offsets = single.join(again, "window").groupBy("span").agg(F.collect_list("offset").alias("offsets"))
    known = kinds.select("span", "times").join(offsets, "span", "left").where("times > 1 or offsets is not null")
    marks = F.when(F.col("times") > 1, F.array(F.struct("at", "n"))).otherwise(
        F.transform("offsets", lambda o: F.struct((F.col("at") + o).alias("at"), F.lit(1).alias("n"))))
    return (
        hits.where("alike").select("id", "row", F.array(F.struct("at", "n")).alias("marks"))
        .union(differing.join(known, "span").select("id", "row", marks.alias("marks")))
        .groupBy("id", "row").agg(F.flatten(F.collect_list("marks")).alias("marks"))
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the columns ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``window`` consecutive words of its text that also starts
    anywhere else in the corpus, in the same text included; all runs are judged on the input, so
    every copy of a passage goes. Words are split at ASCII white space and compared as they are.
    Texts without repeats stay as they are; null texts stay null with 0 words, texts shorter than a
    window keep all words. Repeated rows are copies of each other, so their words go. Columns of
    ``docs`` that carry the name of a result are replaced.
    """
    own = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_row": F.xxhash64("doc_id", "text")})
    found = repeated_windows(own.select(F.col("_id").alias("id"), F.col("_row").alias("row"), "text"), window)
    cut = F.pandas_udf(
        lambda texts, marks: pd.DataFrame([_without(t, m, window) for t, m in zip(texts, marks)], columns=["text", "n_words", "n_removed"]),
        "text string, n_words long, n_removed long",
    )
    joined = own.join(found.select(F.col("id").alias("_of"), F.col("row").alias("_of_row"), "marks"),
                      (F.col("_id") == F.col("_of")) & (F.col("_row") == F.col("_of_row")), "left")
    out = joined.withColumn("_cut", cut(F.col("text"), F.col("marks")))
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return out.select(*(F.col("_cut.text").alias("text") if c == "text" else docs[c] for c in names), "_cut.n_words", "_cut.n_removed")
