"""Language-model scores of documents: stupid backoff over word pairs, computed with joins.

A word scores its share among the words that follow the same word elsewhere in the corpus. If the
pair occurs nowhere else, the word's own share of the corpus counts, at a discount. Each document is
scored by the counts of all others, so that copies and long texts do not vouch for themselves.

Every count is exact. Each task holds the counts of the commonest words, which are nearly all that are
read, and of some common pairs. Rarer words and pairs are counted in tables partitioned by hash, which
grow with the corpus, where those of all documents meet. What a task holds saves shuffling and changes
no score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.session import stored

DISCOUNT = 0.4
#: Words whose counts every task holds, at most; they take 16 bytes each.
COMMON_WORDS = 2**21
#: Places for common pairs, as a power of 2; they take 16 MB.
PLACE_BITS = 20
#: Texts whose pairs may take a place, about. Other pairs are shuffled.
SAMPLED_TEXTS = 8_000
#: Words whose hashes a task keeps.
KEPT_WORDS = 300_000
#: Words that a task gathers before it counts them.
_GATHERED = 2_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Pairs are told apart by their first 48 bits: of a trillion different ones, 4 in 1,000 share their count.
_PAIR = np.uint64(0xFFFFFFFFFFFF0000)
#: Logarithms are whole numbers of this part of one, which keeps the shuffled rows short.
_UNIT = 2**20


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _words(texts, codes: _Codes) -> Iterator[np.ndarray]:
    """Hashes of the words of each text, split at ASCII white space."""
    for text in texts:
        if len(codes) > KEPT_WORDS:
            codes.clear()
        found = (text or "").encode("utf-8", "replace").split()
        yield np.fromiter(map(codes.__getitem__, found), np.uint64, len(found))


def _pairs(words: np.ndarray) -> np.ndarray:
    """The hash of each word with the one before it, which is 0 at the start of a text."""
    before = np.concatenate([np.zeros(1, np.uint64), words])[: len(words)]
    return ((before * _MIX) ^ words) & _PAIR


def _place(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def common_pairs(texts: DataFrame, n_texts: int) -> np.ndarray:
    """For each place, the pair that is commonest there in a sample of the texts, or 0."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [_pairs(words) for words in _words(batch["text"].iloc[at : at + 500], codes)]
                pair, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"place": _place(pair), "pair": pair.view(np.int64), "n": n})

    sample = texts.where(F.pmod(F.xxhash64("row"), F.lit(max(n_texts // SAMPLED_TEXTS, 1))) == 0)
    counted = sample.select("text").mapInPandas(count, "place int, pair long, n long").groupBy("place", "pair").agg(F.sum("n").alias("n"))
    found = counted.groupBy("place").agg(F.max_by("pair", F.struct("n", "pair")).alias("pair")).toArrow()
    out = np.zeros(1 << PLACE_BITS, np.uint64)
    out[found["place"].to_numpy()] = found["pair"].to_numpy().view(np.uint64)
    return out


def count_words(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """How often each word (``is_pair`` false) and each of the ``common`` pairs occurs: ``is_pair, key, n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, total = _Codes(), np.zeros(len(common), np.int64)

        def counted(parts: list[np.ndarray]) -> pd.DataFrame:
            key, n = np.unique(np.concatenate(parts), return_counts=True)
            return pd.DataFrame({"is_pair": False, "key": key.view(np.int64), "n": n})

        parts, size = [], 0
        for batch in batches:
            for words in _words(batch["text"], codes):
                pairs = _pairs(words)
                place = _place(pairs)
                np.add.at(total, place[common[place] == pairs], 1)
                parts.append(words)
                size += len(words)
                if size > _GATHERED:
                    yield counted(parts)
                    parts, size = [], 0
        if parts:
            yield counted(parts)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"is_pair": True, "key": common[some].view(np.int64), "n": total[some]})

    found = texts.select("text").mapInPandas(count, "is_pair boolean, key long, n long")
    return found.groupBy("is_pair", "key").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (sum over the words) and ``mean_log_score`` of every row of ``docs``.

    Words are split at white space and lower-cased. Null, empty and blank texts have 0 words, a sum
    of 0 and no mean. Repeated rows are scored each, by the counts of the other rows. A corpus of a
    single text gives each word the discounted share of a word never seen. Texts are read whole.
    Each task holds the counts of up to ``common_words`` words.
    """
    # numbered once, in files, so that no number ever moves to another text
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.lower("text").alias("text")), "texts", "zstd")
    starts = texts.where(F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).count()
    places = common_pairs(texts, starts)
    counts = stored(count_words(texts, places), "word-counts", "zstd")
    words = counts.where("not is_pair").select("key", "n")

    # the commonest words, down to a number of occurrences that keeps the table small
    sizes = words.groupBy("n").count().orderBy(F.desc("n")).toPandas()
    total = max(float((sizes["n"] * sizes["count"]).sum()), 1.0)
    held = sizes["count"].cumsum() <= common_words
    most_left = int(sizes["n"][~held].max()) if not held.all() else 0
    table = words.where((F.col("n") > most_left) & (F.col("n") > 1)).toArrow()
    order = np.argsort(table["key"].to_numpy().view(np.uint64))
    # closed by a key that no search passes
    keys = np.append(table["key"].to_numpy().view(np.uint64)[order], np.uint64(2**64 - 1))
    ns = np.append(table["n"].to_numpy()[order], 0)
    pair_ns = np.zeros(len(places), np.int64)
    found = counts.where("is_pair").toArrow()
    pair_ns[_place(found["key"].to_numpy().view(np.uint64))] = found["n"].to_numpy()

    def looked_up(words: np.ndarray):
        """Pairs of a text: hash, number, their words' places among its words, and how often others have each word.
        Words that are not in the table count -1, unless no other text can have them."""
        kinds, place, own = np.unique(words, return_inverse=True, return_counts=True)
        at = np.searchsorted(keys, kinds)
        others = np.where(keys[at] == kinds, np.maximum(ns[at] - own, 0), np.where(own >= most_left, 0, -1))
        pair, first, n = np.unique(_pairs(words), return_index=True, return_counts=True)
        word, before = place[first], np.where(first == 0, -1, place[first - 1])
        context = np.where(before < 0, starts - 1, others[before])
        return kinds, own, pair, n, word, before, others[word], context

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, out = batch.iloc[at : at + 500], []
                for row, words in zip(part["row"], _words(part["text"], codes)):
                    if not len(words):
                        out.append((np.full(1, row), np.array([4 * row + 1]), np.zeros(1, np.int64)))
                        continue
                    _, _, pair, n, _, _, after, context = looked_up(words)
                    known = (after >= 0) & (context >= 0)
                    pair, n, after, context = pair[known], n[known], after[known], context[known]
                    alone = np.log(DISCOUNT * np.maximum(after, 0.5) / total)
                    less = np.log(np.maximum(context, 1)) + alone
                    place = _place(pair)
                    common = places[place] == pair
                    elsewhere = np.where(common, pair_ns[place] - n, 0)
                    score = n @ alone + n @ np.where(elsewhere > 0, np.log(np.maximum(elsewhere, 1)) - less, 0)
                    # a pair with a word that no other text has is never seen elsewhere
                    some = ~common & (after > 0) & (context > 0)
                    value = (n[some] << 32) + np.rint(less[some] * _UNIT).astype(np.int64) + 2**31
                    # besides its pairs, a text has its number of words, and its score so far
                    key = np.append(pair[some].view(np.int64), [4 * row + 1, 4 * row + 2])
                    out.append((np.full(len(key), row), key, np.append(value, [len(words), round(float(score) * _UNIT)])))
                yield pd.DataFrame(dict(zip(("row", "pair", "value"), map(np.concatenate, zip(*out)))))

    found = texts.select("row", "text").mapInPandas(pairs, "row long, pair long, value long")
    # counted where they meet, so pairs are shuffled once; a pair has one row per text
    kind, n = F.col("pair").bitwiseAND(3), F.shiftright("value", 32)
    less = F.col("value").bitwiseAND(2**32 - 1) - 2**31
    others = F.sum(n).over(Window.partitionBy("pair")) - n
    score = F.when(kind == 2, F.col("value")).when((kind == 0) & (others > 0), n * (F.rint(F.log(others) * _UNIT).cast("long") - less)).otherwise(0)
    scores = found.select("row", F.when(kind == 1, F.col("value")).otherwise(0).alias("n_words"), score.alias("log_score"))

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, out = batch.iloc[at : at + 500], []
                for row, words in zip(part["row"], _words(part["text"], codes)):
                    if not len(words):
                        continue
                    kinds, own, pair, n, word, before, after, context = looked_up(words)
                    some = (after < 0) | (context < 0)
                    out.append((np.full(some.sum(), row), pair[some].view(np.int64), n[some]))
                    # a word to be counted has its hash and less than 0; others have the pair's hash, which keeps them apart
                    for known, place in ((after, word), (context, before)):
                        out[-1] += np.where(known < 0, kinds[place], pair)[some].view(np.int64), np.where(known < 0, -own[place], known)[some]
                if out:
                    yield pd.DataFrame(dict(zip(("row", "pair", "n", "word", "after", "before", "context"), map(np.concatenate, zip(*out)))))

    if most_left > 1:
        open_pairs = texts.select("row", "text").mapInPandas(rare, "row long, pair long, n long, word long, after long, before long, context long")
        counted = open_pairs.withColumn("others", F.sum("n").over(Window.partitionBy("pair")) - F.col("n"))
        for side, value in (("word", "after"), ("before", "context")):
            counted = counted.join(words.select(F.col("key").alias(side), F.col("n").alias("all")), side, "left")
            counted = counted.withColumn(value, F.when(F.col(value) < 0, F.col("all") + F.col(value)).otherwise(F.col(value))).drop("all")
        alone = F.log(DISCOUNT * F.greatest(F.col("after"), F.lit(0.5)) / total)
        value = F.when(F.col("others") > 0, F.log(F.try_divide("others", "context"))).otherwise(alone)
        scores = scores.unionByName(counted.select("row", F.lit(0).cast("long").alias("n_words"), F.rint(F.col("n") * value * _UNIT).cast("long").alias("log_score")))

    scored = scores.groupBy("row").agg(F.sum("n_words").alias("n_words"), (F.sum("log_score") / _UNIT).alias("log_score"))
    return texts.select("row", "doc_id").join(scored, "row").select("doc_id", "n_words", "log_score", F.try_divide("log_score", "n_words").alias("mean_log_score"))
