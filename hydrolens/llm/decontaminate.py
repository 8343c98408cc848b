"""Documents that leak benchmark items, found by spaced seeds that tolerate changed words.

A seed hashes some of the words of a short window and ignores the others, so a hit survives when an
ignored word was replaced. Seeds of documents are joined to seeds of benchmark items; each hit
fixes how the two texts align, and the aligned words around it decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.words import hashed, plain_words

#: Words that count (1) and words that are ignored (0) in a window. Every overlap of 10 to 13 words
#: with as many changed words as EQUAL allows has a hit of one of these ...
MASKS = ("11101", "100111")
#: ... and with this one, so has every item of ``LEAST_WORDS`` to 9 words.
SHORT_ITEMS_MASK = "1101001"
#: Items of fewer words have to occur unchanged.
LEAST_WORDS = 6
#: An overlap is this many aligned words, or the whole item if it has fewer ...
OVERLAP = 13
#: ... of which this share is equal.
EQUAL = 0.75
#: Benchmark seeds are broadcast up to this number (about 200 MB); beyond it they are shuffled.
BROADCAST_SEEDS = 4_000_000
#: Words of a text that are searched at a time.
BLOCK = 256


def _seeds(words: Column, starts: Column, masks: tuple[str, ...]) -> Column:
    """Position and seed hash for every start and mask; null hashes where a window leaves the text."""

    def seed(i: Column, mask: str) -> Column:
        inside = F.get(words, i + (len(mask) - 1)).isNotNull()
        return F.when(inside, F.xxhash64(F.lit(int(mask, 2)), *(F.get(words, i + o) for o, m in enumerate(mask) if m == "1")))

    return F.flatten(F.transform(starts, lambda i: F.array(*(F.struct(i.alias("at"), seed(i, mask).alias("seed")) for mask in masks))))


def _least_equal(words: Column) -> Column:
    return F.ceil(F.least(F.size(words), F.lit(OVERLAP)) * EQUAL)


def find_leaks(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``equal_words`` of each benchmark item that overlaps a document.

    Null and empty texts and items overlap nothing. Items of fewer than ``LEAST_WORDS`` words have
    to occur as they are. Repeated rows give one result; a null ``doc_id`` is kept as an id of its own.
    """
    items = benchmark.select("item_id", hashed(plain_words(F.col("text"))).alias("item")).where(F.size("item") > 0).distinct()
    short = sorted(r.n for r in items.select(F.size("item").alias("n")).where("n < 10").distinct().collect())
    if any(n >= LEAST_WORDS for n in short):
        masks = (*masks, SHORT_ITEMS_MASK)
    whole = tuple("1" * n for n in short if n < LEAST_WORDS)
    starts = F.sequence(F.lit(0), F.size("item") - 1)
    marks = items.where(F.size("item") >= LEAST_WORDS).select("item_id", F.explode(_seeds(F.col("item"), starts, masks)).alias("s"))
    for mask in whole:
        marks = marks.unionByName(items.where(F.size("item") == len(mask)).select(
            "item_id", F.explode(_seeds(F.col("item"), F.array(F.lit(0)), (mask,))).alias("s")))
    marks = marks.select("item_id", F.col("s.seed").alias("seed"), F.col("s.at").alias("item_at")).where("seed is not null")

    texts = docs.select("doc_id", hashed(plain_words(F.col("text"))).alias("words"))
    # blocks begin with the words before them, and end with those that windows and overlaps reach
    lead, longest = OVERLAP - 1, max(map(len, masks + whole))
    blocks = (
        texts.select("doc_id", F.size("words").alias("n"), F.concat(F.array_repeat(F.lit(None).cast("long"), lead), "words").alias("words"))
        .select("doc_id", F.explode_outer(F.transform(
            F.sequence(F.lit(0), F.floor(F.greatest(F.col("n") - 1, F.lit(0)) / BLOCK).cast("int")),
            lambda b: F.struct((b * BLOCK - lead).alias("before"), F.slice("words", b * BLOCK + 1, BLOCK + 2 * lead + longest).alias("part")),
        )).alias("b")).select("doc_id", "b.before", "b.part")
    )
    inner = F.sequence(F.lit(lead), F.least(F.size("part"), F.lit(lead + BLOCK)) - 1)
    seeds = (
        blocks.where(F.size("part") > lead).select("doc_id", "before", "part", F.explode_outer(_seeds(F.col("part"), inner, masks + whole)).alias("s"))
        .select("doc_id", "before", "part", F.col("s.seed").alias("seed"), F.col("s.at").alias("at"))
    )
    if marks.count() <= BROADCAST_SEEDS:
        # most hits are chance: the words around them tell before anything is shuffled
        around = sum((
            F.when(F.get("part", F.col("at") + o) == F.get("item", F.col("item_at") + o), 1).otherwise(0)
            for o in range(-lead, longest + lead)
        ), F.lit(0))
        hits = seeds.join(F.broadcast(marks), "seed").join(F.broadcast(items), "item_id").where(around >= _least_equal(F.col("item")))
    else:
        hits = seeds.drop("part").join(marks, "seed")
    hits = hits.select("doc_id", "item_id", (F.col("before") + F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = (
        hits.withColumnRenamed("doc_id", "of").join(items, "item_id")
        .join(texts, F.col("of").eqNullSafe(F.col("doc_id")))
    )
    equal = F.transform("item", lambda w, j: F.coalesce(
        F.when(j + F.col("shift") >= 0, (F.get(F.col("words"), j + F.col("shift")) == w).cast("int")), F.lit(0)))
    span = F.least(F.size("equal"), F.lit(OVERLAP))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("equal") - span + 1),
        lambda s: F.aggregate(F.slice("equal", s, span), F.lit(0), lambda a, x: a + x),
    )
    return (
        pairs.select("doc_id", "item_id", equal.alias("equal"))
        .where(F.array_max(windows) >= _least_equal(F.col("equal")))
        .groupBy("doc_id", "item_id").agg(F.max(F.aggregate("equal", F.lit(0), lambda a, x: a + x)).alias("equal_words"))
    )


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``contaminated`` and ``item_ids`` (the leaked items) for every row of ``docs``.

    Rows that share a ``doc_id`` share the result.
    """
    found = find_leaks(docs, benchmark).groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids")
    )
