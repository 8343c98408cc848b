"""From raw documents to training pieces: the corpus operators as one pipeline.

Each stage takes (spark, docs, sf_dir), works on all that the one before it kept and returns the
columns of ``documents``; the last returns subword pieces. ``run`` writes each result to the shared
folder and starts the next stage from those files, so a lost executor repeats one stage at most.

In every stage null, empty and very long texts, null and repeated ids are rows like any other, an empty
table gives an empty table, and further columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm import decontaminate, near_dedup, pieces, repeats, toxicity
from hydrolens.llm.jobs import table, tokenizer_path
from hydrolens.session import stored


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns as ``own``, so that no name can clash with one of an operator."""
    return docs.select("doc_id", "text", F.struct("*").alias("own"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxic score; the model learns from the labelled ones among them."""
    model = toxicity.train_on_labels(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_texts(_packed(docs), model).where(F.col("score") < toxicity.TOXIC).select("own.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles.

    Of repeated rows one stays; documents without words or without an id all stay."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 35 or more words that occur elsewhere."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return repeats.remove_repeats(_packed(docs)).select(*(new.get(c, F.col("own")[c]).alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    row = F.xxhash64(docs["doc_id"], docs["text"])  # ids can be null or shared
    leaks = decontaminate.find_leaks(docs.select(row.alias("doc_id"), "text"), table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, row == leaks["doc_id"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled subword pieces of each document, checked by decoding them."""
    return pieces.encode_texts(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
