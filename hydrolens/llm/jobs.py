"""Ready-made corpus jobs: each is a function of (spark, root) over the tables in that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm import decontaminate, licences, lm_scores, near_dedup, neighbours, page_text, pieces, quality, repeats, token_counts, toxicity


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names in every Python process."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labelled ones."""
    docs = table(spark, root, "documents")
    model = toxicity.train_on_labels(docs, table(spark, root, "labels"))
    scored = toxicity.score_texts(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learned from two thirds of the labelled ones."""
    return quality.score_texts(table(spark, root, "documents"), table(spark, root, "labels"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page."""
    return page_text.extract_main_text(table(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document, and whether it exceeds 1,024 tokens."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json")).drop("text")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices found in each document."""
    return licences.find_licences(table(spark, root, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and of which."""
    return decontaminate.mark_leaks(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled subword segmentation of each document, checked by decoding it."""
    return pieces.encode_texts(table(spark, root, "documents"), tokenizer_path("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 percent of their word pairs, and the one of each to keep."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), size=2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, how many lie in passages repeated elsewhere, and a digest of the rest."""
    left = repeats.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How predictable each document's words are from all other documents."""
    return lm_scores.score_texts(table(spark, root, "documents"))
