"""Token counts of whole texts under a byte-level BPE vocabulary, without building id lists.

A BPE never merges across pre-tokens, so a text's count is the sum of its pre-tokens' piece
counts. Natural text repeats its pre-tokens, so each task encodes every distinct one once, keeps
the piece counts in a bounded table and joins them to the occurrences of each document.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split of the byte-level vocabulary: contractions, letters, digits, other signs, white space.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same split for texts without the characters on which the two pattern libraries differ
#: (numbers that are not digits, and four separators); it takes half the time.
_PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+").findall
_FULL = regex.compile(PRE_TOKEN).findall
_DIFFER = re.compile(
    "[\x1c-\x1f" + "".join(c for c in map(chr, range(0x80, 0x10000)) if unicodedata.category(c) in ("No", "Nl")) + "]"
).search
_ASTRAL = re.compile("[\U00010000-\U0010ffff]").search
#: Piece counts kept per worker; a full table is emptied, which costs time but no correctness.
KEPT_PRE_TOKENS = 1_500_000

TEXTS_AT_ONCE = 100


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that a byte-level BPE never merges across."""
    return _FULL(text) if _DIFFER(text) or _ASTRAL(text) else _PLAIN(text)


class PieceCounter:
    """Counts tokens of texts as the tokenizer file defines them, special strings included."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex"):
            raise ValueError(f"{path}: only byte-level BPE files without normaliser are supported")
        self.tokenizer = Tokenizer.from_str(json.dumps(spec | {"truncation": None, "padding": None}))
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces: dict[str, int] = {}

    def learn(self, pre_tokens: set[str]) -> None:
        """Encode the pre-tokens not seen yet, each once."""
        if len(self.pieces) > KEPT_PRE_TOKENS:
            self.pieces.clear()
        new = list(pre_tokens.difference(self.pieces))
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            self.pieces.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string of the vocabulary is one token."""
        found, counts = [], []
        for text in texts:
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                counts.append(len(parts) - 1)
                found.append([p for part in parts for p in pre_tokens(part)])
            else:
                counts.append(0)
                found.append(pre_tokens(text))
        self.learn(set().union(*found))
        return [n + sum(map(self.pieces.__getitem__, f)) for n, f in zip(counts, found)]


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    One output row per input row, in every case: null and empty texts count 0 bytes and 0 tokens,
    repeated rows are counted each, a text of any length is read whole. Columns of ``docs`` that
    carry the name of a result are replaced. ``tokenizer_file`` must be readable on every executor.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_file)
        for texts in batches:
            parts = (texts.iloc[at : at + TEXTS_AT_ONCE].tolist() for at in range(0, len(texts), TEXTS_AT_ONCE))
            yield pd.Series([n for part in parts for n in counter.count(part)], dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": tokens(whole)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
