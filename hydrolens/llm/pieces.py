"""Sampled subword segmentations of whole texts, and their decoding without loss.

All ways to cut a word into vocabulary pieces form a lattice. A forward pass sums the weight of the
paths to each position; a backward pass then draws one path in proportion to its weight. The draws
are seeded by the row's key, so a row gets the same segmentation on every run and executor.

Pieces never reach over the start of a word, so the forward pass runs once per distinct word of many
texts and the backward pass runs on all words of a text at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of text whose distinct words share one forward pass; bounds a task's memory.
LETTERS_AT_ONCE = 1_000_000
#: Odd factor of the hash by which pieces are looked up.
FACTOR = 0x9E3779B97F4A7C15
#: Odd factor that spreads the hashes of short pieces over all first bits.
SPREAD = np.uint64(0xD6E8FEB86659FD93)
_WORD = re.compile(r" *[^ \n]+|\n| +").findall


@dataclass
class Lattices:
    """Forward passes of many words. Each letter of a word is a state; edges are sorted by state."""

    words: dict[str, int]
    first: np.ndarray  # first state of each word
    start: np.ndarray  # first edge of each state
    reach: np.ndarray  # per edge: its state plus the cumulative probability within the state
    size: np.ndarray  # letters of its piece
    piece: np.ndarray  # its piece, or -1 minus the code point of a letter outside the vocabulary


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """Evenly spread numbers below 1 that depend on seed and step only."""
    x = seed + np.uint64((step + 1) * FACTOR & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)) / 2**52


class PieceLattice:
    """The pieces of a SentencePiece model, with spaces instead of the model's space mark."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.bytes: list[bytes] = [b""] * n
        self.byte_id, self.weight = {}, {}
        # merge-based models score a piece by its negative rank; its weight then falls with the rank
        ranked = min((model.get_score(i) for i in range(n) if not model.is_byte(i)), default=0) < -1000
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[3:-1], 16)] = i
                self.bytes[i] = bytes([int(piece[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace("▁", " ")
                if " " in text.lstrip(" ") or "\n" in text:
                    raise ValueError(f"{path}: the piece {piece!r} reaches over the start of a word")
                self.bytes[i] = text.encode()
                score = model.get_score(i)
                self.weight[text] = (i, 1 / (10 - score) if ranked else float(np.exp(score)))
        if len(self.byte_id) < 256:
            raise ValueError(f"{path}: the model has no pieces for single bytes, so decoding would lose text")
        self.longest = max(map(len, self.weight))
        self.least = min(w for _, w in self.weight.values())
        coded = np.array([self._hash(piece) for piece in self.weight], np.uint64) * SPREAD
        order = np.argsort(coded)
        self.hashes = coded[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError(f"{path}: two pieces share a hash")
        # by the first bits of a hash: whether any piece has them, and the first that does
        prefix = self.hashes >> np.uint64(44)
        self.maybe, self.near = np.zeros(1 << 20, bool), np.zeros(1 << 20, np.int32)
        self.maybe[prefix] = True
        self.near[prefix[::-1]] = np.arange(len(prefix), dtype=np.int32)[::-1]
        self.crowd = int(np.unique(prefix, return_counts=True)[1].max())  # most pieces with the same first bits
        ids, weights = zip(*self.weight.values())
        self.ids, self.weights = np.array(ids, np.int32)[order], np.array(weights)[order]

    @staticmethod
    def _hash(piece: str) -> int:
        found = 1
        for c in piece:
            found = (found * FACTOR + ord(c)) & 0xFFFFFFFFFFFFFFFF
        return found

    def forward(self, words: set[str]) -> Lattices:
        """The forward pass over distinct words, grouped by length."""
        order = sorted(words, key=len)
        lengths = np.fromiter(map(len, order), np.int64, len(order))
        first = np.concatenate([[0], np.cumsum(lengths)])
        edges, at = [], 0
        while at < len(order):
            # as many words at once as fit 200,000 letters, each counted as long as the longest
            ahead = lengths[at : at + 200_000]
            end = at + max(1, int(np.searchsorted(ahead * np.arange(1, len(ahead) + 1), 200_000, side="right")))
            edges.append(self._forward(order[at:end], lengths[at:end], first[at:end]))
            at = end
        before = np.cumsum([0] + [len(e[0]) for e in edges])
        start = np.concatenate([[0], *(e[3] + n for e, n in zip(edges, before))])
        joined = []
        for k in range(3):  # one kind of array after the other, so that little is held twice
            joined.append(np.concatenate([e[k] for e in edges]) if edges else np.empty(0))
            edges = [(*e[:k], None, *e[k + 1 :]) for e in edges]
        reach, size, piece = joined
        return Lattices(dict(zip(order, range(len(order)))), first, start, reach, size, piece)

    def _edges(self, letters: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces within words: word, last letter, size, weight and id of each."""
        found = []
        coded = np.ones(letters.shape, np.uint64)
        for size in range(1, min(self.longest, letters.shape[1]) + 1):
            coded = coded[:, : letters.shape[1] - size + 1] * np.uint64(FACTOR) + letters[:, size - 1 :]
            spread = coded * SPREAD
            word, letter = np.nonzero(self.maybe[spread >> np.uint64(44)] & inside[:, size - 1 :])
            wanted = spread[word, letter]
            near = self.near[wanted >> np.uint64(44)]
            for _ in range(self.crowd - 1):
                near += (self.hashes[near] < wanted) & (near < len(self.hashes) - 1)
            true = self.hashes[near] == wanted
            word, letter, near = word[true].astype(np.int32), (letter[true] + size - 1).astype(np.int32), near[true]
            found.append((word, letter, np.full(len(word), size, np.uint8), self.weights[near], self.ids[near]))
            if size == 1:  # letters outside the vocabulary are written as bytes
                rest = inside.copy()
                rest[word, letter] = False
                word, letter = np.nonzero(rest)
                code = letters[word, letter].astype(np.int64)
                n_bytes = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                found.append((word.astype(np.int32), letter.astype(np.int32), np.ones(len(word), np.uint8), self.least**n_bytes, (-1 - code).astype(np.int32)))
        return tuple(map(np.concatenate, zip(*found)))

    def _forward(self, words: list[str], lengths: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        n, width = len(words), int(lengths[-1])
        letters = np.array(words, dtype=f"<U{width}").view("<u4").reshape(n, width)
        word, letter, size, weight, piece = self._edges(letters, np.arange(width) < lengths[:, None])
        order = np.argsort(letter.astype(np.uint16) if width < 2**16 else letter, kind="stable")
        word, letter, size, weight, piece = (x[order] for x in (word, letter, size, weight, piece))
        ends = np.searchsorted(letter, np.arange(width + 1))
        # weight of all paths to the positions before a letter, nearest first; only ratios matter,
        # so the nearest always has 1
        total = np.zeros((n, min(self.longest, width)))
        total[:, 0] = 1
        for i in range(width):
            own = slice(ends[i], ends[i + 1])
            weight[own] *= total[word[own], size[own] - 1]
            whole = np.bincount(word[own], weight[own], n)
            weight[own] /= whole[word[own]]
            whole[whole == 0] = 1  # past the end of a shorter word
            total[:, 1:] = total[:, :-1] / whole[:, None]
            total[:, 0] = 1
        state = first[word] + letter
        order = np.argsort(state, kind="stable")
        state, size, piece, share = state[order], size[order], piece[order], weight[order]
        last = np.append(state[1:] != state[:-1], True)
        # the shares of a state add up to 1, so one running sum serves all states
        reach = np.minimum(np.cumsum(share) + first[0], state + (1 - 1e-9))
        reach[last] = state[last] + 1
        return reach, size, piece, np.flatnonzero(last) + 1

    def sample(self, lattices: Lattices, texts: list[list[str]], seeds: list[int]) -> list[np.ndarray]:
        """Backward pass: per text the piece ids of one drawn segmentation of its words."""
        n = np.fromiter(map(len, texts), np.int64, len(texts))
        word = np.fromiter((lattices.words[w] for text in texts for w in text), np.int64, n.sum())
        base, at = lattices.first[word], lattices.first[word + 1]
        place = np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)
        seed = np.repeat(np.array(seeds, np.uint64), n) * np.uint64(FACTOR) ^ place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        who = np.arange(len(word))
        drawn: list[tuple[np.ndarray, np.ndarray]] = []
        count = np.zeros(len(word), np.int64)
        while len(who):
            wanted = at - 1 + _uniform(seed[who], len(drawn))
            edge = lattices.start[at - 1]
            low = np.flatnonzero(lattices.reach[edge] <= wanted)
            while len(low):
                edge[low] += 1
                low = low[lattices.reach[edge[low]] <= wanted[low]]
            drawn.append((who, lattices.piece[edge]))
            count[who] += 1
            at = at - lattices.size[edge]
            left = at > base[who]
            at, who = at[left], who[left]
        ids, last = np.empty(count.sum(), np.int64), np.cumsum(count) - 1
        for step, (some, found) in enumerate(drawn):
            ids[last[some] - step] = found
        ends = np.append(0, np.cumsum(count))[np.append(0, np.cumsum(n))]
        return [self._spelled(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """Ids with the letters outside the vocabulary written as bytes."""
        if len(ids) and ids.min() < 0:
            ids = np.array([i for x in ids.tolist() for i in ((x,) if x >= 0 else map(self.byte_id.get, chr(-1 - x).encode()))])
        return ids.astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode()[1:]


@lru_cache(maxsize=2)
def _lattice(path: str) -> PieceLattice:
    return PieceLattice(path)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` (decoding gives back the text) of every row.

    The segmentation is drawn by ``doc_id``: rows with the same id and text get the same pieces,
    whatever the partitioning; null is an id like any other. Null and empty texts have no pieces;
    texts are read whole. ``model_file`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model_file)
        for batch in batches:
            part = np.cumsum(pc.utf8_length(batch.column("text")).to_numpy(zero_copy_only=False)) // LETTERS_AT_ONCE
            ends = [*(np.flatnonzero(np.diff(part)) + 1), len(batch)]
            for start, end in zip([0, *ends], ends):  # texts become Python objects, and pieces leave, part by part
                some = batch.slice(start, end - start)
                texts = some.column("text").to_pylist()
                words = [_WORD(" " + t) if t else [] for t in texts]
                ids = lattice.sample(lattice.forward(set().union(*words)), words, [crc32(k.encode()) for k in some.column("key").to_pylist()])
                same = [lattice.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pieces, pa.array(same, pa.bool_())], ["doc_id", "piece_ids", "lossless"])

    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    coded = rows.mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, piece_ids array<int>, lossless boolean")
    return coded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "lossless")


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` with ``text``, decoded from ``piece_ids`` letter by letter; no pieces give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = _lattice(model_file)
        for batch in batches:
            yield pd.Series([lattice.decode(ids.tolist()) if ids is not None else "" for ids in batch], dtype=object)

    return rows.withColumn("text", decode("piece_ids"))
