"""Toxicity of whole texts: a support vector machine over a gapped string kernel.

The subsequence kernel compares two strings by the letter sequences they share, letting gaps pass
at a price, so ``id-io.t`` and ``idxiot`` stay close to ``idiot``. A document is compared with a
landmark string by its best matching word. The landmarks (word fragments typical of the toxic
training texts) give a Nyström map of that kernel, on which a linear machine is trained and its
margins are turned into probabilities. Some toxic texts hold no single telling word but many words
of one stem; so the machine also sees which stems begin an unusual share of a text's words.

Learning runs on a bounded sample of the labelled rows; scoring reads every text whole, in
parallel, and computes the kernel once per distinct word of a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP = 0.6  # weight of every letter a matched subsequence spans
LENGTH = 3  # letters of a subsequence
LANDMARKS = 48
STEMS = 24
#: A stem has to find this many more toxic training texts than five times the others it finds.
LEAST_GAIN = 5
#: Score from which a text counts as toxic.
TOXIC = 0.7
#: Labelled texts of each class used for training; a documented bound, chosen by hash of the id.
SAMPLE_PER_CLASS = 2000
#: Sentences of a toxic training text that may serve as examples of their own.
SENTENCES = 50
#: Distinct words whose kernel rows a task keeps; a full table is emptied.
KEPT_WORDS = 300_000

_NOT_WORD = re.compile(r"[\W_]+")
_SENTENCE = re.compile(r"[.!?\n]+")
_SPELLED_OUT = re.compile(r"(?<!\S)\w(?:\s\w){3,}(?!\S)")


def words_of(text: str) -> set[str]:
    """Distinct lower-case words; signs inside a word are dropped and spelled-out words joined."""
    text = text.lower()
    found = set(text.split())
    for m in _SPELLED_OUT.finditer(text):
        found.add("".join(m[0].split()))
    return found


def _letters(strings: list[str]) -> np.ndarray:
    """Strings as rows of code points, padded with 0."""
    width = max(1, max(map(len, strings), default=1))
    return np.array(strings, dtype=f"<U{width}").view("<u4").reshape(len(strings), width).astype(np.int32)


def _near(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Word and landmark pairs in which the word has all letters of the landmark but one at most."""
    def present(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), 256), np.float32)
        out[np.arange(len(rows))[:, None], np.where(rows > 0, rows % 255 + 1, 0)] = 1
        return out[:, 1:]

    marks = present(t)
    return np.argwhere(present(s) @ marks.T >= np.maximum(marks.sum(axis=1) - 1, 1))


def subsequence_kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Gap-weighted count of shared subsequences of ``LENGTH`` letters, words by landmarks.

    Pairs in which the word lacks two or more of the landmark's letters count as 0.
    """
    s, t = _letters(words), _letters(landmarks)
    total = np.zeros((len(words), len(landmarks)), np.float32)
    pairs = _near(s, t)
    for at in range(0, len(pairs), 8192):
        i, j = pairs[at : at + 8192].T
        total[i, j] = _aligned(s[i].T.copy(), t[j].T.copy())
    return total


def _aligned(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """The kernel of each pair; both arrays hold one letter position per row, 0 as padding."""
    steps, n = t.shape
    t = np.where(t == 0, -1, t)
    total = np.zeros(n, np.float32)
    # state[i][k]: weight of subsequences of i letters that end before letter k of the landmark
    state = [np.full((steps + 1, n), i == 0, np.float32) for i in range(LENGTH)]
    for column in s:
        hits = (t == column) * np.float32(GAP * GAP)
        total += (hits * state[LENGTH - 1][:-1]).sum(axis=0)
        for i in range(LENGTH - 2, -1, -1):
            run = hits * state[i][:-1]
            for k in range(1, steps):
                run[k] += GAP * run[k - 1]
            state[i + 1] *= GAP
            state[i + 1][1:] += run
    return total


@dataclass
class ToxicityModel:
    """Landmarks, the Nyström map, the machine's weights and the probability curve."""

    landmarks: list[str]
    stems: dict[str, float]  # with the least share of words
    norms: np.ndarray
    root: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def word_rows(self, words: list[str]) -> np.ndarray:
        """Kernel rows of words: the normalised kernel, cubed so that weak matches fade."""
        rows = np.empty((len(words), len(self.landmarks)), np.float32)
        clean = [w if w.isalpha() else _NOT_WORD.sub("", w) for w in words]
        order = np.argsort(np.fromiter(map(len, clean), np.int64, len(clean)), kind="stable")
        for at in range(0, len(order), 4000):
            part = order[at : at + 4000]
            rows[part] = subsequence_kernel([clean[i] for i in part], self.landmarks)
        rows = np.minimum(rows / self.norms, 1.5) ** 3
        begins = np.array([[w.startswith(stem) for stem in self.stems] for w in clean], np.float32).reshape(len(words), len(self.stems))
        return np.column_stack([np.where(rows < 0.05, 0, rows), begins])

    def features(self, docs: Iterable[set[str]], known: dict[str, int], table: list[np.ndarray]) -> np.ndarray:
        """One row per document: the best match of any of its words with each landmark, and 1 for each stem that begins enough words.

        ``known`` and ``table`` keep the kernel rows of words between calls; most words match no
        landmark and share row 0.
        """
        docs = list(docs)
        if not table:
            table.append(np.zeros((1, len(self.landmarks) + len(self.stems)), np.float32))
        new = list(set().union(*docs).difference(known))
        if new:
            rows = self.word_rows(new)
            some = np.flatnonzero(rows.any(axis=1))
            known.update(dict.fromkeys(new, 0))
            known.update(zip([new[i] for i in some], range(len(table[0]), len(table[0]) + len(some))))
            table[0] = np.concatenate([table[0], rows[some]])
        marks, least = len(self.landmarks), np.array(list(self.stems.values()))
        out = np.zeros((len(docs), table[0].shape[1]), np.float32)
        for i, words in enumerate(docs):
            if rows := [row for row in map(known.__getitem__, words) if row]:
                found = table[0][rows]
                out[i, :marks] = found[:, :marks].max(axis=0)
                out[i, marks:] = (found[:, marks:].sum(axis=0) - 1) / len(words) >= least
        return out

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = (features @ self.root) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))


def _fragments(word: str) -> set[str]:
    return {word[i : i + n] for n in (4, 5, 6) for i in range(len(word) - n + 1)}


def choose_landmarks(docs: list[set[str]], toxic: np.ndarray, most: int = LANDMARKS) -> list[str]:
    """Word fragments that occur in many toxic and few other texts, without near repeats."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for words, label in zip(docs, toxic):
        if label:
            seen[1].update(set().union(*(_fragments(w) for w in words)) if words else ())
    least = max(2, int(0.004 * toxic.sum()))
    wanted = {f for f, n in seen[1].items() if n >= least}
    for words, label in zip(docs, toxic):
        if not label:
            seen[0].update({f for w in words for f in _fragments(w) if f in wanted})
    pos, neg = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    score = {f: seen[1][f] / pos * np.log((seen[1][f] + 0.5) / pos / ((seen[0][f] + 0.5) / neg)) for f in wanted}
    out: list[str] = []
    taken: set[str] = set()
    for f in sorted(wanted, key=lambda f: (-score[f], -len(f), f)):
        parts = {f[i : i + 4] for i in range(len(f) - 3)}
        if score[f] > 0 and not parts & taken:
            out.append(f)
            taken |= parts
        if len(out) == most:
            break
    return out or ["toxic"]


def choose_stems(docs: list[set[str]], toxic: np.ndarray, most: int = STEMS) -> dict[str, float]:
    """Word beginnings whose share of a text's distinct words tells toxic texts, with the least share.

    One word less than found counts, as a single one can be chance in a short text.
    """
    shares: dict[str, list[tuple[float, int]]] = {}
    for i, words in enumerate(docs):
        clean = [_NOT_WORD.sub("", w) for w in words]
        for stem, n in Counter(w[:k] for w in clean for k in (3, 4, 5, 6) if len(w) >= k).items():
            if n > 1:
                shares.setdefault(stem, []).append(((n - 1) / len(words), i))
    found = []
    for stem, rows in shares.items():
        if sum(toxic[i] for _, i in rows) < LEAST_GAIN:
            continue
        rows.sort(reverse=True)
        share = np.array([v for v, _ in rows] + [0.0])
        gain = np.where(share[:-1] > share[1:], np.cumsum([1 if toxic[i] else -5 for _, i in rows]), 0)
        at = int(gain.argmax())
        if gain[at] >= LEAST_GAIN:  # the cut-off lies halfway to the next text
            found.append((stem, float(share[at] + share[at + 1]) / 2, {i for _, i in rows[: at + 1]}))
    out: dict[str, float] = {}
    taken: set[int] = set()
    while found and len(out) < most:
        gains = [(sum(1 if toxic[i] else -5 for i in ids - taken), len(stem), stem, least, ids) for stem, least, ids in found]
        gain, _, stem, least, ids = max(gains, key=lambda g: g[:3])
        if gain < LEAST_GAIN:
            break
        out[stem] = least
        taken |= ids
    return out


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, classes weighted equally, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    balance = np.where(y > 0, 1 / max(1, (y > 0).sum()), 1 / max(1, (y < 0).sum())) * len(y) / 2
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost * balance[inside]
        new = np.linalg.solve(ridge + (a.T * c) @ a, (a.T * c) @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], float(w[-1])


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """A model from labelled texts; with one class only, it gives every text that class's side."""
    label = np.array(toxic, dtype=bool)
    docs = [words_of(t or "") for t in texts]
    marks = choose_landmarks([{_NOT_WORD.sub("", w) for w in words} for words in docs], label)
    stems = choose_stems(docs, label)
    own = subsequence_kernel(marks, marks)
    norms = np.maximum(np.diag(own), 1e-9).astype(np.float32)
    gram = np.minimum((own / norms + (own / norms).T) / 2, 1.5) ** 3
    value, vector = np.linalg.eigh(gram)
    root = np.eye(len(marks) + len(stems))
    root[: len(marks), : len(marks)] = (vector / np.sqrt(np.maximum(value, 0.05))) @ vector.T
    model = ToxicityModel(marks, stems, norms, root.astype(np.float32), np.zeros(len(root)), 0.0, 1.0, 0.0)
    if label.all() or not label.any():
        model.bias = 3.0 if len(label) and label.all() else -3.0
        return model
    # One insult in a sentence is enough: the sentences of toxic texts that match a fragment which
    # clean texts hardly hold are positive examples of their own.
    known, table = {}, []
    x = model.features(docs, known, table)
    telling = (x[label] > 0.9).mean(axis=0) > 100 * (x[~label] > 0.9).mean(axis=0)
    telling[len(marks) :] = False
    sentences = [
        {_NOT_WORD.sub("", w) for w in words_of(part)}
        for t, toxic_text in zip(texts, label) if toxic_text
        for part in _SENTENCE.split(t or "")[:SENTENCES]
    ]
    own = model.features(sentences, known, table)
    own = own[(own[:, telling] > 0.9).any(axis=1)]
    x = np.concatenate([x, own])
    label = np.concatenate([label, np.ones(len(own), bool)])
    y = np.where(label, 1.0, -1.0)
    model.weights, model.bias = _fit_machine(x @ model.root, y)
    margin = (x @ model.root) @ model.weights + model.bias
    a, b = 2.0, 0.0  # Platt's curve, with softened targets
    target = np.where(label, (label.sum() + 1) / (label.sum() + 2), 1 / ((~label).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -50, 50)))
        g = np.array([((p - target) * margin).sum() + 1e-3 * (a - 2), (p - target).sum()])
        v = p * (1 - p) + 1e-9
        h = np.array([[(v * margin**2).sum() + 1e-3, (v * margin).sum()], [(v * margin).sum(), v.sum() + 1e-6]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(h, g), -2, 2)
    model.slope, model.offset = float(max(a, 0.1)), float(b)
    return model


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and as many other labelled, not held-out texts.

    The sample is chosen by a hash of the id, so it is the same on every run. Rows with a null id,
    label or text teach nothing; of contradicting labels the toxic one counts.
    """
    known = (
        labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .where(F.col("toxic").isin(0, 1) & F.col("id").isNotNull() & ~held_out("id"))
        .groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    order = F.xxhash64("id")
    part = [known.where(F.col("toxic") == c).orderBy(order, "id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(part[0].unionByName(part[1]))  # at most 2 * per_class ids
    rows = (
        docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body")).where(F.col("body").isNotNull())
        .join(chosen, "id").groupBy("id").agg(F.max("toxic").alias("toxic"), F.min("body").alias("body"))
        .orderBy("id").collect()
    )
    return train([r.body for r in rows], [r.toxic for r in rows])


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    One output row per input row; null and empty texts get the score of a text without any match.
    A column already called ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        table: list[np.ndarray] = []
        for texts in batches:
            out = np.empty(len(texts))
            for at in range(0, len(texts), 200):
                if len(known) > KEPT_WORDS:
                    known.clear()
                    table.clear()
                part = texts.iloc[at : at + 200]
                out[at : at + len(part)] = model.probability(model.features([words_of(t or "") for t in part], known, table))
            yield pd.Series(out)

    return docs.withColumn("score", score(F.col(text)))
