"""Quality of whole texts: ridge regression on random Fourier features of document statistics.

Each text becomes a short row of statistics (how it uses words, lines, signs and capitals). Random
Fourier features of those rows approximate a Gaussian kernel, so a linear fit on them bends around
every kind of junk. The fit needs only the normal equations, which every partition sums over its
own labelled rows; what reaches the driver has a fixed size, however many labels there are. Isotonic
calibration then turns the fitted values into shares of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.session import stored

FEATURES = 192
#: Width of the Gaussian kernel, in standard deviations of the statistics.
WIDTH = 2.5
RIDGE = 1e-3
#: Parts of the labelled rows; each is calibrated on a fit that has not seen it.
FOLDS = 5
#: Steps of the fitted value that calibration tells apart.
STEPS = 1000
#: Score from which a text counts as good.
GOOD = 0.5

STATISTICS = (
    "words", "word_length", "distinct_words", "repeated_words", "lines", "distinct_lines", "line_length",
    "capitals", "digits", "stops", "signs", "bars", "beyond_ascii",
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SIGN, _BAR, _BEYOND = range(8)
_KINDS = np.full(256, _SIGN, np.uint8)
for _range, _kind in (((97, 123), _LOWER), ((65, 91), _UPPER), ((48, 58), _DIGIT), ((9, 14), _SPACE), ((128, 256), _BEYOND)):
    _KINDS[slice(*_range)] = _kind
_KINDS[32] = _SPACE
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = _STOP
_KINDS[ord("|")] = _BAR


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text, in the order of ``STATISTICS``; all 0 without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    kinds = np.bincount(_KINDS[np.frombuffer(raw, np.uint8)], minlength=8)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters, seen = len(raw) - int(kinds[_SPACE]), len(words)
    return [
        float(np.log1p(seen)),
        float(np.log(letters / seen)),
        len(set(words)) / seen**0.9,  # long texts repeat more of their words
        sum(map(eq, words, words[1:])) / seen,
        float(np.log1p(len(lines))),
        len(set(lines)) / len(lines),
        float(np.log1p(len(raw) / len(lines))),
        int(kinds[_UPPER]) / max(int(kinds[_UPPER] + kinds[_LOWER]), 1),
        *(float(np.sqrt(kinds[kind] / letters)) for kind in (_DIGIT, _STOP, _SIGN, _BAR, _BEYOND)),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row of ``docs``, from its whole text."""

    @F.pandas_udf("array<float>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.select("doc_id", measure("text").alias("statistics"))


@dataclass
class QualityModel:
    """Scaling of the statistics, the random features, the ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    shares: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; a text with a higher fitted value never scores lower."""
        return calibrated(_features(rows, self.mean, self.scale) @ self.weights, self.knots, self.shares)


def _features(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of rows of statistics, and a constant."""
    rng = np.random.default_rng(12)
    waves = rng.normal(size=(len(STATISTICS), FEATURES)) / WIDTH
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    near = np.clip((rows - mean) / scale, -8, 8)
    return np.column_stack([np.cos(near @ waves + shift) * np.sqrt(2 / FEATURES), np.ones(len(rows))])


def calibrated(value: np.ndarray, knots: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The calibration curve at ``value``; a hundredth follows the value itself, so that level parts keep its order."""
    return 0.99 * np.interp(value, knots, shares) + 0.01 / (1 + np.exp(-np.clip(4 * (value - 0.5), -50, 50)))


def isotonic(value: np.ndarray, share: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the rising curve nearest to ``share``; neighbours that fall are pooled. ``value`` ascends."""
    blocks: list[list[float]] = []
    for v, s, w in zip(value, share, weight):
        blocks.append([v * w, s * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    v, s, w = np.array(blocks).T
    return v / w, s / w


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``fold``, ``statistics`` and ``good`` of the labelled rows that may be learned from."""
    known = (
        labels.select(F.col("doc_id").alias("of"), F.col("quality").cast("int").alias("good"))
        .where(F.col("good").isin(0, 1) & F.col("of").isNotNull() & ~held_out("of"))
        .groupBy("of").agg(F.min("good").alias("good"))
    )
    fold = F.pmod(F.xxhash64("of"), F.lit(FOLDS)).cast("int")
    return rows.join(known, F.col("doc_id") == F.col("of")).select(fold.alias("fold"), "statistics", "good")


def _summed(parts: DataFrame) -> np.ndarray:
    """The partitions' sums ``(fold, place, value)`` added up, one row per fold; its size is fixed."""
    total = parts.groupBy("fold", "place").agg(F.sum("value").alias("value")).toPandas()
    size = int(total["place"].max()) + 1 if len(total) else 0
    out = np.zeros((FOLDS, size))
    out[total["fold"], total["place"]] = total["value"]
    return out


def _per_fold(batches: Iterator[pd.DataFrame], summed) -> Iterator[pd.DataFrame]:
    """One row per fold and place of what ``summed`` returns for a partition's rows of that fold."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for fold, part in batch.groupby("fold"):
            found = summed(int(fold), np.stack(part["statistics"].to_numpy()).astype(float), part["good"].to_numpy(float))
            sums[int(fold)] = sums.get(int(fold), 0) + found
    for fold, values in sums.items():
        some = np.flatnonzero(values)
        yield pd.DataFrame({"fold": fold, "place": some, "value": values[some]})


_SUMS = "fold int, place int, value double"


def fit(rows: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from statistics ``(doc_id, statistics)`` and ``labels (doc_id, quality)``.

    All labelled documents count that are not held out. Null ids and labels teach nothing; of
    contradicting labels the worse counts. With labels of one class, or none, every text scores
    close to that class's side, or to one half.
    """
    known = stored(_labelled(rows, labels), "labelled-statistics")
    n = len(STATISTICS)

    def moments(_, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)])

    sums = _summed(known.mapInPandas(lambda batches: _per_fold(batches, moments), _SUMS)).sum(axis=0)
    if not len(sums):
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    sums = np.pad(sums, (0, 2 * n + 1 - len(sums)))
    mean = sums[1 : n + 1] / sums[0]
    scale = np.sqrt(np.maximum(sums[n + 1 :] / sums[0] - mean**2, 1e-4))

    def equations(_, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = _features(x, mean, scale)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y, [len(x)]])

    size = FEATURES + 1
    folds = _summed(known.mapInPandas(lambda batches: _per_fold(batches, equations), _SUMS))
    folds = np.pad(folds, ((0, 0), (0, size * size + size + 1 - folds.shape[1])))

    def solved(total: np.ndarray) -> np.ndarray:
        ridge = RIDGE * max(total[-1], 1) / FEATURES * np.eye(size)
        ridge[-1, -1] = 1e-9
        return np.linalg.solve(total[: size * size].reshape(size, size) + ridge, total[size * size : -1])

    whole = folds.sum(axis=0)
    weights, without = solved(whole), np.array([solved(whole - own) for own in folds])

    def steps(fold: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        value = np.clip(_features(x, mean, scale) @ without[fold], -0.5, 1.5)
        at = np.minimum(((value + 0.5) / 2 * STEPS).astype(int), STEPS - 1)
        return np.concatenate([np.bincount(at, minlength=STEPS), np.bincount(at, y, STEPS), np.bincount(at, value, STEPS)])

    found = _summed(known.mapInPandas(lambda batches: _per_fold(batches, steps), _SUMS)).sum(axis=0)
    count, good, value = np.pad(found, (0, 3 * STEPS - len(found))).reshape(3, STEPS)
    some = count > 0
    knots, shares = isotonic(value[some] / count[some], good[some] / count[some], count[some])
    return QualityModel(mean, scale, weights, knots, shares)


def score_statistics(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` with ``score``, the probability that a text of these statistics is good."""

    @F.pandas_udf("double")
    def score(found: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(found.to_numpy()).astype(float)) if len(found) else [], dtype=float)

    return rows.withColumn("score", score("statistics"))


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    Each text is read whole and once. Null, empty and blank texts all have the statistics of an
    empty text and are scored by them. Repeated rows and rows with a null id are scored each; an
    empty table gives no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = stored(document_statistics(docs), "statistics")
    scored = score_statistics(rows, fit(rows, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
