"""Pixel classifiers learned from labelled pixels: a Gaussian for each class over a few bands.

Training needs only counts, sums and products of the bands per class, which Spark adds up where the
pixels are; nothing but those few numbers reaches the driver. The difference of the two log densities
is a quadratic in the bands, so classifying is a built-in column expression. The weights are saved as
a file of their own, and classification starts from that file.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.sources.sinks import read_snapshot, write_snapshot

# Shares of labelled pixels that should keep their label, overall and within each class. The cut-off
# is put where both are exceeded most.
LEAST_AGREEMENT = 0.9
LEAST_IN_CLASS = 0.8

# Steps of the score among which the cut-off is chosen.
STEPS = 400


@dataclass(frozen=True)
class PixelClassifier:
    """``True`` where constant + weights . (bands, products of bands) exceeds ``cut``."""

    bands: tuple[str, ...]
    constant: float
    linear: tuple[float, ...]
    products: tuple[float, ...]  # in the order of _pairs
    cut: float = 0.0

    def score(self) -> Column:
        """The score of a pixel as a column expression; NULL where a band is NULL."""
        total = F.lit(self.constant)
        for band, weight in zip(self.bands, self.linear):
            total = total + F.col(band) * weight
        for (a, b), weight in zip(_pairs(self.bands), self.products):
            total = total + F.col(a) * F.col(b) * weight
        return total

    def predict(self) -> Column:
        return self.score() > F.lit(self.cut)

    def predict_array(self, stack: np.ndarray) -> np.ndarray:
        """The mask of a (height, width, bands) array; pixels with a missing band are ``False``."""
        n = len(self.bands)
        total = self.constant + stack @ np.array(self.linear)
        for (a, b), weight in zip(_pairs(range(n)), self.products):
            total = total + stack[..., a] * stack[..., b] * weight
        return np.nan_to_num(total, nan=-np.inf) > self.cut


def _pairs(bands: Sequence) -> list[tuple]:
    return list(combinations_with_replacement(bands, 2))


def _class_sums(labelled: DataFrame, bands: Sequence[str], label: str) -> dict[bool, np.ndarray]:
    """Per class: number of pixels, sums of the bands and sums of their products."""
    sums = [F.count("*").cast("double"), *(F.sum(b) for b in bands), *(F.sum(F.col(a) * F.col(b)) for a, b in _pairs(bands))]
    rows = labelled.groupBy(F.col(label).alias("_class")).agg(*(s.alias(f"_s{i}") for i, s in enumerate(sums))).collect()
    return {r[0]: np.array(r[1:], dtype=float) for r in rows}


def _gaussian(sums: np.ndarray, n_bands: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Constant, linear and quadratic part of a class's log density."""
    n, mean = sums[0], sums[1 : n_bands + 1] / sums[0]
    spread = np.zeros((n_bands, n_bands))
    for (a, b), total in zip(_pairs(range(n_bands)), sums[n_bands + 1 :]):
        spread[a, b] = spread[b, a] = total / n - mean[a] * mean[b]
    scale = max(float(np.trace(spread)) / n_bands, 1e-6)
    inverse = np.linalg.inv(spread + 1e-3 * scale * np.eye(n_bands))
    constant = 0.5 * np.linalg.slogdet(inverse)[1] - 0.5 * mean @ inverse @ mean
    return constant, inverse @ mean, -0.5 * inverse


def train(labelled: DataFrame, bands: Sequence[str], label: str) -> PixelClassifier | None:
    """A classifier from pixels with a boolean ``label``; rows with a missing label or band teach nothing.

    With one class only it gives every pixel that class; without labelled pixels there is none.
    ``labelled`` is read twice.
    """
    bands = tuple(bands)
    known = labelled.dropna(subset=[label, *bands])
    sums = _class_sums(known, bands, label)
    if not sums:
        return None
    nothing = (0.0,) * len(bands), (0.0,) * len(_pairs(bands))
    if len(sums) == 1:
        return PixelClassifier(bands, 1.0 if True in sums else -1.0, *nothing)
    (c1, l1, q1), (c0, l0, q0) = (_gaussian(sums[k], len(bands)) for k in (True, False))
    quadratic = q1 - q0
    products = tuple(float(quadratic[a, b] * (1 if a == b else 2)) for a, b in _pairs(range(len(bands))))
    found = PixelClassifier(bands, float(c1 - c0), tuple(map(float, l1 - l0)), products)
    return PixelClassifier(found.bands, found.constant, found.linear, found.products, _best_cut(known, found, label))


def _best_cut(known: DataFrame, found: PixelClassifier, label: str) -> float:
    """The score above which pixels count as ``True``, from the distribution of scores in each class."""
    span = 20.0  # log odds beyond this are certain
    step = F.greatest(F.lit(0), F.least(F.lit(STEPS - 1), F.floor((found.score() + span) * (STEPS / (2 * span))))).cast("int")
    rows = known.groupBy(step.alias("_step"), F.col(label).alias("_class")).agg(F.count("*").alias("n")).collect()
    counts = np.zeros((2, STEPS))
    for r in rows:
        counts[int(r._class), r._step] = r.n
    below = np.concatenate([[[0], [0]], counts.cumsum(axis=1)], axis=1)
    false_kept, true_kept = below[0] / below[0, -1], 1 - below[1] / below[1, -1]
    overall = (below[0] + below[1, -1] - below[1]) / below[:, -1].sum()
    room = np.minimum(overall - LEAST_AGREEMENT, np.minimum(false_kept, true_kept) - LEAST_IN_CLASS)
    best = np.flatnonzero(room >= room.max() - 1e-12)
    return float(best[len(best) // 2] / STEPS * 2 * span - span)


def save(classifier: PixelClassifier, spark: SparkSession, folder: str) -> str:
    """Write the weights as a new version under ``folder``; earlier versions stay. Returns its name."""
    weights = spark.range(1).select(F.lit(json.dumps(asdict(classifier))).alias("weights"))
    return write_snapshot(weights.coalesce(1), folder).rsplit("=", 1)[1]


def load(spark: SparkSession, folder: str, version: str | None = None) -> PixelClassifier:
    """The weights of a version, by default the latest."""
    found = json.loads(read_snapshot(spark, folder, version).first().weights)
    return PixelClassifier(**{k: tuple(v) if isinstance(v, list) else v for k, v in found.items()})
