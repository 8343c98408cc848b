"""Quality scores, on texts made up here: held-out accuracy, calibration and odd rows."""

import random

import numpy as np

from hydrolens.llm import quality

WORDS = "river lake rain field basin valley storm cloud meadow harvest winter summer delta marsh canal".split()
LABELS = "doc_id long, quality int, score string"


def text(i, good):
    rng = random.Random(i)
    words = [rng.choice(WORDS) for _ in range(rng.randrange(30, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return [" ".join(w + "%%%" for w in words), " ".join(words[:3] * 30), " | ".join(words), " ".join(words).upper() + "!!"][i % 4]


def test_held_out_texts_odd_rows_and_one_class(spark):
    # texts and labels made up for the test: every third text is some kind of junk
    rows = [(i, text(i, i % 3 > 0), i % 3 > 0) for i in range(900)]
    odd = [(None, text(1, True), None), (1000, None, None), (1001, "", None), (1002, " \n", None), (1003, text(5, True) * 2000, None), (1, rows[1][1], None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows + odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(q), "x") for i, _, q in rows] + [(None, 0, "x"), (4, None, "x"), (5, 1, "x")], LABELS)
    scored = quality.score_texts(docs, labels).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    truth = {i: int(q) for i, _, q in rows}
    held = [r for r in scored if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97 and len(held) > 200
    assert len({round(r.score, 9) for r in scored if r.doc_id in (1000, 1001, 1002)}) == 1

    good = quality.score_texts(docs, labels.where("quality = 1")).where("doc_id < 900")
    assert good.where("predicted = 0").isEmpty()
    assert quality.score_texts(docs, labels.limit(0)).count() == len(scored)
    assert quality.score_texts(docs.limit(0), labels).count() == 0


def test_isotonic_pools_falling_neighbours():
    knots, shares = quality.isotonic(np.arange(5.0), np.array([0.1, 0.5, 0.3, 0.4, 0.9]), np.ones(5))
    assert np.allclose(shares, [0.1, 0.4, 0.9]) and np.allclose(knots, [0, 2, 4])


def test_statistics_of_blank_texts_are_those_of_none():
    assert quality.statistics(None) == quality.statistics(" \n\t") == [0.0] * len(quality.STATISTICS)
