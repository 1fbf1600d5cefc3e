"""The quality classifier on made-up texts: held-out accuracy, the densities themselves, and odd input."""

import random

import numpy as np
from pyspark.sql import functions as F

from sirenflow.llm import quality

WORDS = [f"{a}{b}" for a in "the river old stone bridge crew night road".split() for b in ("", "s", "ly", "ing")]


def made_up_texts(n):
    """Prose with even numbers, and in turns shouting, repeated words and scattered symbols with odd ones."""
    pick = random.Random(5)
    for i in range(n):
        words = [pick.choice(WORDS) for _ in range(pick.randint(30, 300))]
        bad = {1: [w.upper() + "!!" for w in words], 3: words[:3] * len(words), 5: [w + "$%" for w in words]}
        yield i, " ".join(words if i % 2 == 0 else bad[i % 6])


def test_held_out_texts(spark):
    rows = list(made_up_texts(600))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, ""), (None, rows[0][1]), rows[0]], "doc_id long, text string").withColumn("score", F.lit(7))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows if i % 5] + [(3000, 1), (0, None), (5, 9)], "doc_id long, label int")
    found = quality.score_quality(docs, labels).collect()
    assert len(found) == 604 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held_out = [r for r in found if r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 5 == 0]
    assert sum(r.predicted == 1 - r.doc_id % 2 for r in held_out) >= 0.97 * len(held_out)


def test_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    score = lambda labels: {r.score for r in quality.score_quality(docs, spark.createDataFrame(labels, "doc_id long, label int")).collect()}
    assert score([(1, 1)]) == {1.0} and score([(1, 0)]) == {0.0} and score([]) == {0.5}
    assert quality.score_quality(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, label int")).count() == 0


def test_scores_are_the_ratio_of_normal_densities():
    numbers = np.random.default_rng(1)
    samples = {0: numbers.normal(0, 1, (400, 3)), 1: numbers.normal(1, 0.5, (100, 3))}
    moments = {label: (rows := np.insert(x, 0, 1, axis=1)).T @ rows for label, x in samples.items()}
    at = numbers.normal(0.5, 1, (20, 3))

    def density(x):
        covariance = np.cov(x.T, bias=True) * 0.8 + np.cov(np.vstack(list(samples.values())).T, bias=True) * 0.2 + quality.LEAST_VARIANCE * np.eye(3)
        off = at - x.mean(axis=0)
        return len(x) * np.exp(-(off @ np.linalg.inv(covariance) * off).sum(axis=1) / 2) / np.sqrt(np.linalg.det(covariance))

    bad, good = map(density, samples.values())
    np.testing.assert_allclose(quality.Discriminant(moments, shrinkage=0.2).scores(at), good / (good + bad), rtol=1e-8)
