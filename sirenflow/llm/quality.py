"""Quality of texts by a regularised quadratic discriminant over their statistics.

Good and bad texts each get a normal distribution of logarithmic text statistics. Its
covariance is drawn towards that of all labelled texts, so that a class with few
examples, or with one uniform kind of text, doesn't exclude everything else. The difference of
the two log-densities gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import schema_with, written
from .text_counts import COUNTS, text_counts

#: Share of the covariance of all labelled texts in that of each class.
SHRINKAGE = 0.3
#: Added to each variance, so that a statistic that never varies can't divide by zero.
LEAST_VARIANCE = 1e-4


def statistics(batch: pa.RecordBatch) -> np.ndarray:
    """The statistics of each text, a row each, from its counts: lengths, variety of words, and rates of kinds of characters."""
    n = {name: batch[name].to_numpy(zero_copy_only=False).astype(float) for name in COUNTS}
    rates = [np.log((n[name] + 1) / (n[per] + 10)) for name, per in (
        ("n_capitals", "n_code_points"), ("n_digits", "n_code_points"), ("n_symbols", "n_code_points"), ("n_marks", "n_code_points"), ("n_lines", "n_words"))]
    return np.stack([np.log1p(n["n_words"]), np.log1p(n["n_distinct"]), np.log((n["n_code_points"] + 5) / (n["n_words"] + 1)), *rates], axis=1)


class Discriminant:
    """Log-densities of a normal distribution for each class, with the Cholesky factors of their covariances kept."""

    def __init__(self, moments: dict[int, np.ndarray], shrinkage: float = SHRINKAGE) -> None:
        """``moments`` has for each class the sum of the outer products of (1, statistics) with itself."""
        def covariance(sums: np.ndarray) -> np.ndarray:
            mean = sums[0, 1:] / sums[0, 0]
            return sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

        self.classes, total = [], sum(moments.values())
        for label, sums in sorted(moments.items()):
            mixed = (1 - shrinkage) * covariance(sums) + shrinkage * covariance(total)
            factor = np.linalg.cholesky(mixed + LEAST_VARIANCE * np.eye(len(mixed)))
            constant = np.log(sums[0, 0] / total[0, 0]) - np.log(np.diag(factor)).sum()
            self.classes.append((label, sums[0, 1:] / sums[0, 0], factor, constant))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row. With one class known it is certain; with none, one half."""
        if len(self.classes) < 2:
            return np.full(len(rows), float(self.classes[0][0]) if self.classes else 0.5)
        bad, good = (constant - (np.linalg.solve(factor, (rows - mean).T) ** 2).sum(axis=0) / 2 for _, mean, factor, constant in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def class_moments(labelled: DataFrame) -> dict[int, np.ndarray]:
    """The moments of each class over all rows of ``labelled`` (label and counts), one small matrix per class."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            rows = np.insert(statistics(batch), 0, 1, axis=1)
            labels = batch["label"].to_numpy()
            for label in np.unique(labels).tolist():
                some = rows[labels == label]
                sums[label] = sums.get(label, 0) + some.T @ some
        for label, matrix in sums.items():
            yield pa.RecordBatch.from_pydict({"label": [label] * matrix.size, "place": list(range(matrix.size)), "value": matrix.ravel()})

    found = {}
    for row in labelled.mapInArrow(add_up, "label long, place long, value double").groupBy("label", "place").agg(F.sum("value").alias("value")).orderBy("label", "place").collect():
        found.setdefault(row.label, []).append(row.value)
    return {label: np.reshape(values, (round(len(values) ** 0.5), -1)) for label, values in found.items()}


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and predicted, which is 1 from a score of 0.5 on.

    ``labels`` (doc_id, label) marks good texts with 1 and bad ones with 0; other values and ids
    that aren't in ``docs`` teach nothing. All labelled texts count, each as often as it is
    labelled. A null text counts as empty and gets a score like any other.
    """
    counted = written(text_counts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))), "text-counts")
    known = labels.where("label IN (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("label").cast("long").alias("label"))
    model = Discriminant(class_moments(counted.join(known, F.col("doc_id") == F.col("labelled_id")).select("label", *COUNTS)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(statistics(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return counted.mapInArrow(score, schema_with(counted.select("doc_id"), score="double", predicted="int"))
