"""Approximate nearest neighbours by cosine in posting lists.

Centroids fitted on a bounded sample divide the vectors into posting lists; a vector near
a boundary goes to several. Centroids are found through a graph that links each one to
those close to it. A query reads the lists whose centroids are not much farther than its
nearest one, and further ones until they hold enough vectors. Lists that hold too many vectors or queries are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
#: Vectors in a list on average while the sample allows it, and in one task at most.
LIST_SIZE, TASK_SIZE = 200, 4_000
#: Links of a centroid in the graph, and centroids that a search keeps.
LINKS, WIDTH = 24, 48
#: Lists whose centroid is at most so many times as far as the nearest hold a copy of a vector, or are read for a query.
COPY_RATIO, READ_RATIO = 1.03, 1.25
COPIES = 4


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CentroidGraph:
    """Centroids on the unit sphere with links from each to its nearest others."""

    def __init__(self, sample: np.ndarray, lists: int, rounds: int = 8) -> None:
        sample = unit(sample)
        self.centroids = sample[np.random.default_rng(0).permutation(len(sample))[:lists]]
        for _ in range(rounds):
            nearest = (sample @ self.centroids.T).argmax(axis=1)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, sample)
            lengths = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centroids = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), self.centroids)
        near = self.centroids @ self.centroids.T
        self.links = np.argsort(-near, axis=1)[:, :LINKS]
        self.entries = np.arange(0, len(self.centroids), max(1, len(self.centroids) // 16))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The WIDTH nearest centroids found for each vector and their distances, nearest first.

        All vectors walk the graph at once: each step looks at the links of the best
        centroid whose links it has not yet seen, until every kept centroid was looked at.
        """
        rows = np.arange(len(vectors))[:, None]
        seen = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        done = seen.copy()
        likeness = np.full(seen.shape, -np.inf)
        seen[:, self.entries] = True
        likeness[:, self.entries] = vectors @ self.centroids[self.entries].T
        width = min(WIDTH, len(self.centroids))
        for _ in range(len(self.centroids)):
            best = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
            open_ = np.where(done[rows, best] | ~seen[rows, best], -np.inf, likeness[rows, best])
            active = np.flatnonzero(np.isfinite(open_.max(axis=1)))
            if not len(active):
                break
            for pick in np.argsort(-open_[active], axis=1)[:, :4].T:
                pick = best[active, pick]
                done[active, pick] = True
                linked = self.links[pick]
                likeness[active[:, None], linked] = np.einsum("nd,nkd->nk", vectors[active], self.centroids[linked])
                seen[active[:, None], linked] = True
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :width]
        return best, np.sqrt(np.maximum(2 - 2 * likeness[rows, best], 0))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) in double precision, without vectors that are null, zero or hold a null or non-finite number."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each row where ``is_query`` holds.

    ``is_query`` is a condition on the column vec_id. Score is the cosine of the original vectors in double
    precision; ties go to the smaller vec_id, and a query never finds its own id. It gets
    fewer than k rows only if there are fewer other vectors. All
    vectors must have the same length; null, zero and non-finite ones take no part.
    """
    points = usable(vectors, id_col, vector_col)
    sample = [row.vector for row in points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]
    if not sample:
        return points.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    lists = max(1, min(points.count(), SAMPLE) // LIST_SIZE)
    graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph(np.array(sample), lists))

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
        for frame in frames:
            for start in range(0, len(frame), 1_000):
                part = frame.iloc[start:start + 1_000]
                yield part, *graph.value.search(unit(np.stack(part["vector"])))

    def to_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, found, far in searched(frames):
            row, place = np.nonzero(far[:, :COPIES] <= COPY_RATIO * far[:, :1] + 1e-12)
            yield part.iloc[row].assign(is_query=False, list=found[row, place], is_first=place == 0)

    columns = "vec_id long, vector array<double>, is_query boolean, list int, is_first boolean"
    members = written(points.mapInPandas(to_lists, columns), "posting-lists")
    # Each vector counts in its first list only, so several lists together hold at least the sum of their sizes.
    sizes = np.zeros(lists, dtype=np.int64)
    for row in members.where("is_first").groupBy("list").agg(F.count_distinct("vec_id").alias("n")).collect():
        sizes[row["list"]] = row["n"]

    def to_read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, found, far in searched(frames):
            held = np.cumsum(sizes[found], axis=1)
            chosen = np.zeros((len(part), lists), dtype=bool)
            # The query's own vector is among those held, so k others need more than k.
            row, place = np.nonzero((far <= READ_RATIO * far[:, :1] + 1e-12) | (held - sizes[found] <= k))
            chosen[row, found[row, place]] = True
            chosen[held[:, -1] <= k] = True
            row, read = np.nonzero(chosen)
            yield part.iloc[row].assign(is_query=True, list=read, is_first=False)

    listed = members.unionByName(written(points.where(is_query).mapInPandas(to_read, columns), "lists-to-read"))
    parts = listed.groupBy(F.col("list").alias("of_list")).agg(
        *[F.greatest(F.lit(1), F.ceil(F.count_if(condition) / TASK_SIZE)).cast("int").alias(name)
          for condition, name in ((~F.col("is_query"), "point_parts"), (F.col("is_query"), "query_parts"))])
    listed = listed.join(F.broadcast(parts), F.col("list") == F.col("of_list"))  # at most SAMPLE / LIST_SIZE rows

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), f"{own}s").cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("vec_id", "vector", "is_query", "list", "point_part", "query_part"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        queries, members, found = group[group["is_query"]], group[~group["is_query"]], []
        if len(queries) and len(members):
            ids, matrix = members["vec_id"].to_numpy(), np.stack(members["vector"])
            lengths, units = np.sqrt((matrix * matrix).sum(axis=1)), unit(matrix)
            for query_id, vector in zip(queries["vec_id"], queries["vector"]):
                likeness = np.where(ids == query_id, -np.inf, units @ (vector / np.linalg.norm(vector)))
                least = np.partition(likeness, -k)[-k] if len(ids) > k else -2
                near = np.flatnonzero(likeness >= max(least - 1e-9, -2))
                scores = (matrix[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
                for i in np.lexsort((ids[near], -scores))[:k]:
                    found.append((query_id, ids[near[i]], scores[i]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    pairs = (dealt(listed.where("is_query"), "query_part", "point_part")
             .unionByName(dealt(listed.where("NOT is_query"), "point_part", "query_part"))
             .groupBy("list", "point_part", "query_part").applyInPandas(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
