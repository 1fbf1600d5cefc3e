"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of hash keys are computed for each document, and every
pair of one key from each collection forms a table key. So ``keys ** 2`` tables
need only ``2 * keys`` keys' worth of MinHash values. Documents that share a
table key fall into one candidate cluster; inside a cluster the whole shingle
sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import written
from .words import mix, random_numbers, shingle_sets, slices

#: Probability that two documents just similar enough share no table key, at most.
MISSED = 0.002
#: Keys in each collection, unless keys of a single MinHash value need more; and MinHash values in a key, at most.
MOST_KEYS, MOST_VALUES = 10, 4
#: Shingles held at once for the comparison of a cluster; larger clusters are cut into blocks.
BLOCK_SHINGLES = 1_000_000


def banding(percent: int) -> tuple[int, int]:
    """Keys in each collection and MinHash values in a key, for a similarity of ``percent`` / 100.

    A pair with similarity s misses all keys of a collection with probability (1 - s ** values) ** keys,
    and shares a table key if that happens in neither. More values in a key mean fewer needless candidates.
    """
    for values in range(MOST_VALUES, 0, -1):
        differ = 1 - min(percent / 100, 0.999) ** values
        keys = math.ceil(math.log(1 - math.sqrt(1 - MISSED)) / math.log(differ))
        if keys <= MOST_KEYS:
            break
    return keys, values


def _table_keys(members: np.ndarray, starts: np.ndarray, n_keys: int, n_values: int) -> np.ndarray:
    """One row of n_keys ** 2 table keys for each set; ``members`` holds the sets one after another."""
    factors = random_numbers(2 * n_keys * n_values, seed=4)
    halves = []
    for k in range(2 * n_keys):
        half = np.full(len(starts), k, dtype=np.uint64)
        for factor in factors[k * n_values:(k + 1) * n_values]:
            half = mix(half + np.minimum.reduceat(members * factor, starts))
        halves.append(half)
    left, right = np.stack(halves[:n_keys], axis=1), np.stack(halves[n_keys:], axis=1)
    return mix(left[:, :, None] * np.uint64(3) + right[:, None, :]).reshape(len(starts), n_keys ** 2)


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, table_keys) for each document.

    set_a and set_b are 128 bits that equal sets share; an empty set has no table keys.
    """
    n_keys, n_values = banding(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part["text"], shingle)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                a, b = np.zeros((2, len(sets)), dtype=np.uint64)
                ends = np.zeros(len(sets) + 1, dtype=np.int32)
                keys = np.empty(0, dtype=np.uint64)
                if len(full):
                    members = np.concatenate(sets)
                    starts = np.cumsum(sizes[full]) - sizes[full]
                    a[full], b[full] = np.add.reduceat(members, starts), np.add.reduceat(mix(members), starts)
                    keys = _table_keys(members, starts, n_keys, n_values).ravel()
                    ends[1:] = np.cumsum(np.where(sizes > 0, n_keys ** 2, 0))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "table_keys"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, table_keys array<long>")


def candidate_links(sets: DataFrame) -> DataFrame:
    """(a, b): each document with the least document of every table key it shares."""
    keys = sets.select("doc_id", F.explode("table_keys").alias("table_key"))
    shared = (keys.groupBy("table_key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
              .select((F.col("table_key") + F.lit(0)).alias("shared_key"), "b"))
    return (keys.join(shared, F.col("table_key") == F.col("shared_key"))
            .where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct())


def links_in_block(ids: list[int], sets: list[np.ndarray], percent: int) -> dict[int, int]:
    """The least document each one reaches by links between the given sets.

    Sets are linked when 100 * intersection >= percent * union. Overlaps are counted
    through the list of sets that hold each shingle, shared by at least two.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((ids, sizes))
    ids, sizes, sets = np.asarray(ids)[order], sizes[order], [sets[i] for i in order]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_member = owner[np.argsort(member, kind="stable")]
    ends = np.cumsum(holders)
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    start = 0
    for i, size in enumerate(sizes.tolist()):
        mine = member[start:start + size]
        start += size
        mine = mine[holders[mine] > 1]
        if not len(mine):
            continue
        overlap = np.bincount(np.concatenate([by_member[ends[m] - holders[m]:ends[m]] for m in mine.tolist()]), minlength=len(sets))
        overlap[i:] = 0
        for j in np.flatnonzero(100 * overlap >= percent * (size + sizes - overlap)).tolist():
            a, b = find(i), find(j)
            if a != b:
                low, high = (a, b) if ids[a] < ids[b] else (b, a)
                root[high] = low
    return {int(ids[i]): int(ids[find(i)]) for i in range(len(sets))}


def verified_links(docs: DataFrame, clusters: DataFrame, id_col: str, text_col: str, shingle: int, percent: int) -> DataFrame:
    """(a, b): documents of a cluster with the least one they reach by links between whole sets.

    ``clusters`` has doc_id, cluster and n_shingles. A cluster with more than
    BLOCK_SHINGLES is cut into blocks by a hash of the document, and each pair of
    blocks is compared on its own, so no task holds more than two blocks.
    """
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = (clusters.join(blocks.select((F.col("cluster") + F.lit(0)).alias("of"), "blocks"), F.col("cluster") == F.col("of"))
              .withColumn("mine", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("doc_id", "cluster", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        reached = links_in_block(group["doc_id"].tolist(), shingle_sets(pa.array(group["text"], pa.string()), shingle), percent)
        return pd.DataFrame([x for x in reached.items() if x[0] != x[1]], columns=["a", "b"], dtype="int64")

    return placed.join(texts, "doc_id").groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the sets of their runs of ``shingle`` words have a
    Jaccard similarity of ``percent`` / 100 or more; component_id is the smallest
    id reachable over links and kept marks the document that carries it. Words are
    split at ASCII white space, with A to Z lower-cased. Null, empty and blank texts
    have an empty set and are linked with nothing. Rows with a null id are left out.
    Rows that repeat an id are returned once each; they should repeat the text too.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    signed = written(signatures(docs, id_col, text_col, shingle, percent), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    sets = written(signed.where("n_shingles > 0").groupBy(*same_set)
                   .agg(F.min("doc_id").alias("doc_id"), F.first("table_keys").alias("table_keys")), "sets")
    clusters = connected_components(candidate_links(sets)).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "cluster")
    clusters = clusters.join(sets.select("doc_id", "n_shingles"), "doc_id")
    links = verified_links(docs, clusters, id_col, text_col, shingle, percent)
    components = connected_components(links)
    classes = written(sets.select(*same_set, F.col("doc_id").alias("first_id"))
                      .join(components, F.col("first_id") == F.col("node"), "left")
                      .select(*[F.col(c).alias(f"of_{c}") for c in same_set], F.coalesce("component", "first_id").alias("least_id")), "classes")
    in_class = [F.col(c) == F.col(f"of_{c}") for c in same_set]
    return (signed.join(classes, in_class, "left")
            .select("doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
