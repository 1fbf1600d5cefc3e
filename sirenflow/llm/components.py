"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the least b of each a as ``least``.

    The key of the small side is rebuilt by an expression, so both sides are
    shuffled for the join and Spark can split the rows of a node with very many links.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).select((F.col("a") + 0).alias("node"), "least")
    return links.join(least, F.col("a") == F.col("node")).select("a", "b", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): component is the least node it reaches.

    Each round points all larger neighbours of a node at its least neighbour, then
    all smaller ones; the number of rounds grows with the logarithm of the longest
    path. Repeated links and loops change nothing; without links there are no rows.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = written(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_least_neighbour(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        small = _least_neighbour(large).select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = written(small.select("l.*").where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
