"""Graph searches written as iterated joins.

``least_cost_to_targets`` is a label-correcting shortest-path search run
backwards from every target at once: each round joins only the rows that
improved in the previous round (the frontier) to the reversed transitions, keeps
the best candidate per (state, target) with a partial aggregate, and drops
candidates that do not beat the best known cost. Costs are bounded by a
cutoff, so the result grows with the map's area, not with states x targets.
The best-so-far table and each frontier are checkpointed into the shared
folder, so lineage stays short and a lost executor only redoes one round.

``connected_components`` uses the alternating large-star / small-star rounds
of Kiveris et al. (2014), which converge in a logarithmic number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_path, shared_dir


class NotConverged(RuntimeError):
    """The search hit its round limit before the frontier emptied."""


class _Stages:
    """Intermediate tables of one search, written to the shared folder.

    Writing a table and reading it back is one job and cuts the lineage; the
    files are removed again once a later round has superseded them (only
    paths this object created are ever removed).
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_path(spark, name)
        self.made: list[str] = []
        self.n = 0

    def write(self, df: DataFrame, rolling: bool = True) -> DataFrame:
        """Write and read back; ``rolling`` tables may be removed once superseded."""
        self.n += 1
        path = f"{self.root}/t{self.n:05d}"
        df.write.mode("errorifexists").parquet(path)
        if rolling:
            self.made.append(path)
        return self.spark.read.parquet(path)

    def drop_all_but(self, keep: int) -> None:
        while len(self.made) > keep:
            _delete(self.spark, self.made.pop(0))

    def close(self) -> None:
        _delete(self.spark, self.root)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _materialize(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Length tie-break folded into one double sort key: 1e-13 per metre stays far
# below the cost tolerance for any real route, and a double key keeps the
# per-round aggregation a hash aggregate with map-side combining (a minimum over
# a struct is planned as a sort aggregate, about a third slower here).
LENGTH_TIE_WEIGHT = 1e-13


def least_pair(cost: str = "cost", length: str = "length") -> list:
    """Aggregates picking the least cost and, among (near-)equal costs, the least length."""
    key = F.col(cost) + F.col(length) * F.lit(LENGTH_TIE_WEIGHT)
    return [F.min_by(cost, key).alias(cost), F.min_by(length, key).alias(length)]


def _least(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*least_pair())


def least_cost_to_targets(seeds: DataFrame, transitions: DataFrame, cutoff: float,
                          max_rounds: int = 1000, tolerance: float = 1e-6) -> DataFrame:
    """Least (cost, length) from every state to every target within ``cutoff``.

    seeds:        (state, target, cost, length) starting labels at the targets.
    transitions:  (src, dst, cost, length): a move from ``src`` to ``dst``
                  costs ``cost``; the search runs from ``dst`` back to ``src``.
    Returns (state, target, cost, length), one row per reachable pair, where
    ``cost`` is the least total and ``length`` the least length among
    least-cost routes. Raises :class:`NotConverged` after ``max_rounds``.

    Costs within ``tolerance`` count as equal: sums of the same edges in a
    different order differ in the last bits, and without the tolerance such
    rounding noise would keep "improving" labels round after round.

    Per round, the merged best-so-far table is written to the shared folder
    with a flag on the rows that improved; the next frontier is those rows.
    One job per round, plans never grow and a lost executor only replays the
    current round.
    """
    spark: SparkSession = seeds.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["state", "target"]
    stages = _Stages(spark, "search")
    back = stages.write(transitions.where(F.col("cost").isNotNull() & (F.col("cost") >= 0))
                        .select(F.col("dst").alias("state"), F.col("src").alias("prev"),
                                F.col("cost").alias("w"), F.col("length").alias("l")), rolling=False)
    # The static side stays cached with its partitioning on ``state``, so the
    # per-round join only shuffles the (small) frontier.
    back = back.repartition(parts, "state").persist()
    best = stages.write(_least(seeds.where(F.col("cost") <= cutoff), keys)
                        .select(*keys, "cost", "length", F.lit(True).alias("upd")))
    try:
        for _ in range(max_rounds):
            frontier = best.where(F.col("upd")).select(*keys, "cost", "length")
            if frontier.isEmpty():
                return best.select(*keys, "cost", "length")
            stepped = (frontier.join(back, on="state")
                       .select(F.col("prev").alias("state"), "target",
                               (F.col("cost") + F.col("w")).alias("cost"),
                               (F.col("length") + F.col("l")).alias("length"))
                       .where(F.col("cost") <= F.lit(float(cutoff))))
            cand = _least(stepped, keys).select(*keys, F.col("cost").alias("_nc"), F.col("length").alias("_nl"))
            merged = best.select(*keys, "cost", "length").join(cand, on=keys, how="full_outer")
            tie = F.abs(F.col("_nc") - F.col("cost")) <= F.lit(tolerance)
            better = (F.col("cost").isNull() | ((F.col("_nc") < F.col("cost")) & ~tie)
                      | (tie & (F.col("_nl") < F.col("length") - F.lit(tolerance))))
            upd = F.coalesce(F.col("_nc").isNotNull() & better, F.lit(False))
            best = stages.write(merged.select(
                *keys, F.when(upd, F.col("_nc")).otherwise(F.col("cost")).alias("cost"),
                F.when(upd, F.col("_nl")).otherwise(F.col("length")).alias("length"), upd.alias("upd")))
            stages.drop_all_but(2)
    finally:
        back.unpersist()
    raise NotConverged(f"search did not converge within {max_rounds} rounds")


def _normalized(df: DataFrame) -> DataFrame:
    return (df.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """``links`` (u, v) with m of their u from ``least`` (u, m).

    The key rebuilt by an expression makes Spark shuffle both sides for the join, so it
    can split the links of a node that most others already point at.
    """
    return links.join(least.select((F.col("u") + 0).alias("_of"), "m"), F.col("u") == F.col("_of")).drop("_of")


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for an undirected edge list (src, dst).

    ``component`` is the smallest node id of the node's connected component.
    """
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    e = _materialize(_normalized(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))))
    for _ in range(max_rounds):
        # large-star: each neighbour v > u is linked to the smallest of u's closed neighbourhood
        nb = _both_ways(e)
        m = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _normalized(_with_least(nb, m).where(F.col("v") > F.col("u"))
                            .select(F.col("v").alias("u"), F.col("m").alias("v")))
        # small-star: u and its smaller neighbours are linked to the smallest of them
        nb = _both_ways(large).where(F.col("v") < F.col("u"))
        m = nb.groupBy("u").agg(F.min("v").alias("m"))
        small = _normalized(_with_least(nb, m).select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(m.select("u", F.col("m").alias("v"))))
        nxt = _materialize(small)
        same = (nxt.join(e, ["u", "v"], "left_anti").isEmpty()
                and e.join(nxt, ["u", "v"], "left_anti").isEmpty())
        e = nxt
        if same:
            label = (_both_ways(e).groupBy(F.col("u").alias("node"))
                     .agg(F.least(F.min("v"), F.col("node")).alias("component")))
            return (nodes.join(label, "node", "left")
                    .select("node", F.coalesce("component", "node").alias("component")))
    raise NotConverged(f"components did not converge within {max_rounds} rounds")
