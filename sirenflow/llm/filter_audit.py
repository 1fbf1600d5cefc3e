"""What each quality filter removes, in every order in which a set of filters can run.

A row fails some of the filters, whatever their order. So rows are first counted by part
and set of failed filters, and each order is then worked out from these few counts.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import written

#: Six filters have 720 orders; every further one multiplies them.
MOST_FILTERS = 6


def filter_steps(spark: SparkSession, names: str) -> DataFrame:
    """What happens to a row at each step of each order, by the set of filters it fails.

    ``fails`` has a bit for each filter. The other columns are 0 or 1, but for ``share``: in how
    many of all orders the step's filter removes the row.
    """
    rows = []
    for order in map("".join, permutations(names)):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            for fails in range(1 << len(names)):
                hit, gone = bool(fails & bit), bool(fails & before)
                rows.append((fails, order, step, int(not (hit or gone)), int(hit and not gone), int(hit and gone), int(fails == bit),
                             hit * factorial(len(names)) // max(fails.bit_count(), 1)))
            before |= bit
    return spark.createDataFrame(rows, "fails int, filter_order string, step int, kept int, removed int, redundant int, alone int, share int")


def audit_filters(docs: DataFrame, part: Column, filters: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step in it, with numbers of rows.

    ``filters`` maps letters to conditions that hold for rows that fail; a null condition
    counts as passed. Of the rows that earlier steps left, ``removed`` fail the step's filter
    and ``kept`` don't. ``redundant`` rows fail it but were removed before, ``unique_fails``
    fail no other filter, and ``shapley`` is what the filter removes, summed over all orders.
    ``marks`` maps further columns to conditions: how many removed rows meet each. A null part is
    the empty string. No rows give no result.
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {len(filters)}")
    holds = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    fails = reduce(lambda a, b: a + b, (holds(condition) * (1 << n) for n, condition in enumerate(filters.values())))
    tally = (docs.select(F.coalesce(part, F.lit("")).alias("part"), fails.alias("fails"), *(holds(c).alias(name) for name, c in marks.items()))
             .groupBy("part", "fails").agg(F.count("*").alias("n"), *(F.sum(name).alias(name) for name in marks)))
    # At most 2 ** 6 sets of filters times 720 orders of 6 steps, whatever the input.
    steps = F.broadcast(filter_steps(docs.sparkSession, "".join(filters)))
    total = lambda name, count="n": F.sum(F.col(name) * F.col(count))
    return tally.join(steps, "fails").groupBy("part", "filter_order", "step").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"), total("alone").alias("unique_fails"),
        *(total("removed", name).alias(name) for name in marks), total("share").alias("shapley"))


def with_earlier_copy(docs: DataFrame, id_col: str = "doc_id", hash_col: str = "content") -> DataFrame:
    """``docs`` with ``is_copy``: whether a row with a smaller id has the same content hash.

    A null id is neither smaller nor larger than another. ``docs`` is read twice.
    """
    # Copies merge before the shuffle; the written table lets Spark split the rows of a huge group in the join.
    firsts = written(docs.groupBy(F.col(hash_col).alias("shared_content")).agg(F.min(id_col).alias("first_id"), F.count("*").alias("copies"))
                     .where("copies > 1").drop("copies"), "copies")
    return (docs.join(firsts, F.col(hash_col) == F.col("shared_content"), "left")
            .withColumn("is_copy", F.coalesce(F.col(id_col) > F.col("first_id"), F.lit(False))).drop("shared_content", "first_id"))
