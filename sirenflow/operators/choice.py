"""Choosing one hospital from an incident's routed candidate list.

Both rules work inside the row on the candidate array, so they run the same on
a batch or a stream and never shuffle.

``reference`` keeps the established dispatch behaviour exactly: candidates are
stably sorted by drive time where a NULL or 0.0 duration counts as +infinity
(so the -1.0 "unroutable" marker sorts before every real duration); the first
with enough ICU beds wins, else the first in that order.

``corrected`` removes those quirks: candidates with enough beds first, among
them routable ones (duration >= 0) before unroutable ones, then by duration
(0.0 smallest), then by nearest-first rank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def _ranked(cands: Column) -> Column:
    return F.transform(cands, lambda c, i: F.struct((i + 1).alias("rank"), c.alias("item")))


def _flatten(chosen: Column, fields: list[str]) -> Column:
    return F.when(chosen.isNotNull(), F.struct(*[chosen["item"][f].alias(f) for f in fields],
                                              chosen["rank"].alias("rank")))


def choose_reference(cands: Column, required: Column, fields: list[str]) -> Column:
    """The first candidate with enough beds in drive-time order, else the first in that order."""
    def key(e: Column) -> Column:
        d = e["item"]["duration_sec"]
        return F.when(d.isNull() | (d == 0.0), F.lit(INFINITY)).otherwise(d)

    keyed = F.transform(_ranked(cands), lambda e: F.struct(key(e).alias("k"), e["rank"].alias("rank"),
                                                            e["item"].alias("item")))
    ordered = F.array_sort(keyed)
    enough = F.filter(ordered, lambda e: e["item"]["icu_beds"] >= required)
    chosen = F.coalesce(F.get(enough, 0), F.get(ordered, 0))
    return _flatten(chosen, fields)


def choose_corrected(cands: Column, required: Column, fields: list[str]) -> Column:
    """The first candidate by (lacks beds, unroutable, duration, rank)."""
    def key(e: Column) -> Column:
        d = e["item"]["duration_sec"]
        routable = d.isNotNull() & (d >= 0.0)
        return F.struct(
            F.coalesce(e["item"]["icu_beds"] < required, F.lit(True)).alias("lacks"),
            (~F.coalesce(routable, F.lit(False))).alias("unroutable"),
            F.when(routable, d).otherwise(F.lit(0.0)).alias("d"),
            e["rank"].alias("rank"), e["item"].alias("item"))

    chosen = F.array_min(F.transform(_ranked(cands), key))
    return _flatten(chosen, fields)


RULES = {"reference": choose_reference, "corrected": choose_corrected}
