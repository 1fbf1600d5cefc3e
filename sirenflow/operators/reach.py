"""Least-cost routes to targets, searched region by region.

A route within the cutoff can't lead further away than the fastest road allows. So all
roads that matter to the targets of one cube of the map lie in that cube and its neighbours. Spark deals
the roads out to groups of nearby targets, and each group is searched in one task, whose size depends on how
dense the map is, not on how large. A task takes its targets a few at a time, with only the roads that lead to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import cube

#: Target nodes of a group at most. Each group gets all roads around it, so small groups multiply the roads.
GROUP = 4096
#: Least side in metres of the cubes whose targets form a group. Cubes much smaller than the way to their neighbours would multiply the roads too.
SIDE_M = 100_000.0
#: Target nodes that a task searches for at once.
TOGETHER = 64
#: Costs so close count as equal, as sums of the same roads in another order differ in the last digits.
TIE = 1e-6
#: Labels (a node and a target each) that are held in memory at once, unless one target has more.
LABELS = 20_000_000
#: Rows of a batch that a task returns.
BATCH = 100_000
#: Costs that mark rows which are no roads: a target, and the position of a node along each axis.
GOAL, POSITION = -1.0, (-2.0, -3.0, -4.0)


class Roads:
    """Directed roads between numbered nodes, in order of their ends. ``nodes`` belong to them even if no road does."""

    def __init__(self, src: np.ndarray, dst: np.ndarray, cost: np.ndarray, length: np.ndarray, nodes: np.ndarray) -> None:
        order = np.argsort(dst, kind="stable")
        self.ids, ends = np.unique(np.concatenate([src, dst, nodes]), return_inverse=True)
        self.src, self.dst = ends[:len(src)][order], ends[len(src):2 * len(src)][order]
        self.cost, self.length = cost[order], length[order]
        self.count = np.bincount(self.dst, minlength=len(self.ids))
        self.first = np.cumsum(self.count) - self.count

    def spread(self, values: np.ndarray, starts: np.ndarray, weights: np.ndarray, allowed) -> None:
        """Lower ``values`` against the direction of the roads, from ``starts`` on, until none improves.

        Values belong to (target, node), in one flat array. ``allowed`` tells from both
        ends, the road and the new value whether a road may be taken.
        """
        while len(starts):
            node = starts % len(self.ids)
            times = self.count[node]
            road = np.repeat(self.first[node] - np.cumsum(times) + times, times) + np.arange(times.sum())
            end = np.repeat(starts, times)
            start = end - self.dst[road] + self.src[road]
            new = values[end] + weights[road]
            better = (new < values[start] - TIE / 1000) & allowed(start, end, road, new)
            np.minimum.at(values, start[better], new[better])
            starts = np.unique(start[better])

    def leading_to(self, nodes: np.ndarray, cutoff: float) -> Roads:
        """The roads on routes within ``cutoff`` to any of ``nodes``."""
        cost = np.full(len(self.ids), np.inf)
        starts = np.searchsorted(self.ids, nodes)
        cost[starts] = 0
        # A little more than the cutoff, as sums of the same roads in another order differ in the last digits.
        self.spread(cost, starts, self.cost, lambda start, end, road, new: new <= cutoff + TIE)
        on = np.isfinite(cost[self.src]) & np.isfinite(cost[self.dst])
        return Roads(self.ids[self.src[on]], self.ids[self.dst[on]], self.cost[on], self.length[on], nodes)

    def routes_to(self, nodes: np.ndarray, cutoff: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(target, node, cost, length) of the least-cost routes to each of ``nodes``; the shortest one among equal costs."""
        starts = np.arange(len(nodes)) * len(self.ids) + np.searchsorted(self.ids, nodes)
        cost, length = np.full((2, len(nodes) * len(self.ids)), np.inf)
        cost[starts] = length[starts] = 0
        self.spread(cost, starts, self.cost, lambda start, end, road, new: new <= cutoff)
        self.spread(length, starts, self.length, lambda start, end, road, new: np.abs(cost[end] + self.cost[road] - cost[start]) <= TIE)
        found = np.flatnonzero(np.isfinite(cost))
        found = found[np.argsort(found % len(self.ids), kind="stable")]  # by node: tables of routes are smaller so
        return found // len(self.ids), self.ids[found % len(self.ids)], cost[found], length[found]


class Positions:
    """Positions of nodes, from (nodes, values) along each axis."""

    def __init__(self, *axes: tuple[np.ndarray, np.ndarray]) -> None:
        self.ids = np.sort(axes[0][0])
        self.at = np.stack([values[np.argsort(nodes, kind="stable")] for nodes, values in axes])

    def apart(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Metres between nodes; infinite if a position isn't known."""
        a, b = (np.searchsorted(self.ids, nodes).clip(max=len(self.ids) - 1) for nodes in (some, others))
        known = (self.ids[a] == some) & (self.ids[b] == others)
        return np.where(known, np.sqrt(((self.at[:, a] - self.at[:, b]) ** 2).sum(axis=0)), np.inf)


def least_costs_nearby(moves: DataFrame, targets: DataFrame, cutoff: float, places: DataFrame | None = None, within: float = 0.0) -> DataFrame:
    """(node_id, target, cost, length): the least cost from every node to every target within ``cutoff``.

    Targets at the same node share one search.

    moves:    (src, dst, cost, length, x, y, z), roads with the position of their end in metres.
    targets:  (node_id, target), one row each.
    places:   (node_id, x, y, z), the position of every node. If given, only costs from nodes at most ``within``
              metres from the target's node are returned. Their routes may lead further away.
    ``length`` is in metres, at least the straight distance, and the least among routes of equal cost.
    Roads with a null cost can't be taken; only those of length 0 may cost 0.
    """
    moves = moves.where("cost >= 0")
    fastest = moves.where("cost > 0").agg(F.max(F.col("length") / F.col("cost"))).first()[0] or 0.0
    reach = cutoff * fastest + 1.0
    place, axes = ["cx", "cy", "cz"], ["x", "y", "z"]
    cubes = [cube(F.col(c), max(reach, within, SIDE_M)).alias(f"c{c}") for c in axes]
    # There are few targets for all the roads, so the roads needn't be shuffled to find where the targets are.
    ends = (moves.join(F.broadcast(targets.select(F.col("node_id").alias("dst")).distinct()), "dst", "left_semi")
            .groupBy(F.col("dst").alias("node_id")).agg(F.min(F.struct(*axes)).alias("at")).select("node_id", "at.*").select("*", *cubes))
    group = F.floor((F.dense_rank().over(Window.partitionBy(*place).orderBy("node_id")) - 1) / GROUP)
    # A region is named by its first target node: one number takes less space beside each road than the cube and part.
    placed = (targets.join(ends, "node_id").withColumn("part", group)
              .withColumn("region", F.min("node_id").over(Window.partitionBy(*place, "part"))))
    neighbours = F.explode(F.array(*[F.struct(*[(F.col(c) + step).alias(c) for c, step in zip(place, steps)]) for steps in product((-1, 0, 1), repeat=3)]))
    sides = [f(c).alias(f"{side}_{c}") for c in axes for side, f in (("low", F.min), ("high", F.max))]
    near = placed.groupBy("region", *place).agg(*sides).withColumn("c", neighbours).drop(*place).select("*", "c.*").drop("c")
    # How far a road ends from the box around the region's targets. The corners of the neighbouring cubes are out of reach.
    apart = reduce(add, [F.pow(F.greatest(F.col(f"low_{c}") - F.col(c), F.col(c) - F.col(f"high_{c}"), F.lit(0.0)), 2) for c in axes])

    def around(df: DataFrame, distance: float) -> DataFrame:
        # There are a few rows for each group, so the roads needn't be shuffled to find their groups either.
        return df.select("*", *cubes).join(F.broadcast(near), place).where(apart <= distance ** 2)

    roads = around(moves, reach).select("region", "src", "dst", "cost", "length")
    # Targets come with the roads, as rows from the target to its node that cost less than nothing.
    goals = placed.select("region", F.col("target").alias("src"), F.col("node_id").alias("dst"), F.lit(GOAL).alias("cost"), F.lit(0.0).alias("length"))
    limited = places is not None
    if limited:
        # So do positions, as three rows from a node to itself.
        position = F.explode(F.array(*[F.struct(F.lit(kind).alias("cost"), F.col(c).alias("length")) for kind, c in zip(POSITION, axes)]))
        spots = around(places, within).select("region", F.col("node_id").alias("src"), F.col("node_id").alias("dst"), position.alias("p"))
        goals = goals.unionByName(spots.select("region", "src", "dst", "p.*"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        src, dst, cost, length = (rows[c].to_numpy() for c in ("src", "dst", "cost", "length"))
        del rows  # the roads of a region are large: only one copy is kept
        road, goal = cost >= 0, cost == GOAL
        order = np.argsort(dst[goal], kind="stable")
        names = src[goal][order]
        nodes, first, count = np.unique(dst[goal][order], return_index=True, return_counts=True)
        positions = Positions(*[(src[cost == kind], length[cost == kind]) for kind in POSITION]) if limited else None
        graph = Roads(src[road], dst[road], cost[road], length[road], nodes)
        del src, dst, cost, length, road, goal
        for some in np.split(np.arange(len(nodes)), range(TOGETHER, len(nodes), TOGETHER)):
            leading = graph.leading_to(nodes[some], cutoff)
            at_once = max(LABELS // len(leading.ids), 1)
            for now in np.split(some, range(at_once, len(some), at_once)):
                which, node, cost, length = leading.routes_to(nodes[now], cutoff)
                if limited:
                    kept = positions.apart(node, nodes[now][which]) <= within
                    which, node, cost, length = which[kept], node[kept], cost[kept], length[kept]
                times = count[now][which]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                target = names[np.repeat(first[now][which], times) + nth]
                yield from pa.table({"node_id": np.repeat(node, times), "target": target, "cost": np.repeat(cost, times),
                                     "length": np.repeat(length, times)}).to_batches(BATCH)

    found = roads.unionByName(goals).groupBy("region").applyInArrow(search, "node_id long, target long, cost double, length double")
    # No road leads to the others: they are reached from their own node only.
    alone = targets.join(ends, "node_id", "left_anti").select("node_id", "target", F.lit(0.0).alias("cost"), F.lit(0.0).alias("length"))
    return found.unionByName(alone)
