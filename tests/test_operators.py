"""Operators against brute-force versions on small random inputs."""

import heapq
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sirenflow.functions import geo
from sirenflow.operators import reach
from sirenflow.operators.graph import NotConverged, connected_components, least_cost_to_targets
from sirenflow.operators.spatial import cube_lists, nearest_within, radius_pairs


def _dijkstra(edges, target, cutoff):
    back = {}
    for s, d, c, l in edges:
        back.setdefault(d, []).append((s, c, l))
    best = {target: (0.0, 0.0)}
    heap = [(0.0, 0.0, target)]
    while heap:
        c, l, v = heapq.heappop(heap)
        if best.get(v) != (c, l):
            continue
        for u, w, wl in back.get(v, []):
            nc, nl = c + w, l + wl
            if nc <= cutoff and (u not in best or (nc, nl) < best[u]):
                best[u] = (nc, nl)
                heapq.heappush(heap, (nc, nl, u))
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_search_equals_dijkstra(spark, seed):
    rnd = random.Random(seed)
    n = 40
    edges = []
    for _ in range(120):
        a, b = rnd.randrange(n), rnd.randrange(n)
        edges.append((a, b, float(rnd.randint(1, 9)), float(rnd.randint(1, 9))))
    targets = [3, 17]
    cutoff = 20.0
    seeds = spark.createDataFrame([(t, t, 0.0, 0.0) for t in targets], "state long, target long, cost double, length double")
    moves = spark.createDataFrame(edges, "src long, dst long, cost double, length double")
    got = {(r["state"], r["target"]): (r["cost"], r["length"])
           for r in least_cost_to_targets(seeds, moves, cutoff).collect()}
    want = {}
    for t in targets:
        for v, cl in _dijkstra(edges, t, cutoff).items():
            want[(v, t)] = cl
    assert got == want


@pytest.mark.parametrize("group, labels", [(16, 20_000_000), (3, 100)])
def test_regional_search_equals_dijkstra(spark, monkeypatch, group, labels):
    monkeypatch.setattr(reach, "GROUP", group)
    monkeypatch.setattr(reach, "LABELS", labels)
    rnd = random.Random(group)
    # Roads of a made-up map several times as wide as any route within the cutoff; the fastest ones set its size.
    at = {n: (rnd.uniform(0, 3000), rnd.uniform(0, 600), 0.0) for n in range(150)}
    edges = []
    for a in at:
        for b in sorted(at, key=lambda n: math.dist(at[a], at[n]))[1:5]:
            length = math.ceil(math.dist(at[a], at[b]))
            edges.append((a, b, float(math.ceil(length / rnd.choice([5, 10]))), float(length)))
    edges.append((3, 4, None, 1.0))
    targets = [(n, n) for n in range(0, 150, 7)] + [(999, 999), (0, 1000)]  # no road leads to 999; two targets share node 0
    moves = spark.createDataFrame([(*e, *at[e[1]]) for e in edges], "src long, dst long, cost double, length double, x double, y double, z double")
    found = reach.least_costs_nearby(moves, spark.createDataFrame(targets, "node_id long, target long"), 60.0).collect()
    want = {(v, t): cl for n, t in targets for v, cl in _dijkstra([e for e in edges if e[2] is not None], n, 60.0).items()}
    assert len(found) == len(want) and {(r.node_id, r.target): (r.cost, r.length) for r in found} == want


def test_search_round_limit(spark):
    chain = [(i + 1, i, 1.0, 1.0) for i in range(10)]
    seeds = spark.createDataFrame([(0, 0, 0.0, 0.0)], "state long, target long, cost double, length double")
    moves = spark.createDataFrame(chain, "src long, dst long, cost double, length double")
    with pytest.raises(NotConverged):
        least_cost_to_targets(seeds, moves, 100.0, max_rounds=3)


def test_components_equal_union_find(spark):
    rnd = random.Random(7)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)] + [(100, 100)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in {x for e in edges for x in e}:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == want


def _points(rnd, n):
    pts = []
    for i in range(n):
        kind = i % 4
        if kind == 0:
            lat, lon = rnd.uniform(89.9, 90.0), rnd.uniform(-180, 180)       # near the north pole
        elif kind == 1:
            lat, lon = rnd.uniform(-10, 10), rnd.choice([179.95, -179.95]) + rnd.uniform(-0.04, 0.04)
        else:
            lat, lon = rnd.uniform(40, 40.2), rnd.uniform(-74.2, -74.0)
        pts.append((i, lat, lon))
    return pts


def _hav(lat1, lon1, lat2, lon2):
    x1, y1, z1 = _ecef(lat1, lon1)
    x2, y2, z2 = _ecef(lat2, lon2)
    c = math.sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2 + (z1 - z2) ** 2)
    return 2 * geo.MEAN_RADIUS * math.asin(min(c / (2 * geo.MEAN_RADIUS), 1))


def _ecef(lat, lon):
    p, l = math.radians(lat), math.radians(lon)
    n = geo.WGS84_A / math.sqrt(1 - geo.WGS84_E2 * math.sin(p) ** 2)
    return n * math.cos(p) * math.cos(l), n * math.cos(p) * math.sin(l), n * (1 - geo.WGS84_E2) * math.sin(p)


def test_radius_pairs_equal_brute_force(spark):
    rnd = random.Random(3)
    a = _points(rnd, 120)
    b = _points(rnd, 80)
    r = 5000.0
    want = {(i, j) for i, la, lo in a for j, lb, lob in b if _hav(la, lo, lb, lob) <= r}
    pa = spark.createDataFrame(a, "pid long, plat double, plon double")
    pb = spark.createDataFrame(b, "tid long, tlat double, tlon double")
    got = {(x["pid"], x["tid"]) for x in radius_pairs(pa, "plat", "plon", pb, "tlat", "tlon", r).collect()}
    assert got == want and len(want) > 50


def test_nearest_within_equals_brute_force(spark):
    rnd = random.Random(5)
    a = _points(rnd, 60)
    b = _points(rnd, 90)
    r, k = 8000.0, 3
    pa = spark.createDataFrame(a, "pid long, plat double, plon double")
    pb = spark.createDataFrame(b, "tid long, tlat double, tlon double")
    cubes = cube_lists(pb, "tlat", "tlon", r, ["tid"])
    got = {x["pid"]: [e["tid"] for e in x["near"]]
           for x in nearest_within(pa, "plat", "plon", cubes, r, r, k, ["tid"], ["tid"], "near").collect()}
    for i, la, lo in a:
        d = sorted((_hav(la, lo, lb, lob), j) for j, lb, lob in b if _hav(la, lo, lb, lob) <= r)
        assert got[i] == [j for _, j in d[:k]]


def test_lists_that_are_not_broadcast_stay_on_executors(spark):
    points = spark.range(50).select(F.col("id").alias("tid"), (F.col("id") / 1000).alias("lat"), F.lit(0.0).alias("lon"))
    found = nearest_within(points.select(F.col("lat").alias("a"), F.col("lon").alias("b")), "a", "b",
                           cube_lists(points, "lat", "lon", 200.0, ["tid"]), 200.0, 200.0, 1, ["tid"], ["tid"], "near")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("near[0].distance_m = 0").count() == 50


def test_points_are_listed_only_in_cubes_that_the_surface_crosses(spark):
    """Half of the 27 cubes around a point lie above or below the ground, where no other point can be."""
    rnd = random.Random(5)
    points = spark.createDataFrame([(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(500)], "tid long, lat double, lon double")
    filed = cube_lists(points, "lat", "lon", 1000.0, ["tid"]).agg(F.sum(F.size("_items"))).first()[0]
    assert filed < 500 * 15


def test_roads_are_dealt_out_once_for_all_targets_at_a_node(spark, monkeypatch, request):
    monkeypatch.setattr(reach, "GROUP", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    moves = spark.createDataFrame([(1, 2, 5.0, 50.0, 0.0, 0.0, 0.0)], "src long, dst long, cost double, length double, x double, y double, z double")
    targets = spark.createDataFrame([(2, t) for t in range(40)], "node_id long, target long")
    found = reach.least_costs_nearby(moves, targets, 60.0)
    assert found.where("node_id = 1").select(F.spark_partition_id()).distinct().count() == 1
    assert sorted(tuple(r) for r in found.collect()) == sorted((n, t, c, 10 * c) for t in range(40) for n, c in ((1, 5.0), (2, 0.0)))


def test_wide_cubes_list_points_less_often_and_find_the_same(spark):
    points = spark.range(4000).select(F.col("id").alias("tid"), (27 + F.rand(3) / 20).alias("lat"), (-120 + F.rand(4) / 20).alias("lon")).persist()
    probes = spark.range(300).select("id", (27 + F.rand(5) / 20).alias("plat"), (-120 + F.rand(6) / 20).alias("plon")).persist()
    narrow, wide = cube_lists(points, "lat", "lon", 300.0, ["tid"]), cube_lists(points, "lat", "lon", 600.0, ["tid"], 300.0)
    listed = [c.agg(F.sum(F.size("_items"))).first()[0] for c in (narrow, wide)]
    assert listed[1] < 0.7 * listed[0]
    found = [{r["id"]: r["near"] for r in nearest_within(probes, "plat", "plon", c, size, 300.0, None, ["tid"], ["tid"], "near").collect()}
             for c, size in ((narrow, 300.0), (wide, 600.0))]
    assert found[0] == found[1] and any(found[0].values())
