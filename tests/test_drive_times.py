"""Drive times that follow changes of the facilities, the road map and the traffic."""

import os

import numpy as np
import pytest

from sirenflow.operators import reach
from sirenflow.plans import dispatch, facilities
from sirenflow.plans.incidents import parse_incidents

from .conftest import data_root
from .helpers import spark_rows


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="module")
def current(spark, folder):
    return facilities.facility_preparation(spark, folder).persist()


def _times(matrix):
    return {(r["node_id"], r["facility_id"]): (r["duration_s"], r["distance_m"]) for r in matrix.collect()}


def test_unchanged_facilities_keep_the_store(spark, folder, current):
    store = dispatch.routing_store(spark, folder)
    assert dispatch.refreshed_store(store, current) is store
    assert dispatch.routing_store(spark, folder) is store


def test_both_join_forms_give_equal_dispatches(spark, folder, monkeypatch):
    small = spark_rows(dispatch.dispatch_records(spark, folder))
    monkeypatch.setattr(dispatch, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(dispatch, "_STORES", {})
    assert spark_rows(dispatch.dispatch_records(spark, folder)) == small


def test_dispatch_gathers_drive_times_of_incident_nodes_only(spark, folder, monkeypatch):
    small = spark_rows(dispatch.dispatch_records(spark, folder))
    monkeypatch.setattr(dispatch, "_STORES", {})
    monkeypatch.setattr(dispatch.RoutingStore, "broadcast_costs", False)
    records = dispatch.dispatch_records(spark, folder)
    assert "LeftSemi" in records._jdf.queryExecution().optimizedPlan().toString()
    assert spark_rows(records) == small


def test_search_takes_only_roads_that_lead_to_its_targets():
    nodes = np.arange(100)
    roads = reach.Roads(nodes[:-1], nodes[1:], np.ones(99), np.full(99, 10.0), np.array([500]))
    near = roads.leading_to(np.array([50, 500]), 3.0)
    assert near.ids.tolist() == [47, 48, 49, 50, 500]
    target, node, cost, length = near.routes_to(np.array([50, 500]), 3.0)
    assert sorted(zip(target.tolist(), node.tolist(), cost.tolist(), length.tolist())) == [
        (0, 47, 3.0, 30.0), (0, 48, 2.0, 20.0), (0, 49, 1.0, 10.0), (0, 50, 0.0, 0.0), (1, 500, 0.0, 0.0)]


def test_many_hospitals_share_one_copy_of_the_roads(spark, monkeypatch):
    """300 hospitals on a street of 301 nodes, searched in one group and in several, a few at a time and all together."""
    moves = spark.range(300).selectExpr("id AS src", "id + 1 AS dst", "10D AS cost", "100D AS length", "6378137D AS x", "100D * (id + 1) AS y", "0D AS z")
    targets = spark.range(1, 301).selectExpr("id AS node_id", "-id AS target")
    want = {(n, -t): (10.0 * (t - n), 100.0 * (t - n)) for t in range(1, 301) for n in range(max(t - 5, 0), t + 1)}

    def found():
        rows = reach.least_costs_nearby(moves, targets, 50.0).collect()
        assert len(rows) == len(want)
        return {(r["node_id"], r["target"]): (r["cost"], r["length"]) for r in rows}

    assert found() == want
    for name, value in (("GROUP", 7), ("SIDE_M", 1.0), ("TOGETHER", 3), ("LABELS", 10), ("BATCH", 2)):
        monkeypatch.setattr(reach, name, value)
    assert found() == want


def test_only_drive_times_between_near_places_are_returned(spark):
    """A street that turns back on itself: node 9 is 10 m from node 0, but the way there is 900 m long."""
    def at(node):
        return ["6378137D AS x", f"IF({node} < 5, 0D, 10D) AS y", f"100D * IF({node} < 5, {node}, 9 - {node}) AS z"]
    moves = spark.range(1, 10).selectExpr("id AS src", "id - 1 AS dst", "10D AS cost", "100D AS length", *at("(id - 1)"))
    places = spark.range(10).selectExpr("id AS node_id", *at("id"))
    targets = spark.createDataFrame([(0, -1), (0, -2), (7, -3)], "node_id long, target long")
    found = reach.least_costs_nearby(moves, targets, 90.0, places, 150.0).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        [(n, t, 10.0 * n, 100.0 * n) for n in (0, 1, 8, 9) for t in (-1, -2)] + [(7, -3, 0.0, 0.0), (8, -3, 10.0, 100.0)])


def test_dispatch_gathers_drive_times_of_candidates_only(spark, folder, monkeypatch):
    store = dispatch.routing_store(spark, folder)
    node, known = min(_times(store.nearby))
    asked = spark.createDataFrame([(node, [(known, "A", 0.0, 0.0, 1, 5.0)])],
                                  "node_id long, candidates array<struct<facility_id:long,name:string,lat:double,lon:double,icu_beds:int,distance_m:double>>")
    gathered = []
    monkeypatch.setitem(vars(store), "broadcast_costs", False)
    monkeypatch.setattr(dispatch, "node_costs", lambda times, f=dispatch.node_costs: gathered.append(times) or f(times))
    routed = dispatch.with_stored_times(asked, store).first()["routed"]
    assert [(r["node_id"], r["facility_id"]) for r in gathered[0].collect()] == [(node, known)]
    assert routed[0]["duration_sec"] == _times(store.nearby)[(node, known)][0]
