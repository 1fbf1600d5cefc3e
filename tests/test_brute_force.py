"""Dispatch, routing, streaming and GPS jobs against brute-force versions on the real tables."""

import heapq
import os
import shutil

import pytest
from pyspark.sql import functions as F

from sirenflow.plans import dispatch
from sirenflow.sources.schemas import DISPATCH_COLUMNS, TABLE_SCHEMAS
from sirenflow.streaming import jobs

from .helpers import duck, normalized_rows, spark_rows


@pytest.fixture(scope="module")
def sf0001():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_nearest_hospitals_equal_sql(spark, sf001):
    got = dispatch.nearest_hospitals(spark, sf001)
    flat = got.select("topic_partition", "msg_offset", "incident_id",
                      F.posexplode("candidates").alias("p", "c")).select(
        "topic_partition", "msg_offset", "incident_id", (F.col("p") + 1).alias("rank"),
        F.col("c.facility_id").alias("facility_id"), F.col("c.distance_m").alias("distance_m"))
    want = duck(sf001).execute(dispatch.NEAREST_HOSPITALS_SQL).fetchall()
    assert spark_rows(flat) == normalized_rows(want)
    assert got.count() == spark.read.parquet(f"{sf001}/incident_feed.parquet").count()


def _dijkstra(adj, source, cutoff):
    best = {source: (0.0, 0.0)}
    heap = [(0.0, 0.0, source)]
    while heap:
        c, l, v = heapq.heappop(heap)
        if best.get(v) != (c, l):
            continue
        for u, w, wl in adj.get(v, []):
            nc, nl = c + w, l + wl
            if nc <= cutoff and (u not in best or (nc, nl) < best[u]):
                best[u] = (nc, nl)
                heapq.heappush(heap, (nc, nl, u))
    return best


def _close(got, want):
    assert got.keys() == want.keys()
    for k, (c, l) in want.items():
        gc, gl = got[k]
        assert abs(gc - c) < 1e-6 and abs(gl - l) < 1e-3, (k, got[k], want[k])


def test_best_hospital_follows_rule(spark, sf0001):
    from sirenflow.functions.dispatch import REQUIRED_BEDS_BY_SEVERITY
    metrics = dispatch.travel_metrics(spark, sf0001).collect()
    best = dispatch.best_hospital(spark, sf0001).collect()
    assert len(metrics) == len(best)
    chosen = {}
    for r in best:
        chosen.setdefault((r["topic_partition"], r["msg_offset"]), set()).add(r["facility_id"])
    for m in metrics:
        cands = list(m["candidates"])
        if not cands:
            assert chosen[(m["topic_partition"], m["msg_offset"])] == {None}
            continue
        order = sorted(range(len(cands)), key=lambda i: ((cands[i]["duration_sec"] or float("inf")), i))
        need = REQUIRED_BEDS_BY_SEVERITY.get(m["severity"], 1)
        pick = next((i for i in order if cands[i]["icu_beds"] >= need), order[0])
        assert chosen[(m["topic_partition"], m["msg_offset"])] == {cands[pick]["facility_id"]}


def test_stream_equals_batch_across_restart(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/incident_feed.parquet")
    src = str(tmp_path / "feed")
    parts = feed.withColumn("_part", F.col("msg_offset") % 3)
    for i in range(3):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/part{i}")
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    store = dispatch.routing_store(spark, sf0001)
    facility_table = str(tmp_path / "facilities")
    from sirenflow.plans.facilities import facility_preparation
    facility_preparation(spark, sf0001).write.parquet(facility_table)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(TABLE_SCHEMAS["incident_feed"]).option("maxFilesPerTrigger", 1).parquet(incoming)
        jobs._drain(jobs.start_dispatch_stream(stream, facility_table, store, out, ck, available_now=True))

    for i in range(2):
        for f in os.listdir(f"{src}/part{i}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{src}/part{i}/{f}", f"{incoming}/p{i}-{f}")
    run()
    for f in os.listdir(f"{src}/part2"):
        if f.endswith(".parquet"):
            shutil.copy(f"{src}/part2/{f}", f"{incoming}/p2-{f}")
    run()                                   # restart from the checkpoint with new input
    streamed = spark.read.parquet(out)
    batches = streamed.select(F.input_file_name()).distinct().count()
    assert batches >= 3
    batch = dispatch.dispatch_backfill(spark, sf0001).select(*DISPATCH_COLUMNS)
    assert spark_rows(streamed.select(*DISPATCH_COLUMNS)) == spark_rows(batch)
    values = streamed.select("key", "value").collect()
    assert all(v["value"].startswith('{"incident_id"') or v["key"] is None for v in values)


def test_dedupe_stream_equals_definition(spark, sf001):
    got = jobs.incident_dedupe_stream(spark, sf001)
    from sirenflow.plans.incidents import parse_incidents
    p = parse_incidents(spark, sf001).where(F.col("ID").isNotNull()).toPandas()
    p = p.sort_values(["ID", "kafka_timestamp", "topic_partition", "msg_offset"])
    prev = p.groupby("ID")["kafka_timestamp"].shift(1)
    keep = prev.isna() | ((p["kafka_timestamp"] - prev).dt.total_seconds() > 3600)
    want = p[keep]
    assert sorted(zip(want.topic_partition, want.msg_offset)) == \
        sorted((r[0], r[1]) for r in got.select("topic_partition", "msg_offset").collect())


def test_asof_capacity_dispatch_follows_rule(spark, sf0001):
    from sirenflow.functions.dispatch import REQUIRED_BEDS_BY_SEVERITY
    from sirenflow.plans import capacity
    from sirenflow.plans.incidents import parse_incidents
    changes = {}
    for r in spark.read.parquet(f"{sf0001}/icu_changes.parquet").dropDuplicates(["lsn"]).collect():
        changes.setdefault(r["facility_id"], []).append((r["lsn"], r["commit_time"], r["op"], r["icu_beds_available"]))
    kts = {(r["topic_partition"], r["msg_offset"]): r["kafka_timestamp"] for r in parse_incidents(spark, sf0001).collect()}
    metrics = dispatch.travel_metrics(spark, sf0001).collect()
    got = {}
    for r in capacity.dispatch_asof_capacity(spark, sf0001).collect():
        got.setdefault((r["topic_partition"], r["msg_offset"]), set()).add((r["facility_id"], r["icu_beds"]))
    for m in metrics:
        key = (m["topic_partition"], m["msg_offset"])
        cands = list(m["candidates"])
        if not cands:
            assert got[key] == {(None, None)}
            continue
        beds = []
        for c in cands:
            seen = [e for e in changes.get(c["facility_id"], []) if e[1] <= kts[key]]
            last = max(seen) if seen else None
            beds.append(0 if last is None or last[2] == "d" or last[3] is None else last[3])
        order = sorted(range(len(cands)), key=lambda i: ((cands[i]["duration_sec"] or float("inf")), i))
        need = REQUIRED_BEDS_BY_SEVERITY.get(m["severity"], 1)
        pick = next((i for i in order if beds[i] >= need), order[0])
        assert got[key] == {(cands[pick]["facility_id"], beds[pick])}


def test_weighted_choice_equals_brute_force(spark, sf0001):
    import re
    from sirenflow.plans.incidents import parse_incidents
    w1, w2, w3, w4 = dispatch.DEFAULT_WEIGHTS
    reports = {}
    for r in spark.read.parquet(f"{sf0001}/er_reports.parquet").collect():
        reports.setdefault(r["facility_id"], []).append(r)
    parsed = {(r["topic_partition"], r["msg_offset"]): r for r in parse_incidents(spark, sf0001).collect()}
    got = {(r["topic_partition"], r["msg_offset"]): r["facility_id"]
           for r in dispatch.weighted_best_hospital(spark, sf0001).collect()}
    for m in dispatch.travel_metrics(spark, sf0001).collect():
        key = (m["topic_partition"], m["msg_offset"])
        p = parsed[key]
        need = None
        for name, pattern in dispatch.SPECIALTY_RULES:
            if p["Description"] is not None and re.search(pattern.replace("(?i)", ""), p["Description"], re.I):
                need = name
                break
        best = None
        for i, c in enumerate(m["candidates"]):
            seen = [r for r in reports.get(c["facility_id"], []) if r["reported_at"] <= p["kafka_timestamp"]]
            last = max(seen, key=lambda r: r["reported_at"]) if seen else None
            spec = [s.strip().lower() for s in (last["specialties"] or [])] if last else []
            wait = last["er_wait_minutes"] if last else None
            d = c["duration_sec"]
            score = ((w1 / d if d > 0 else 0.0) + w2 * c["icu_beds"] + (w3 if need in spec else 0.0)
                     + (w4 / wait if wait is not None and wait > 0 else 0.0))
            if best is None or score > best[0] + 1e-9:
                best = (score, c["facility_id"])
        assert got[key] == (best[1] if best else None), key
