"""The table of latest rows: late rows, deletions, restarts, merges and the files it leaves."""

import os
import random

from sirenflow.streaming import jobs
from sirenflow.streaming.latest import LatestRows

EVENTS = "facility_id long, lsn long, op string"


def folders(path):
    return sorted(name.rpartition("-")[0] for name in os.listdir(path))


def test_merged_runs_give_the_latest_rows(spark, tmp_path):
    pick, latest = random.Random(2), {}
    table = LatestRows(spark, f"{tmp_path}/t", "facility_id", ["lsn"], runs=3)
    assert table.read() is None
    sizes = []
    for batch_id in range(11):
        rows = [(pick.choice([None, 1, 2, 3, 4 + batch_id]), pick.randint(0, 10_000), "u") for _ in range(5)]
        for key, lsn, _ in rows:
            if key is not None:
                latest[key] = max(latest.get(key, 0), lsn)
        table.add(spark.createDataFrame(rows, EVENTS), batch_id)
        assert {r.facility_id: r.lsn for r in table.read().collect()} == latest
        sizes.append(len(os.listdir(f"{tmp_path}/t")))
    # Old runs go: 11 micro-batches and their merges wrote 15 runs.
    assert [*table.current()] == [(0, 9), (10, 10)] and max(sizes) <= 10


def test_a_new_batch_writes_only_its_own_keys(spark, tmp_path):
    table = LatestRows(spark, f"{tmp_path}/t", "facility_id", ["lsn"])
    table.add(spark.range(1000).selectExpr("id AS facility_id", "id AS lsn", "'u' AS op"), 0)
    table.add(spark.createDataFrame([(5, 2000, "u"), (5, 1999, "d")], EVENTS), 1)
    assert [spark.read.parquet(path).count() for path in table.current().values()] == [1000, 1]


def test_a_deletion_outlives_late_updates(spark, tmp_path):
    table = jobs.capacity_table(spark, f"{tmp_path}/t")
    event = lambda facility, lsn, op: (facility, lsn, op, 10, 5, None)
    schema = "facility_id long, lsn long, op string, icu_beds_total int, icu_beds_available int, commit_time timestamp"
    for batch_id, rows in enumerate([[event(1, 1, "r"), event(2, 2, "r")], [event(1, 9, "d")], [event(1, 8, "u"), event(2, 7, "u")]]):
        table.add(spark.createDataFrame(rows, schema), batch_id)
    assert [(r.facility_id, r.as_of_lsn) for r in jobs.current_capacity(table).collect()] == [(2, 7)]


def test_stopped_and_repeated_batches_after_a_restart(spark, tmp_path):
    path, rows = f"{tmp_path}/t", lambda lsn: spark.createDataFrame([(1, lsn, "u")], EVENTS)
    first = LatestRows(spark, path, "facility_id", ["lsn"], runs=2)
    for batch_id in range(2):
        first.add(rows(batch_id), batch_id)
    os.mkdir(f"{path}/run-0000000002-0000000002-stopped")  # a micro-batch that wrote nothing whole
    again = LatestRows(spark, path, "facility_id", ["lsn"], runs=2)
    again.add(rows(50), 1)  # repeated, but the table holds it
    assert [r.lsn for r in again.read().collect()] == [1]
    again.add(rows(2), 2)
    assert [r.lsn for r in again.read().collect()] == [2]
    before = folders(path)
    again.add(rows(3), 3)
    again.add(rows(4), 4)
    # What another object wrote stays, though it is no longer read.
    assert {name for name in before if name.startswith("run-0000000000")} <= set(folders(path))
    assert [r.lsn for r in again.read().collect()] == [4]


def test_a_stream_resumes_where_it_stopped(spark, tmp_path):
    source, path = f"{tmp_path}/in", f"{tmp_path}/t"
    for part in range(4):
        spark.createDataFrame([(part % 2, part, "u"), (9, 100 - part, "u")], EVENTS).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(source)
        table = LatestRows(spark, path, "facility_id", ["lsn"], runs=2)
        jobs._drain(jobs.start_latest_rows(stream, table, f"{tmp_path}/checkpoint", available_now=True))
    assert sorted((r.facility_id, r.lsn) for r in table.read().collect()) == [(0, 2), (1, 3), (9, 100)]
