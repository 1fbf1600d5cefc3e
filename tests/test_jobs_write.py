"""Jobs that write tables: facility table and export, backfill history, GeoJSON, quarantine, merges."""

import json
import os

from pyspark.sql import functions as F

from sirenflow.plans import dispatch, facilities, incidents, roads
from sirenflow.sources.files import read_facility_csv
from sirenflow.streaming import jobs


def test_facility_job_writes_table_once_and_csv(spark, sf001, tmp_out):
    table, csv = f"{tmp_out}/facilities", f"{tmp_out}/export"
    out = facilities.prepare_facilities(spark, f"{sf001}/hospital_registry.parquet", table, csv)
    n = out.count()
    assert n == facilities.facility_preparation(spark, sf001).count()
    assert {"x", "y", "z", "wkt"} <= set(out.columns)
    assert not facilities.write_facility_table(facilities.facility_preparation(spark, sf001), table)
    back = spark.read.option("header", True).csv(csv)
    assert back.count() == n and "icu_beds" in back.columns


def test_facility_csv_scan_reads_quoted_commas(spark, tmp_out):
    path = f"{tmp_out}/h.csv"
    # made-up rows for the test, in the raw export layout
    with open(path, "w") as f:
        f.write('NAME,X,Y,STATE,STATUS,BEDS\n"ST. MARY\'S, INC.",-73.9,40.7,NY,OPEN,120.0\nPLAIN,-74.0,40.8,NY,OPEN,-999.0\n')
    rows = read_facility_csv(spark, path).orderBy("name").collect()
    assert rows[1]["name"] == "ST. MARY'S, INC." and rows[1]["x"] == -73.9 and rows[1]["y"] == 40.7
    assert rows[0]["beds"] == -999.0


def test_backfill_rerun_replaces(spark, sf001, tmp_out):
    path = f"{tmp_out}/history"
    dispatch.write_dispatch_backfill(spark, sf001, path)
    dispatch.write_dispatch_backfill(spark, sf001, path)
    written = spark.read.parquet(path)
    assert written.count() == spark.read.parquet(f"{sf001}/incident_feed.parquet").count()
    assert any(d.startswith("dispatch_date=") for d in os.listdir(path))


def test_geojson_export(spark, sf001, tmp_out):
    roads.export_geojson(spark, sf001, tmp_out)
    lines = [l for f in os.listdir(f"{tmp_out}/features") if f.endswith(".json")
             for l in open(f"{tmp_out}/features/{f}", encoding="utf-8")]
    assert len(lines) == roads.road_count(spark, sf001).first()["roads"]
    feat = json.loads(lines[0])
    assert feat["type"] == "Feature" and feat["geometry"]["type"] == "LineString"
    tiles = [json.loads(l) for f in os.listdir(f"{tmp_out}/tiles") if f.startswith("part")
             for l in open(f"{tmp_out}/tiles/{f}", encoding="utf-8")]
    assert sum(len(t["features"]) for t in tiles) == len(lines)


def test_history_merge_closes_intervals(spark, sf001):
    reg = spark.read.parquet(f"{sf001}/hospital_registry.parquet")
    full = facilities.history(reg)
    older = reg.where(F.col("revised_at") < F.lit("2024-06-01"))
    newer = reg.where(F.col("revised_at") >= F.lit("2024-06-01"))
    merged = facilities.merge_history(facilities.history(older), newer)
    key = lambda df: sorted(tuple(r) for r in df.select("facility_id", "valid_from", "valid_to", "is_current").collect())
    assert key(merged) == key(full)


def test_dispatch_history_merge_is_idempotent(spark, sf001, tmp_out):
    recs = dispatch.dispatch_records(spark, sf001).persist()
    table = jobs.history_table(spark, f"{tmp_out}/history")
    cols = ["incident_id", "kafka_timestamp", "topic_partition", "msg_offset"]
    rows = lambda: sorted(tuple(r) for r in table.read().select(*cols).collect())
    table.add(recs, 0)
    once = rows()
    table.add(recs, 0)
    table.add(recs, 1)
    assert once == rows()
    assert len(once) == recs.where("incident_id IS NOT NULL").select("incident_id").distinct().count()


def test_incremental_ingest_adds_each_message_once(spark, sf001, tmp_out):
    feed = spark.read.parquet(f"{sf001}/incident_feed.parquet")
    first = feed.where(F.col("msg_offset") < 100)
    assert jobs.ingest_increment(spark, first, tmp_out) > 0
    jobs.ingest_increment(spark, feed, tmp_out)
    assert jobs.ingest_increment(spark, feed, tmp_out) == 0
    rows = spark.read.parquet(f"{tmp_out}/rows")
    assert rows.count() == feed.select("topic_partition", "msg_offset").distinct().count()


def test_window_form_equals_array_form(spark, sf001):
    from sirenflow.operators.spatial import radius_pairs
    facs = facilities.facility_preparation(spark, sf001)
    inc = incidents.parse_incidents(spark, sf001).dropDuplicates(["topic_partition", "msg_offset"])
    pairs = radius_pairs(inc, "Start_Lat", "Start_Lng", facs.select("facility_id", "lat", "lon"), "lat", "lon",
                         dispatch.RADIUS_M)
    win = {(r[0], r[1], r[2]) for r in dispatch.nearest_k_pairs(pairs).select("topic_partition", "msg_offset", "facility_id").collect()}
    arr = dispatch.with_candidates(inc, dispatch.facility_cubes(facs))
    arrs = {(r[0], r[1], c) for r in arr.select("topic_partition", "msg_offset",
                                                F.explode(F.transform("candidates", lambda x: x["facility_id"]))).collect()
            for c in [r[2]]}
    assert win == arrs
