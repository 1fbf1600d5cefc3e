"""Reviews of dispatch against plain Python over the raw tables, and against a registry without the hospital."""

import duckdb
import pytest
from pyspark.sql import functions as F

from sirenflow.plans import dispatch, facilities, incidents, reviews

BEDS = {1: 1, 2: 3, 3: 5, 4: 10}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_judges_by_what_was_known(spark, folder, request):
    folder = request.getfixturevalue(folder)
    table = lambda name, columns: duckdb.sql(f"SET TimeZone = 'UTC'; SELECT DISTINCT {columns} FROM '{folder}/{name}.parquet'").fetchall()
    micros = "facility_id, epoch_us({})"
    registry = table("hospital_registry", micros.format("revised_at") + ", upper(trim(status))")
    reports = table("er_reports", micros.format("reported_at") + ", report_id, on_diversion")
    changes = table("icu_changes", micros.format("commit_time") + ", lsn, op, icu_beds_available")
    by_facility = {}
    for kind, rows in enumerate((registry, reports, changes)):
        for row in rows:
            by_facility.setdefault((kind, row[0]), []).append(row[1:])
    known = lambda kind, facility, at, usable=lambda r: True: [r for r in by_facility.get((kind, facility), []) if r[0] <= at and usable(r)]
    times = incidents.parse_incidents(spark, folder).select("topic_partition", "msg_offset", F.unix_micros("kafka_timestamp").alias("at"), "Severity").distinct()
    want = set()
    for r in dispatch.best_hospital(spark, folder).where("facility_id IS NOT NULL").distinct().join(times, ["topic_partition", "msg_offset"]).collect():
        status = max(known(0, r.facility_id, r["at"]), default=(0, None))[1]
        diverted = max(known(1, r.facility_id, r["at"], lambda x: x[2] is not None), default=(0, 0, False))[2]
        _, _, op, free = max(known(2, r.facility_id, r["at"]), key=lambda x: x[1], default=(0, 0, "d", None))
        free = 0 if op == "d" or free is None else free
        judged = (status == "CLOSED", diverted, free, free < BEDS.get(r.Severity, 1))
        if judged[0] or judged[1] or judged[3]:
            want.add((r.topic_partition, r.msg_offset, r.incident_id, r.facility_id, *judged))
    found = [tuple(r) for r in reviews.dispatch_audit(spark, folder).collect()]
    assert want and len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_closures_equal_dispatch_without_the_hospital(spark, folder, request):
    folder = request.getfixturevalue(folder)
    found = {r.facility_id: r for r in reviews.hospital_closure_impact(spark, folder).collect()}
    every = facilities.facility_preparation(spark, folder).persist()
    assert set(found) == {r.facility_id for r in every.collect()}
    kept, store = incidents.kept_incidents(spark, folder).persist(), dispatch.routing_store(spark, folder)
    choices = lambda some: {r.ID: r for r in dispatch.dispatch(kept, some, store).select("ID", "Severity", "best").collect()}
    now = choices(every)
    busiest = sorted(found, key=lambda f: -found[f].incidents)[:3]
    assert sum(r.incidents for r in found.values()) == sum(r.best is not None for r in now.values())
    for facility in busiest:
        then = choices(every.where(F.col("facility_id") != facility))
        pairs = [(r.best, then[i].best, BEDS.get(r.Severity, 1)) for i, r in now.items() if r.best is not None and r.best.facility_id == facility]
        extra = [new.duration_sec - old.duration_sec for old, new, _ in pairs if new is not None and old.duration_sec >= 0 and new.duration_sec >= 0]
        r = found[facility]
        assert (r.incidents, r.unplaced, r.short_of_beds) == (len(pairs), sum(new is None for _, new, _ in pairs), sum(new is not None and new.icu_beds < need <= old.icu_beds for old, new, need in pairs))
        assert r.extra_s == (pytest.approx(sum(extra) / len(extra)) if extra else None)
