"""Streaming forms of the hourly KPIs and the incident-closure join give what the batch jobs give, without losing late rows."""

import datetime as dt

from pyspark.sql import functions as F

from sirenflow.plans import dispatch, incidents
from sirenflow.sources.tables import stream_table
from sirenflow.streaming import jobs

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
AN_HOUR = dt.timedelta(hours=1)


def one_by_one(spark, folder, schema, parts):
    """A stream that reads each list of rows as a micro-batch of its own."""
    for n, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={n}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_a_partition_three_hours_behind_loses_no_dispatch(spark, tmp_out):
    #: Made-up records of two topic partitions; the second one lags by three hours.
    schema = "incident_id string, kafka_timestamp timestamp, travel_duration_seconds double"
    streams = [one_by_one(spark, f"{tmp_out}/{lag}", schema, [[(f"{lag}-{n}-{i}", NOON + (n - lag) * AN_HOUR, 60.0 * i) for i in range(2)] for n in range(12)]) for lag in (0, 3)]
    jobs._drain(jobs.start_response_time_kpis(streams, f"{tmp_out}/o", f"{tmp_out}/c", available_now=True))
    found = {r.s: r.incidents for r in spark.read.parquet(f"{tmp_out}/o").select(F.unix_seconds("hour").alias("s"), "incidents").collect()}
    hour = lambda n: int((NOON + n * AN_HOUR).timestamp())
    # The lagging partition ends at hour 8, and an hour is closed when both are an hour past its end.
    assert found == {hour(n): 2 if n < 0 else 4 for n in range(-3, 7)}


def test_stream_resolution_join_agrees_with_batch(spark, sf001, tmp_out):
    from sirenflow.plans.incidents import parse_messages
    inc = parse_messages(stream_table(spark, sf001, "incident_feed"))
    clo = stream_table(spark, sf001, "incident_closures")
    jobs._drain(jobs.start_resolution_join(inc, clo, f"{tmp_out}/o", f"{tmp_out}/c", available_now=True))
    streamed = spark.read.parquet(f"{tmp_out}/o")
    batch = incidents.incident_resolution_times(spark, sf001)
    got = {r["ID"]: (r["Start_Time"], r["closed_at"], r["disposition"]) for r in streamed.collect()}
    want = {r["ID"]: (r["Start_Time"], r["closed_at"], r["disposition"]) for r in batch.collect()}
    assert streamed.count() == len(got)
    last = min(spark.read.parquet(f"{sf001}/incident_closures.parquet").agg(F.max("closed_at")).first()[0], max(start for start, *_ in want.values()))
    assert {i for i, (start, *_) in want.items() if start < last - 50 * AN_HOUR} <= set(got)
    different = [i for i, row in got.items() if want[i] != row]
    assert not different, [(got[i], want[i]) for i in different[:3]]


def test_late_reports_find_their_first_closure(spark, tmp_out):
    #: Made-up incidents; "late" is reported 20 hours after its start, when both streams are far past it.
    at = lambda hours: NOON + hours * AN_HOUR
    reports = [[("a", at(0)), ("open", at(1))], [("b", at(20))], [("late", at(0)), ("a", at(0))], [("end", at(90))], [("end2", at(91))]]
    closed = [[("a", at(3), "second"), ("a", at(2), "first"), ("late", at(5), None)], [("b", at(21), "x"), ("open", at(40), "too late")], [("none", at(22), "x")], [("end", at(90), "x")], [("end2", at(91), "x")]]
    jobs._drain(jobs.start_resolution_join(
        one_by_one(spark, f"{tmp_out}/i", "ID string, Start_Time timestamp", reports), one_by_one(spark, f"{tmp_out}/c", "incident_id string, closed_at timestamp, disposition string", closed),
        f"{tmp_out}/o", f"{tmp_out}/check", available_now=True))
    found = spark.read.parquet(f"{tmp_out}/o").select("ID", ((F.unix_seconds("closed_at") - int(NOON.timestamp())) / 3600).alias("hours"), "disposition").collect()
    assert sorted(map(tuple, found)) == [("a", 2.0, "first"), ("b", 21.0, "x"), ("late", 5.0, None), ("open", None, None)]
