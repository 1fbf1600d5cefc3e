"""Strict message parsing, and streams whose messages arrive late or stamped ahead. All messages are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sirenflow.plans.incidents import parse_messages, unlocated
from sirenflow.streaming import jobs

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def feed(spark, values, times=None):
    rows = [(0, n, times[n] if times else NOON, v if v is None or isinstance(v, bytes) else v.encode()) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_time timestamp, value binary")


def test_only_values_of_the_declared_kinds_are_read(spark):
    cases = {'{"ID": "a", "Severity": 2, "Start_Lat": 1, "Start_Lng": -2.5}': ("a", 2, 1.0, -2.5), '{"ID": 123}': (None,) * 4, "{'ID': 'a'}": (None,) * 4,
             '{"ID": "a", "Start_Lat": "NaN", "Severity": "2"}': ("a", None, None, None), '{"ID": "a", "Severity": 2.0, "Start_Lng": NaN}': (None,) * 4,
             '{"ID": "a", "Severity": 2.0}': ("a", None, None, None), '{"ID": "a"} x': (None,) * 4, '{"ID": "a"}, 1': (None,) * 4, '{"ID": "a"': (None,) * 4,
             '[{"ID": "a"}]': (None,) * 4, '{"id": "a"}': (None,) * 4, "": (None,) * 4}
    rows = parse_messages(feed(spark, list(cases))).orderBy("msg_offset").collect()
    assert [(r.ID, r.Severity, r.Start_Lat, r.Start_Lng) for r in rows] == list(cases.values())


def test_time_text_must_match_whole(spark):
    texts = {"2025-03-24 14:21:49": True, "2025-03-24": True, "2025-03-24T14:21:49.123456789Z": True, "2025-03-24 14:21:49\n": False, "03/24/2025 2:21 PM": False}
    rows = parse_messages(feed(spark, [json.dumps({"Start_Time": t}) for t in texts])).orderBy("msg_offset").collect()
    assert [r.Start_Time is not None for r in rows] == list(texts.values())


def test_unlocated_messages_survive_invalid_text(spark):
    rows = unlocated(feed(spark, [b'{"ID": "\xff"', None, '{"Start_Lat": 1, "Start_Lng": 2}'])).orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.raw_value) for r in rows] == [(0, '{"ID": "�"'), (1, None)]


def batches(spark, folder, parts):
    """Write each part as one file, so that the stream reads them one after another."""
    schema = parts[0].schema
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def incident(name, start=NOON):
    return json.dumps({"ID": name, "Severity": 1, "Start_Time": start.strftime("%Y-%m-%d %H:%M:%S")})


def test_a_lagging_partition_loses_no_message(spark, tmp_path):
    hours = lambda n: NOON + dt.timedelta(hours=n)
    parts = {0: [([incident("a"), incident("b")], [hours(5), hours(5)]), ([incident("a")], [hours(5.5)]), ([incident("a")], [hours(7)])],
             1: [([incident("early")], [hours(0)]), ([incident("late")], [hours(1)]), ([incident("late"), incident("a")], [hours(1.5), hours(5.2)])]}
    streams = [batches(spark, f"{tmp_path}/{p}", [feed(spark, *part).withColumns({"topic_partition": F.lit(p), "msg_offset": F.col("msg_offset") + 10 * n}) for n, part in enumerate(some)])
               for p, some in parts.items()]
    jobs._drain(jobs.start_incident_dedupe(streams, f"{tmp_path}/out", f"{tmp_path}/check", available_now=True))
    assert sorted((r.ID, r.topic_partition, r.msg_offset) for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [("a", 0, 0), ("a", 0, 20), ("b", 0, 1), ("early", 1, 0), ("late", 1, 10)]


def test_a_report_stamped_ahead_closes_no_open_hour(spark, tmp_path):
    days = lambda n: NOON + dt.timedelta(days=n)
    parts = [feed(spark, [incident("a"), incident("ahead", days(9))], [NOON, NOON]), feed(spark, [incident("b"), incident("c")], [NOON, NOON]),
             feed(spark, [incident("later", days(3))], [days(3)]), feed(spark, [incident("last", days(3))], [days(3)])]
    stream = batches(spark, f"{tmp_path}/in", parts)
    jobs._drain(jobs.start_incident_window_counts(stream, f"{tmp_path}/out", f"{tmp_path}/check", available_now=True))
    rows = spark.read.parquet(f"{tmp_path}/out").select(F.unix_seconds("window_start").alias("s"), "incidents").collect()
    assert [(r.s, r.incidents) for r in rows] == [(int(NOON.timestamp()), 3)]


def test_ingest_repeats_a_run_that_stopped(spark, tmp_path):
    source, target = feed(spark, ["x", "y", "z"]), f"{tmp_path}/target"
    (tmp_path / "target" / "rows" / "run=0000000000").mkdir(parents=True)
    assert [jobs.ingest_increment(spark, source.where("msg_offset < 2"), target), jobs.ingest_increment(spark, source, target),
            jobs.ingest_increment(spark, source, target)] == [2, 1, 0]


def test_ingest_goes_by_its_stored_marks(spark, tmp_path):
    source, target = feed(spark, ["x", "y", "z"]), tmp_path / "target"
    assert jobs.ingest_increment(spark, source.where("msg_offset < 2"), str(target)) == 2
    # Rows that are loaded aren't read again: without them the marks still hold.
    (target / "rows" / "run=0000000000").rename(tmp_path / "elsewhere")
    (target / "rows" / "run=0000000000").mkdir()
    assert jobs.ingest_increment(spark, source, str(target)) == 1
    # A run that stopped between its rows and its marks counts too.
    (target / "marks" / "run=0000000001").rename(tmp_path / "lost")
    assert jobs.ingest_increment(spark, source, str(target)) == 0
