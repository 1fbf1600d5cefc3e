"""Streaming jobs: dispatch, landing, capacity and position upserts, dedupe, history."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.geo import coords_valid
from ..functions.timeutil import epoch_seconds, utc_date
from ..plans import dispatch as dsp
from ..plans import facilities as fac
from ..plans.ambulances import POSITION_COLUMNS
from ..plans.incidents import PARSED_COLUMNS, parse_messages
from ..session import new_path
from ..sources.files import child_paths, path_exists
from ..sources.schemas import DISPATCH_COLUMNS
from ..sources.streams import write_kafka
from ..sources.tables import read_table, stream_table
from .latest import LatestRows


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:010d}"


# ---------------------------------------------------------------- dispatch

def start_dispatch_stream(stream: DataFrame, facility_table: str, store: dsp.RoutingStore | None,
                          out_path: str, checkpoint: str, kafka: tuple[str, str] | None = None,
                          available_now: bool = False):
    """Parse, dispatch and publish each micro-batch.

    The facility table is re-read for every micro-batch, so each incident sees
    the facilities as they are when it is processed; drive times to new and
    moved ones are computed first. Each batch is written
    under its own batch id (a replayed batch overwrites its own folder, so the
    file output neither loses nor repeats rows across restarts); with
    ``kafka=(servers, topic)`` the keyed JSON messages are also published.
    """
    spark = stream.sparkSession
    parsed = parse_messages(stream)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal store
        facilities = spark.read.parquet(facility_table)
        store = store and dsp.refreshed_store(store, facilities)
        decided = dsp.dispatch(batch, facilities, store, broadcast_facilities=dsp._facilities_size_ok(facilities))
        recs = dsp.records(decided)
        out = recs.withColumns({"key": F.col("incident_id").cast("string"),
                                "value": dsp.payload_value()})
        out = out.persist()
        out.write.mode("overwrite").parquet(_batch_path(out_path, batch_id))
        if kafka is not None:
            write_kafka(out, *kafka)
        out.unpersist()

    writer = parsed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_dispatch_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Run the dispatch stream over a folder's incident_feed and return the published records.

    A file stream can be limited to ``max_files`` a micro-batch; the number of messages in one is
    limited where they come from Kafka (see ``kafka_incidents``).
    """
    root = new_path(spark, "dispatch-stream")
    facilities = fac.facility_preparation(spark, folder)
    facilities.write.parquet(f"{root}/facilities")
    store = dsp.routing_store(spark, folder)
    stream = stream_table(spark, folder, "incident_feed", max_files)
    q = start_dispatch_stream(stream, f"{root}/facilities", store,
                              f"{root}/out", f"{root}/checkpoint", available_now=True)
    _drain(q)
    return spark.read.parquet(f"{root}/out").select(*DISPATCH_COLUMNS)


def dispatch_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch records published by the streaming job over the whole feed."""
    return run_dispatch_stream(spark, folder)


# ---------------------------------------------------------------- landing and ingest

def start_bronze_landing(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False):
    """Append raw messages unchanged, adding the UTC landing date, partitioned by that date."""
    landed = stream.withColumn("landed_date", utc_date(F.col("broker_time")))
    writer = (landed.writeStream.format("parquet").outputMode("append").partitionBy("landed_date")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic landed append-only with its landing date."""
    root = new_path(spark, "bronze")
    stream = stream_table(spark, folder, "incident_feed")
    _drain(start_bronze_landing(stream, f"{root}/table", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/table").select("topic_partition", "msg_offset", "broker_time", "value",
                                                      "landed_date")


def _marks(spark: SparkSession, target: str, runs: list[str]) -> DataFrame | None:
    """The highest offset loaded of each topic partition, or None before the first run.

    Read from the marks stored last. Only a run that was stopped before it stored its own is read itself.
    """
    stored = [p for p in child_paths(spark, f"{target}/marks") if path_exists(spark, f"{p}/_SUCCESS")][-1:]
    later = [p for p in runs if not stored or p.rpartition("/")[2] > stored[0].rpartition("/")[2]]
    found = [spark.read.parquet(p) for p in stored] + [spark.read.parquet(p).select("topic_partition", F.col("msg_offset").alias("mark")) for p in later]
    return reduce(DataFrame.unionByName, found).groupBy("topic_partition").agg(F.max("mark").alias("mark")) if found else None


def ingest_increment(spark: SparkSession, source: DataFrame, target: str) -> int:
    """Append the distinct source messages above each partition's high-water mark.

    Each run writes one new folder under ``<target>/rows`` and then the raised marks under
    ``<target>/marks``, so the next one needn't read what is loaded. A run that stops while
    writing rows adds nothing and is simply repeated. Returns the number of rows added.
    """
    runs = child_paths(spark, f"{target}/rows")
    whole = [p for p in runs if path_exists(spark, f"{p}/_SUCCESS")]
    marks = _marks(spark, target, whole)
    if marks is not None:
        source = (source.join(F.broadcast(marks), "topic_partition", "left")  # one row per topic partition
                  .where(F.col("mark").isNull() | (F.col("msg_offset") > F.col("mark"))))
    new = source.dropDuplicates(["topic_partition", "msg_offset"]).select("topic_partition", "msg_offset", "broker_time", "value")
    name = f"run={len(runs):010d}"
    new.write.parquet(f"{target}/rows/{name}")
    _marks(spark, target, [*whole, f"{target}/rows/{name}"]).write.parquet(f"{target}/marks/{name}")
    return spark.read.schema(new.schema).parquet(f"{target}/rows/{name}").count()


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The ingested table after a first run and a repeated run over the same feed."""
    target = new_path(spark, "ingest")
    feed = read_table(spark, folder, "incident_feed")
    ingest_increment(spark, feed, target)
    ingest_increment(spark, feed, target)
    return spark.read.parquet(f"{target}/rows").drop("run")


# ---------------------------------------------------------------- upserts

def start_latest_rows(stream: DataFrame, table: LatestRows, checkpoint: str, available_now: bool = False):
    """Keep ``table`` up to date with the latest row per key of a stream; each micro-batch writes only its own keys."""
    writer = stream.writeStream.foreachBatch(table.add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def capacity_table(spark: SparkSession, path: str) -> LatestRows:
    """ICU change events, the last one of each facility. Deletions stay as rows, so an older update that arrives late can't undo them."""
    return LatestRows(spark, path, "facility_id", ["lsn"])


def current_capacity(table: LatestRows) -> DataFrame:
    """The facilities that exist now, with their beds."""
    return table.read().where("op <> 'd'").select("facility_id", "icu_beds_total", "icu_beds_available", F.col("lsn").alias("as_of_lsn"), "commit_time")


def live_capacity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current ICU capacity, kept up to date by a stream of change events."""
    root = new_path(spark, "capacity")
    table = capacity_table(spark, f"{root}/table")
    _drain(start_latest_rows(stream_table(spark, folder, "icu_changes"), table, f"{root}/checkpoint", available_now=True))
    return current_capacity(table)


def positions_table(spark: SparkSession, path: str) -> LatestRows:
    """The latest position of each ambulance unit; a fix that arrives late never replaces a newer one."""
    return LatestRows(spark, path, "unit_id", ["fix_time", "fix_id"])


def latest_position_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid position of each unit, kept up to date by a stream of fixes."""
    root = new_path(spark, "positions")
    fixes = stream_table(spark, folder, "ambulance_fixes").where(coords_valid(F.col("lat"), F.col("lon"))).select(*POSITION_COLUMNS)
    table = positions_table(spark, f"{root}/table")
    _drain(start_latest_rows(fixes, table, f"{root}/checkpoint", available_now=True))
    return table.read()


# ---------------------------------------------------------------- dedupe on the stream

DEDUPE_WINDOW_S = 3600
#: Into how many shares the state of repeated IDs is split: the most tasks that can work on it.
SHARED_STATES = 512


def drop_repeats(messages: DataFrame, window_s: int = DEDUPE_WINDOW_S) -> DataFrame:
    """Raw messages of a stream (with ``ID``) without those whose ID was seen at most ``window_s`` earlier.

    ``broker_time`` carries the watermark. For each ID the state holds the spans of time in which its messages
    are repeats, until the watermark has passed them. IDs share state by hash, as calling Python for
    each one takes far longer than the work itself. The messages that a micro-batch has for one of
    these shares are held in memory together.
    """
    columns = ["at", "topic_partition", "msg_offset", "ID", "value"]

    def keep_new(key: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs()
        seen: dict[str, list[tuple[int, int]]] = {}
        for name, start, end in zip(*state.get) if state.exists else ():
            if end >= now * 1000:
                seen.setdefault(name, []).append((start, end))
        new = []
        if not state.hasTimedOut:
            for row in sorted((row for part in parts for row in zip(*(part[c].tolist() for c in columns))), key=lambda row: row[:3]):
                at, spans = row[0], seen.setdefault(row[3], [])
                if not any(start <= at <= end for start, end in spans):
                    new.append(row)
                # Spans that meet become one.
                met = [span for span in spans if span[0] <= at + window_s * 1_000_000 and at <= span[1]]
                seen[row[3]] = [span for span in spans if span not in met] + [(min([at, *(s for s, _ in met)]), max([at + window_s * 1_000_000, *(e for _, e in met)]))]
        rows = [(name, start, end) for name, spans in seen.items() for start, end in spans]
        if rows:
            state.update(tuple(map(list, zip(*rows))))
            state.setTimeoutTimestamp(max(min(end for _, _, end in rows) // 1000, now) + 1)
        elif state.exists:
            state.remove()
        if new:
            yield pd.DataFrame(new, columns=columns).drop(columns="ID")

    shared = messages.withColumns({"at": F.unix_micros("broker_time"), "share": F.pmod(F.xxhash64("ID"), F.lit(SHARED_STATES))})
    kept = (shared.groupBy("share")
            .applyInPandasWithState(keep_new, "at long, topic_partition int, msg_offset long, value binary", "ids array<string>, starts array<long>, ends array<long>",
                                    "append", GroupStateTimeout.EventTimeTimeout))
    return kept.select("topic_partition", "msg_offset", F.timestamp_micros("at").alias("broker_time"), "value")


def slowest_first(streams: list[DataFrame], time: str, delay: str = "0 seconds") -> DataFrame:
    """Several streams as one, whose watermark follows the one that is furthest behind.

    With one stream per topic partition, a partition that lags by hours loses no message.
    """
    return reduce(DataFrame.unionByName, [stream.withWatermark(time, delay) for stream in streams])


def start_incident_dedupe(streams: list[DataFrame], out_path: str, checkpoint: str, window_s: int = DEDUPE_WINDOW_S,
                          available_now: bool = False):
    """Parsed incident messages without those whose ID was seen at most ``window_s`` earlier.

    ``streams`` are raw messages, best one stream per topic partition: a message counts as late, and is
    lost, only if it is older than what every stream has reached.
    """
    def with_id(stream: DataFrame) -> DataFrame:
        return parse_messages(stream, keep=["topic_partition", "msg_offset", "value"]).select(
            "ID", "topic_partition", "msg_offset", F.col("kafka_timestamp").alias("broker_time"), "value").where("ID IS NOT NULL")

    kept = parse_messages(drop_repeats(slowest_first([with_id(stream) for stream in streams], "broker_time"), window_s))
    writer = kept.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incident_dedupe_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incident messages with repeats within one hour dropped, computed on the stream."""
    root = new_path(spark, "dedupe")
    stream = stream_table(spark, folder, "incident_feed")
    _drain(start_incident_dedupe([stream], f"{root}/out", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/out").select(*PARSED_COLUMNS)


# ---------------------------------------------------------------- dispatch history

def history_table(spark: SparkSession, path: str) -> LatestRows:
    """The last dispatch record of each incident."""
    return LatestRows(spark, path, "incident_id", ["kafka_timestamp", "topic_partition", "msg_offset"])


HISTORY_COLUMNS = ["incident_id", "severity", "incident_start_time", "kafka_timestamp", "target_hospital_name",
                   "target_hospital_lat", "target_hospital_lon", "available_icu_beds", "travel_duration_seconds",
                   "travel_distance_meters"]


def start_history_upsert(stream: DataFrame, facility_table: str, store, table: LatestRows, checkpoint: str,
                         available_now: bool = False):
    """Merge each micro-batch's dispatch records into the history table, keyed on incident_id."""
    spark = stream.sparkSession
    parsed = parse_messages(stream)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal store
        facilities = spark.read.parquet(facility_table)
        store = store and dsp.refreshed_store(store, facilities)
        recs = dsp.records(dsp.dispatch(batch, facilities, store,
                                        broadcast_facilities=dsp._facilities_size_ok(facilities)),
                           extra=["topic_partition", "msg_offset"])
        table.add(recs, batch_id)

    writer = parsed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def dispatch_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The latest recommendation per incident, merged batch by batch from the dispatch stream."""
    root = new_path(spark, "history")
    fac.facility_preparation(spark, folder).write.parquet(f"{root}/facilities")
    store = dsp.routing_store(spark, folder)
    stream = stream_table(spark, folder, "incident_feed")
    table = history_table(spark, f"{root}/table")
    _drain(start_history_upsert(stream, f"{root}/facilities", store, table, f"{root}/checkpoint", available_now=True))
    return table.read().select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- windowed aggregates on the stream

LATE_AFTER = "25 hours"


def start_incident_window_counts(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False):
    """Incidents per hour of occurrence and severity, emitted once an hour can no longer change.

    The first delivery of each ID is kept, and reports more than a day late or over
    five minutes early are dropped. The watermark follows the start time, but never runs
    ahead of the broker's clock: a report stamped days ahead can't close open hours.
    """
    parsed = parse_messages(stream).where(F.col("ID").isNotNull() & F.col("Start_Time").isNotNull())
    happened = F.least("Start_Time", F.col("kafka_timestamp") + F.expr("INTERVAL 300 SECONDS"))
    first = parsed.withColumn("happened", happened).withWatermark("happened", LATE_AFTER).dropDuplicatesWithinWatermark(["ID"])
    delay = epoch_seconds(F.col("kafka_timestamp")) - epoch_seconds(F.col("Start_Time"))
    on_time = first.where((delay <= 86_400) & (delay >= -300))
    counts = (on_time
              .groupBy(F.window("happened", "1 hour"), F.col("Severity").alias("severity"))
              .agg(F.count(F.lit(1)).alias("incidents"))
              .select(F.col("window.start").alias("window_start"), "severity", "incidents"))
    writer = (counts.writeStream.format("parquet").outputMode("append").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_response_time_kpis(dispatches: list[DataFrame], out_path: str, checkpoint: str, available_now: bool = False):
    """Hourly dispatch KPIs over streams of dispatch records, emitted once no stream can add to the hour.

    With one stream per topic partition, the slowest partition closes the hour, so one that lags loses nothing.
    """
    d = F.col("travel_duration_seconds")
    matched = d.isNotNull()
    routable = matched & (d != -1.0)
    first = (slowest_first([records.where(F.col("incident_id").isNotNull()) for records in dispatches], "kafka_timestamp", "1 hour")
             .dropDuplicatesWithinWatermark(["incident_id"]))
    kpis = (first.groupBy(F.window("kafka_timestamp", "1 hour"))
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(matched).alias("matched"),
                 F.count_if(matched & (d == -1.0)).alias("unroutable"),
                 F.avg(F.when(routable, d)).alias("avg_travel_s"),
                 F.percentile_approx(F.when(routable, d), 0.9, 10_000).alias("p90_travel_s"))
            .select(F.col("window.start").alias("hour"), "incidents", "matched", "unroutable",
                    "avg_travel_s", "p90_travel_s"))
    writer = (kpis.writeStream.format("parquet").outputMode("append").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_resolution_join(incidents: DataFrame, closures: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = False):
    """The first closure of each incident within a day of its start, from a stream of each; NULLs where there is none.

    Incidents may be reported up to a day late, so both watermarks stay 25 hours behind the newest row. An incident
    comes out once they are a day past its start. The slower stream counts: a start time stamped
    ahead doesn't close earlier incidents, as closures follow the clock.
    """
    inc = (incidents.where(F.col("ID").isNotNull() & F.col("Start_Time").isNotNull()).select("ID", "Start_Time")
           .withWatermark("Start_Time", LATE_AFTER).dropDuplicatesWithinWatermark(["ID"]))
    c = closures.select(F.col("incident_id").alias("closed_id"), "closed_at", "disposition").withWatermark("closed_at", LATE_AFTER)
    within_a_day = F.expr("closed_id = ID AND closed_at >= Start_Time AND closed_at <= Start_Time + INTERVAL 24 HOURS")
    closure = F.struct("closed_at", F.col("disposition").isNull().alias("unknown"), "disposition")
    first = (inc.join(c, within_a_day, "leftOuter").groupBy("ID", "Start_Time")
             .agg(F.min(F.when(F.col("closed_at").isNotNull(), closure)).alias("first"))
             .select("ID", "Start_Time", "first.closed_at", "first.disposition"))
    writer = (first.writeStream.format("parquet").outputMode("append").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
