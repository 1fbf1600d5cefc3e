"""ICU capacity from change events, the capacity heatmap, and emergency-room status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dispatch import required_beds
from ..functions.timeutil import utc_date
from ..operators.asof import asof_latest
from ..operators.choice import choose_reference
from ..sources.tables import read_table
from . import dispatch as dsp
from . import facilities as fac
from .incidents import parse_incidents, strip_text

CAPACITY_FIELDS = ["op", "icu_beds_total", "icu_beds_available", "lsn", "commit_time"]


def current_capacity(changes: DataFrame) -> DataFrame:
    """Per facility the event with the highest lsn; a delete removes the facility.

    Delivery order does not matter, and a late event with a lower lsn never
    overrides a later one. A partial aggregate, so it also runs as a streaming
    aggregation (update mode) whose state is one row per facility.
    """
    latest = changes.groupBy("facility_id").agg(F.max_by(F.struct(*CAPACITY_FIELDS), F.col("lsn")).alias("e"))
    return (latest.where(F.col("e.op") != "d")
            .select("facility_id", F.col("e.icu_beds_total").alias("icu_beds_total"),
                    F.col("e.icu_beds_available").alias("icu_beds_available"),
                    F.col("e.lsn").alias("as_of_lsn"), F.col("e.commit_time").alias("commit_time")))


def live_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Current ICU capacity of each facility after applying all change events."""
    return current_capacity(read_table(spark, folder, "icu_changes"))


def cell(c, per_degree: int = 10):
    return F.floor(c * per_degree) / per_degree


def heatmap(capacity: DataFrame, facilities: DataFrame) -> DataFrame:
    j = capacity.join(facilities.select("facility_id", "lat", "lon"), "facility_id")
    return (j.groupBy(cell(F.col("lat")).alias("cell_lat"), cell(F.col("lon")).alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("facilities"),
                 F.sum("icu_beds_total").cast("long").alias("icu_total"),
                 F.sum("icu_beds_available").cast("long").alias("icu_available")))


def capacity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """ICU capacity summed per 0.1-degree map cell."""
    return heatmap(live_capacity(spark, folder), fac.facility_preparation(spark, folder))


def asof_dispatch(incidents: DataFrame, facilities: DataFrame, changes: DataFrame,
                  store: dsp.RoutingStore | None, broadcast_facilities: bool) -> DataFrame:
    """Dispatch where each candidate's ICU beds are those available when the incident arrived.

    Candidates are exploded once per distinct message, looked up as-of the
    broker time in the change events, gathered back in nearest-first order,
    and repeated messages are restored afterwards.
    """
    keyed = incidents.groupBy("topic_partition", "msg_offset").agg(
        F.first(F.struct(*[c for c in incidents.columns if c not in ("topic_partition", "msg_offset")])).alias("r"),
        F.count(F.lit(1)).alias("_copies")).select("topic_partition", "msg_offset", "r.*", "_copies")
    routed = dsp.dispatch(keyed, facilities, store, broadcast_facilities=broadcast_facilities)
    rows = routed.select("topic_partition", "msg_offset", "kafka_timestamp",
                         F.posexplode("routed").alias("pos", "c"))
    ev = changes.dropDuplicates(["lsn"])
    looked = asof_latest(rows.withColumn("facility_id", F.col("c.facility_id")), "facility_id", "kafka_timestamp",
                         ev, "facility_id", "commit_time", "lsn", ["op", "icu_beds_available"], "_cap")
    beds = F.when((F.col("_cap.op") == "d") | F.col("_cap.icu_beds_available").isNull(), F.lit(0)) \
        .otherwise(F.col("_cap.icu_beds_available"))
    elem = F.struct(*[F.col("c")[f].alias(f) for f in dsp.CANDIDATE_FIELDS if f != "icu_beds"],
                    beds.alias("icu_beds"), *[F.col("c")[f].alias(f) for f in ("distance_m", "duration_sec", "distance_meters")])
    regrouped = (looked.groupBy("topic_partition", "msg_offset")
                 .agg(F.array_sort(F.collect_list(F.struct("pos", elem.alias("e")))).alias("_l"))
                 .select("topic_partition", "msg_offset", F.transform("_l", lambda x: x["e"]).alias("asof")))
    out = routed.drop("best").join(regrouped, ["topic_partition", "msg_offset"], "left")
    cands = F.coalesce(F.col("asof"), F.array().cast(out.schema["routed"].dataType))
    out = out.withColumn("best", choose_reference(cands, required_beds(F.col("Severity")), dsp.CHOICE_FIELDS))
    out = out.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return out.drop("_rep", "_copies", "asof")


def dispatch_asof_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen hospital per message using the ICU beds available at arrival time."""
    facilities = fac.facility_preparation(spark, folder)
    df = asof_dispatch(parse_incidents(spark, folder), facilities, read_table(spark, folder, "icu_changes"),
                       dsp.routing_store(spark, folder), dsp._facilities_size_ok(facilities))
    return dsp._choice_rows(df)


def er_daily(reports: DataFrame) -> DataFrame:
    wait = F.when(F.col("er_wait_minutes") >= 0, F.col("er_wait_minutes"))
    spec = F.filter(F.transform(F.coalesce("specialties", F.array().cast("array<string>")),
                                lambda s: F.lower(strip_text(s))), lambda s: s.isNotNull())
    return (reports.groupBy("facility_id", utc_date(F.col("reported_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("reports"), F.avg(wait).alias("avg_wait"), F.max(wait).alias("max_wait"),
                 F.coalesce(F.bool_or(F.coalesce(F.col("on_diversion"), F.lit(False))), F.lit(False)).alias("diverted"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list(spec)))).alias("specialties")))


def er_wait_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily emergency-room waits, diversion and offered specialties per facility."""
    return er_daily(read_table(spark, folder, "er_reports"))


# ---------------------------------------------------------------- SQL statements of the expected results

LIVE_CAPACITY_SQL = """
SELECT facility_id, icu_beds_total, icu_beds_available, lsn AS as_of_lsn, commit_time
FROM (SELECT DISTINCT ON (facility_id) * FROM icu_changes ORDER BY facility_id, lsn DESC) WHERE op <> 'd'
"""

ER_WAIT_SUMMARY_SQL = """
SELECT facility_id, CAST(timezone('UTC', reported_at) AS DATE) AS day, count(*) AS reports,
       avg(CASE WHEN er_wait_minutes >= 0 THEN er_wait_minutes END) AS avg_wait,
       max(CASE WHEN er_wait_minutes >= 0 THEN er_wait_minutes END) AS max_wait,
       coalesce(bool_or(coalesce(on_diversion, false)), false) AS diverted,
       coalesce(list_sort(list_distinct(flatten(list(
         list_filter(list_transform(coalesce(specialties, []), lambda s: lower(trim(s))), lambda s: s IS NOT NULL)))))
         , []) AS specialties
FROM er_reports GROUP BY ALL
"""


def _heatmap_sql() -> str:
    from .facilities import FACILITY_PREPARATION_SQL
    return f"""
SELECT floor(f.lat * 10) / 10 AS cell_lat, floor(f.lon * 10) / 10 AS cell_lon, count(*) AS facilities,
       CAST(sum(c.icu_beds_total) AS BIGINT) AS icu_total, CAST(sum(c.icu_beds_available) AS BIGINT) AS icu_available
FROM ({LIVE_CAPACITY_SQL}) c JOIN ({FACILITY_PREPARATION_SQL}) f USING (facility_id)
GROUP BY ALL
"""


CAPACITY_HEATMAP_SQL = _heatmap_sql()
