"""Reviews of dispatch: decisions that were wrong at the time, and what each hospital's closure would cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dispatch import required_beds
from ..operators.asof import DAY_S, asof_latest
from ..operators.choice import choose_reference
from ..sources.tables import read_table
from . import dispatch as dsp
from . import facilities as fac
from .incidents import kept_incidents, parse_incidents


def audited(decisions: DataFrame, registry: DataFrame, reports: DataFrame, changes: DataFrame) -> DataFrame:
    """``decisions`` (kafka_timestamp, severity, facility_id) with what was known of the hospital when the message came in.

    Adds closed, on_diversion, free_beds and short_of_beds. A hospital without records is open, not on
    diversion and has no free beds.
    """
    known = asof_latest(decisions, "facility_id", "kafka_timestamp", registry, "facility_id", "revised_at", "revised_at", ["status"], "registered", 30 * DAY_S)
    reports = reports.where("on_diversion IS NOT NULL").withColumn("place", F.struct("reported_at", "report_id"))
    known = asof_latest(known, "facility_id", "kafka_timestamp", reports, "facility_id", "reported_at", "place", ["on_diversion"], "reported")
    known = asof_latest(known, "facility_id", "kafka_timestamp", changes, "facility_id", "commit_time", "lsn", ["op", "icu_beds_available"], "capacity")
    free = F.when(F.col("capacity.op") != "d", F.col("capacity.icu_beds_available"))
    known = known.withColumns({"closed": F.coalesce(fac.status_code(F.col("registered.status")) == "CLOSED", F.lit(False)),
                               "on_diversion": F.coalesce("reported.on_diversion", F.lit(False)), "free_beds": F.coalesce(free, F.lit(0))})
    return known.withColumn("short_of_beds", F.col("free_beds") < required_beds(F.col("severity"))).drop("registered", "reported", "capacity")


def dispatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatches to a hospital that was known to be closed, on diversion or short of ICU beds when the message came in."""
    messages = parse_incidents(spark, folder).dropDuplicates(["topic_partition", "msg_offset"])
    decisions = (dsp.decide(spark, folder, incidents=messages).where("best.facility_id IS NOT NULL")
                 .select("topic_partition", "msg_offset", F.col("ID").alias("incident_id"), F.col("Severity").alias("severity"), "kafka_timestamp", "best.facility_id"))
    found = audited(decisions, *(read_table(spark, folder, t) for t in ("hospital_registry", "er_reports", "icu_changes")))
    return found.where("closed OR on_diversion OR short_of_beds").select(
        "topic_partition", "msg_offset", "incident_id", "facility_id", "closed", "on_diversion", "free_beds", "short_of_beds")


def with_second_choice(routed: DataFrame) -> DataFrame:
    """Incidents with ``best`` and ``second``: the hospital chosen, and the one chosen if that were gone.

    ``routed`` needs one candidate more than a choice is made from, since the next nearest hospital moves up.
    """
    def choice(candidates: Column) -> Column:
        return choose_reference(F.slice(candidates, 1, dsp.MAX_CANDIDATES), required_beds(F.col("Severity")), dsp.CHOICE_FIELDS)

    chosen = routed.withColumn("best", choice(F.col("routed")))
    return chosen.withColumn("second", choice(F.filter("routed", lambda c: c["facility_id"] != F.col("best.facility_id"))))


def hospital_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For each hospital, its patients if it closed: how many find no other or one with too few beds, and how much longer the rest drive."""
    facilities = fac.facility_preparation(spark, folder)
    routed = dsp.dispatch(kept_incidents(spark, folder), facilities, dsp.routing_store(spark, folder), k=dsp.MAX_CANDIDATES + 1,
                          broadcast_facilities=dsp._facilities_size_ok(facilities))
    required, old, new = required_beds(F.col("Severity")), F.col("best.duration_sec"), F.col("second.duration_sec")
    moved = (with_second_choice(routed).where("best IS NOT NULL").groupBy(F.col("best.facility_id").alias("closed_id"))
             .agg(F.count("*").alias("incidents"), F.count_if(F.col("second").isNull()).alias("unplaced"),
                  F.count_if((F.col("second.icu_beds") < required) & (F.col("best.icu_beds") >= required)).alias("short_of_beds"),
                  F.avg(F.when((old >= 0) & (new >= 0), new - old)).alias("extra_s")))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (facilities.select("facility_id").join(moved, F.col("facility_id") == F.col("closed_id"), "left")
            .select("facility_id", count("incidents"), count("unplaced"), count("short_of_beds"), "extra_s"))
