"""Incident messages: parsing, encoding, deduplication and clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geo
from ..functions.dispatch import required_beds as required_beds_rule
from ..functions.timeutil import epoch_seconds, parse_utc_text, utc_text
from ..sources.schemas import INCIDENT_WIRE
from ..sources.tables import read_table

INCIDENT_FIELDS = ["ID", "Severity", "Start_Time", "Start_Lat", "Start_Lng", "Description"]
PARSED_COLUMNS = ["topic_partition", "msg_offset", *INCIDENT_FIELDS, "kafka_timestamp"]
#: JSON values that a field of each type accepts.
JSON_KINDS = {"string": "^STRING", "int": "^BIGINT", "double": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"}
ARRIVAL_ORDER = ["kafka_timestamp", "topic_partition", "msg_offset"]

# Unicode white space at either end of a text (also the ASCII separators 0x1c-0x1f).
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_text(c: Column) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_messages(raw: DataFrame, value: str = "value", broker_time: str = "broker_time",
                   keep: list[str] | None = None) -> DataFrame:
    """Decode raw messages into the six typed incident fields plus broker time.

    Only the six declared fields are read (names match case-sensitively).
    Texts must be JSON strings, Severity a JSON integer and the coordinates JSON
    numbers; anything else is NULL for that field only. A NULL, non-object or
    unparsable payload, or one with text after the object, yields a row whose six
    fields are all NULL, so no message is ever dropped.
    """
    keep = ["topic_partition", "msg_offset"] if keep is None else keep
    # Inside brackets, text after the object makes the whole invalid instead of being ignored.
    parsed = raw.withColumn("_json", F.try_parse_json(F.concat(F.lit("["), F.col(value).cast("string"), F.lit("]"))))
    alone = F.try_variant_get("_json", "$[1]", "variant").isNull()

    def field(name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get("_json", f"$[0].{name}", "variant"))
        wire = INCIDENT_WIRE[name].dataType.simpleString()
        return F.when(alone & kind.rlike(JSON_KINDS[wire]), F.try_variant_get("_json", f"$[0].{name}", wire))

    fields = [(parse_utc_text(field(name)) if name == "Start_Time" else field(name)).alias(name) for name in INCIDENT_FIELDS]
    # Filters can't cross a generator. Otherwise Spark would copy the parsing into each condition on a field.
    return (parsed.select(*keep, F.col(broker_time).alias("kafka_timestamp"), F.inline_outer(F.array(F.struct(*fields))))
            .select(*keep, *INCIDENT_FIELDS, "kafka_timestamp"))


def parse_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """One parsed row per incident_feed row, repeats and malformed messages kept."""
    return parse_messages(read_table(spark, folder, "incident_feed"))


def with_required_beds(parsed: DataFrame) -> DataFrame:
    return parsed.select("topic_partition", "msg_offset", F.col("ID").alias("incident_id"),
                         F.col("Severity").alias("severity"),
                         required_beds_rule(F.col("Severity")).alias("required_beds"))


def required_beds(spark: SparkSession, folder: str) -> DataFrame:
    """ICU beds each incident message needs for its severity."""
    return with_required_beds(parse_incidents(spark, folder))


def encode(parsed: DataFrame) -> DataFrame:
    """JSON messages for replay: NULL strings become "", NULL numbers and times are omitted."""
    body = F.struct(
        F.col("ID"), F.col("Severity"), utc_text(F.col("Start_Time")).alias("Start_Time"),
        F.col("Start_Lat"), F.col("Start_Lng"), F.coalesce(F.col("Description"), F.lit("")).alias("Description"))
    return parsed.where(F.col("ID").isNotNull()).select("ID", F.to_json(body).alias("value"))


def encode_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed incidents encoded back into replayable JSON messages."""
    return encode(parse_incidents(spark, folder))


def first_delivery(parsed: DataFrame) -> DataFrame:
    """One row per non-NULL ID: its earliest delivery, and how many deliveries it had.

    A partial aggregate, so a heavily repeated ID is combined map-side before
    the shuffle.
    """
    first = F.min(F.struct(*ARRIVAL_ORDER, *[c for c in INCIDENT_FIELDS if c != "ID"]))
    return (parsed.where(F.col("ID").isNotNull())
            .groupBy("ID").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select("ID", "f.*", "copies"))


def silver_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate deliveries removed: the earliest delivery per incident ID, with its copy count."""
    return first_delivery(parse_incidents(spark, folder)).select("ID", "topic_partition", "msg_offset",
                                                                "kafka_timestamp", "copies")


def kept_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest delivery per ID with all its parsed fields."""
    return first_delivery(parse_incidents(spark, folder))


def rejection_reason(parsed: DataFrame) -> Column:
    return (F.when(F.col("ID").isNull(), F.lit("missing_id"))
            .when(F.col("Start_Time").isNull(), F.lit("missing_start_time"))
            .when(F.col("Start_Lat").isNull() | F.col("Start_Lng").isNull(), F.lit("missing_location"))
            .when(~geo.coords_valid(F.col("Start_Lat"), F.col("Start_Lng")), F.lit("location_out_of_bounds")))


def clean_incidents(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted rows deduplicated per ID, rejected rows with a reason."""
    flagged = parsed.withColumn("reason", rejection_reason(parsed))
    rejected = flagged.where(F.col("reason").isNotNull())
    accepted = first_delivery(flagged.where(F.col("reason").isNull()).drop("reason"))
    desc = strip_text(F.col("Description"))
    accepted = accepted.select(
        "ID",
        F.when(F.col("Severity").between(1, 4), F.col("Severity")).alias("Severity"),
        "Start_Time", "Start_Lat", "Start_Lng",
        F.when(desc != "", desc).alias("Description"),
        "kafka_timestamp")
    return accepted, rejected


def silver_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incident table: typed, one row per accepted ID, invalid rows left out."""
    return clean_incidents(parse_incidents(spark, folder))[0]


def write_silver_incidents(spark: SparkSession, folder: str, table_path: str, quarantine_path: str) -> None:
    """Write accepted incidents as a table and rejected rows with their reason to a quarantine table."""
    accepted, rejected = clean_incidents(parse_incidents(spark, folder))
    accepted.write.mode("overwrite").parquet(table_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)


def unlocated(feed: DataFrame) -> DataFrame:
    parsed = parse_messages(feed, keep=["topic_partition", "msg_offset", "value"])
    return (parsed.where(F.col("Start_Lat").isNull() | F.col("Start_Lng").isNull())
            .dropDuplicates(["topic_partition", "msg_offset"])
            .select("topic_partition", "msg_offset", F.col("ID").alias("incident_id"),
                    F.make_valid_utf8(F.col("value").cast("string")).alias("raw_value")))


def unlocated_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be placed on the map, with their raw text, kept for follow-up."""
    return unlocated(read_table(spark, folder, "incident_feed"))


LATE_AFTER_S = 86_400
EARLY_BEFORE_S = -300


def late_reports(kept: DataFrame, late_after_s: int = LATE_AFTER_S, early_before_s: int = EARLY_BEFORE_S) -> DataFrame:
    delay = F.floor(epoch_seconds(F.col("kafka_timestamp")) - epoch_seconds(F.col("Start_Time"))).cast("long")
    return (kept.where(F.col("Start_Time").isNotNull())
            .select("ID", "Start_Time", "kafka_timestamp", delay.alias("delay_s"))
            .withColumn("kind", F.when(F.col("delay_s") > late_after_s, F.lit("late"))
                        .when(F.col("delay_s") < early_before_s, F.lit("early")))
            .where(F.col("kind").isNotNull()))


def late_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that arrive more than a day after the incident, or stamped ahead of the broker."""
    return late_reports(kept_incidents(spark, folder))


def active_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents reported but never closed."""
    closures = read_table(spark, folder, "incident_closures").select(F.col("incident_id").alias("ID"))
    return (kept_incidents(spark, folder).join(closures, on="ID", how="left_anti")
            .select("ID", "Severity", "Start_Time", "Start_Lat", "Start_Lng"))


RESOLUTION_WINDOW_S = 24 * 3600


def resolution_times(kept: DataFrame, closures: DataFrame, window_s: int = RESOLUTION_WINDOW_S) -> DataFrame:
    inc = kept.where(F.col("Start_Time").isNotNull()).select("ID", "Start_Time")
    c = closures.select(F.col("incident_id").alias("ID"), "closed_at", "disposition")
    cond = ((inc["ID"] == c["ID"]) & (c["closed_at"] >= inc["Start_Time"])
            & (c["closed_at"] <= inc["Start_Time"] + F.expr(f"INTERVAL {window_s} SECONDS")))
    first = F.min(F.when(c["closed_at"].isNotNull(),
                         F.struct(c["closed_at"].alias("closed_at"), c["disposition"].isNull().alias("n"),
                                  c["disposition"].alias("disposition"))))
    joined = inc.join(c, cond, "left").groupBy(inc["ID"], inc["Start_Time"]).agg(first.alias("m"))
    minutes = (epoch_seconds(F.col("m.closed_at")) - epoch_seconds(F.col("Start_Time"))) / 60.0
    return joined.select("ID", "Start_Time", F.col("m.closed_at").alias("closed_at"),
                         F.col("m.disposition").alias("disposition"), minutes.alias("minutes"))


def incident_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Time from incident start to its first closing event within a day."""
    return resolution_times(kept_incidents(spark, folder), read_table(spark, folder, "incident_closures"))


# ---------------------------------------------------------------- SQL statements of the expected results
# DuckDB statements over the input tables (as views named after them), used by
# the tests to check the jobs above.

PARSED_INCIDENTS_SQL = r"""
SELECT topic_partition, msg_offset, broker_time AS kafka_timestamp,
       CASE WHEN ok AND json_type(v, '$.ID') = 'VARCHAR' THEN json_extract_string(v, '$.ID') END AS ID,
       CASE WHEN ok AND json_type(v, '$.Severity') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.Severity') AS INTEGER) END AS Severity,
       CASE WHEN ok AND json_type(v, '$.Start_Time') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(v, '$.Start_Time'),
                                   '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?Z?')
            THEN try_strptime(
                 regexp_extract(json_extract_string(v, '$.Start_Time'), '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                 coalesce(nullif(regexp_extract(json_extract_string(v, '$.Start_Time'), '[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' ||
                 rpad(substr(regexp_extract(json_extract_string(v, '$.Start_Time'), '\.(\d{1,9})', 1), 1, 6), 6, '0'),
                 '%Y-%m-%d %H:%M:%S.%f') END AS Start_Time,
       CASE WHEN ok AND json_type(v, '$.Start_Lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.Start_Lat') AS DOUBLE) END AS Start_Lat,
       CASE WHEN ok AND json_type(v, '$.Start_Lng') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.Start_Lng') AS DOUBLE) END AS Start_Lng,
       CASE WHEN ok AND json_type(v, '$.Description') = 'VARCHAR' THEN json_extract_string(v, '$.Description') END AS Description
FROM (SELECT topic_partition, msg_offset, broker_time, CASE WHEN json_type(w) = 'OBJECT' THEN w END AS v,
             coalesce(json_type(w) = 'OBJECT', false) AS ok
      FROM (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS w
            FROM (SELECT topic_partition, msg_offset, broker_time, decode(value) AS raw FROM incident_feed)))
"""

REQUIRED_BEDS_SQL = f"""
SELECT topic_partition, msg_offset, ID AS incident_id, Severity AS severity,
       CASE Severity WHEN 1 THEN 1 WHEN 2 THEN 3 WHEN 3 THEN 5 WHEN 4 THEN 10 ELSE 1 END AS required_beds
FROM ({PARSED_INCIDENTS_SQL})
"""

FIRST_DELIVERY_SQL = f"""
SELECT ID, arg_min_null(topic_partition, (kafka_timestamp, topic_partition, msg_offset)) AS topic_partition,
       arg_min_null(msg_offset, (kafka_timestamp, topic_partition, msg_offset)) AS msg_offset,
       min(kafka_timestamp) AS kafka_timestamp,
       arg_min_null(Severity, (kafka_timestamp, topic_partition, msg_offset)) AS Severity,
       arg_min_null(Start_Time, (kafka_timestamp, topic_partition, msg_offset)) AS Start_Time,
       arg_min_null(Start_Lat, (kafka_timestamp, topic_partition, msg_offset)) AS Start_Lat,
       arg_min_null(Start_Lng, (kafka_timestamp, topic_partition, msg_offset)) AS Start_Lng,
       count(*) AS copies
FROM ({PARSED_INCIDENTS_SQL}) WHERE ID IS NOT NULL GROUP BY ID
"""

SILVER_DEDUPE_SQL = f"""
SELECT ID, topic_partition, msg_offset, kafka_timestamp, copies FROM ({FIRST_DELIVERY_SQL})
"""

ACTIVE_INCIDENTS_SQL = f"""
SELECT ID, Severity, Start_Time, Start_Lat, Start_Lng FROM ({FIRST_DELIVERY_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM incident_closures c WHERE c.incident_id = k.ID)
"""

LATE_INCIDENTS_SQL = f"""
SELECT * FROM (
  SELECT ID, Start_Time, kafka_timestamp,
         CAST(floor(epoch_us(kafka_timestamp) / 1e6 - epoch_us(Start_Time) / 1e6) AS BIGINT) AS delay_s
  FROM ({FIRST_DELIVERY_SQL}) WHERE Start_Time IS NOT NULL)
CROSS JOIN LATERAL (SELECT CASE WHEN delay_s > 86400 THEN 'late' WHEN delay_s < -300 THEN 'early' END AS kind)
WHERE kind IS NOT NULL
"""

UNLOCATED_INCIDENTS_SQL = f"""
SELECT DISTINCT p.topic_partition, p.msg_offset, p.ID AS incident_id, decode(f.value) AS raw_value
FROM ({PARSED_INCIDENTS_SQL}) p JOIN incident_feed f USING (topic_partition, msg_offset)
WHERE p.Start_Lat IS NULL OR p.Start_Lng IS NULL
"""

RESOLUTION_TIMES_SQL = f"""
SELECT k.ID, k.Start_Time,
       min(c.closed_at) AS closed_at,
       arg_min_null(c.disposition, (c.closed_at, c.disposition IS NULL, c.disposition)) AS disposition,
       (epoch_us(min(c.closed_at)) - epoch_us(k.Start_Time)) / 60e6 AS minutes
FROM ({FIRST_DELIVERY_SQL}) k
LEFT JOIN incident_closures c ON c.incident_id = k.ID AND c.closed_at >= k.Start_Time
     AND c.closed_at <= k.Start_Time + INTERVAL 24 HOURS
WHERE k.Start_Time IS NOT NULL
GROUP BY k.ID, k.Start_Time
"""

# White space for the SQL statements: ASCII, the 0x1c-0x1f separators and the Unicode spaces, as literal characters.
_SQL_SPACE = "\\s\\x0b\\x1c-\\x1f" + "".join(chr(c) for c in [0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]) \
    + chr(0x2000) + "-" + chr(0x200A)

CLEAN_INCIDENTS_SQL = f"""
SELECT ID, arg_min_null(CASE WHEN Severity BETWEEN 1 AND 4 THEN Severity END, o) AS Severity,
       arg_min_null(Start_Time, o) AS Start_Time, arg_min_null(Start_Lat, o) AS Start_Lat, arg_min_null(Start_Lng, o) AS Start_Lng,
       arg_min_null(nullif(regexp_replace(Description, '^[{_SQL_SPACE}]+|[{_SQL_SPACE}]+$', '', 'g'), ''), o) AS Description,
       min(kafka_timestamp) AS kafka_timestamp
FROM (SELECT *, (kafka_timestamp, topic_partition, msg_offset) AS o FROM ({PARSED_INCIDENTS_SQL}))
WHERE ID IS NOT NULL AND Start_Time IS NOT NULL AND Start_Lat IS NOT NULL AND Start_Lng IS NOT NULL
  AND Start_Lat BETWEEN -90 AND 90 AND Start_Lng BETWEEN -180 AND 180 AND NOT (Start_Lat = 0 AND Start_Lng = 0)
GROUP BY ID
"""
