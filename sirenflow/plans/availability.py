"""What was free when: ambulances per hour and map cell or near an incident, and the time hospitals had no ICU bed free."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import geo
from ..operators.spatial import radius_pairs
from ..sources.tables import read_table
from .ambulances import VALID_FIX_SQL
from .capacity import cell
from .dispatch import DISTANCE_SQL
from .incidents import FIRST_DELIVERY_SQL, kept_incidents

HOUR_S = 3600
DAY_US = 86_400_000_000


def unit_hours(fixes: DataFrame) -> DataFrame:
    """Units and available units per hour and cell; a silent unit keeps its last known state.

    Only the hours in which a unit's cell or status changes are counted, as a gain of one
    cell and a loss of another. A running sum per cell then gives every hour, so the work
    does not grow with units times hours.
    """
    fixes = fixes.where(geo.coords_valid(F.col("lat"), F.col("lon")) & F.col("unit_status").isNotNull())
    hour = F.floor(F.unix_seconds("received_at") / HOUR_S)
    state = F.struct("fix_time", "fix_id", cell(F.col("lat")).alias("cell_lat"), cell(F.col("lon")).alias("cell_lon"),
                     (F.col("unit_status") == "available").cast("int").alias("available"))
    latest = fixes.groupBy("unit_id", hour.alias("hour")).agg(F.max(state).alias("state"))
    of_unit, of_cell = Window.partitionBy("unit_id").orderBy("hour"), Window.partitionBy("cell_lat", "cell_lon").orderBy("hour")
    known = latest.withColumn("now", F.max("state").over(of_unit)).withColumn("before", F.lag("now").over(of_unit))

    def change(column: str, units: int):
        state = F.col(column)
        return F.when(state.isNotNull(), F.struct(state["cell_lat"].alias("cell_lat"), state["cell_lon"].alias("cell_lon"),
                                                  F.lit(units).alias("units"), (state["available"] * units).alias("available")))

    changes = (known.select("hour", F.explode(F.array_compact(F.array(change("now", 1), change("before", -1)))).alias("c"))
               .groupBy("hour", "c.cell_lat", "c.cell_lon").agg(F.sum("c.units").alias("units"), F.sum("c.available").alias("available"))
               .where("units <> 0 OR available <> 0"))
    hours = latest.select("hour").distinct()
    last = fixes.agg(F.max(hour)).first()[0] or 0
    held = (changes.withColumns({"units": F.sum("units").over(of_cell), "available": F.sum("available").over(of_cell),
                                 "end": F.coalesce(F.lead("hour").over(of_cell) - 1, F.lit(last))}).where("units > 0")
            .select("cell_lat", "cell_lon", "units", "available", F.explode(F.sequence("hour", "end")).alias("hour")))
    return held.join(hours, "hour", "left_semi").select(
        F.timestamp_seconds(F.col("hour") * HOUR_S).alias("hour"), "cell_lat", "cell_lon", "units", "available")


def ambulance_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and map cell, the ambulance units last seen there and how many of them are available."""
    return unit_hours(read_table(spark, folder, "ambulance_fixes"))


AMBULANCE_AVAILABILITY_SQL = """
WITH fixes AS (
    SELECT unit_id, fix_id, fix_time, date_trunc('hour', received_at) AS received, unit_status, floor(lat * 10) / 10 AS cell_lat, floor(lon * 10) / 10 AS cell_lon
    FROM ambulance_fixes
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0) AND unit_status IS NOT NULL),
latest AS (SELECT * FROM fixes QUALIFY row_number() OVER (PARTITION BY unit_id, received ORDER BY fix_time DESC, fix_id DESC) = 1),
hours AS (SELECT DISTINCT received AS hour FROM fixes),
states AS (
    SELECT * FROM hours JOIN latest ON received <= hour
    QUALIFY row_number() OVER (PARTITION BY unit_id, hour ORDER BY fix_time DESC, fix_id DESC) = 1)
SELECT hour, cell_lat, cell_lon, count(*) AS units, count(*) FILTER (unit_status = 'available') AS available
FROM states GROUP BY ALL
"""


def full_minutes(changes: DataFrame) -> DataFrame:
    """Minutes per facility and UTC day with a known number of free ICU beds, and with none free.

    An event holds until the next one with a higher lsn, the last until the latest commit in
    the table. Deletes and missing or negative beds make the state unknown.
    """
    free = F.when(F.col("op") != "d", F.col("icu_beds_available"))
    events = (changes.where("commit_time IS NOT NULL").groupBy("facility_id", F.unix_micros("commit_time").alias("start"))
              .agg(F.max("lsn").alias("lsn"), F.max_by(free, "lsn").alias("free")))
    in_order = Window.partitionBy("facility_id").orderBy("start")
    events = events.withColumn("highest", F.max("lsn").over(in_order)).where("lsn = highest")
    last = changes.agg(F.max(F.unix_micros("commit_time"))).first()[0] or 0
    spans = events.withColumn("end", F.coalesce(F.lead("start").over(in_order), F.lit(last))).where("free >= 0 AND end > start")
    day = F.explode(F.sequence(F.floor(F.col("start") / DAY_US), F.floor((F.col("end") - 1) / DAY_US)))
    minutes = (F.least("end", (F.col("day") + 1) * DAY_US) - F.greatest("start", F.col("day") * DAY_US)) / 60e6
    return (spans.withColumn("day", day).groupBy("facility_id", "day")
            .agg(F.sum(minutes).alias("known_min"), F.sum(F.when(F.col("free") == 0, minutes).otherwise(0.0)).alias("full_min"))
            .withColumn("day", F.date_from_unix_date(F.col("day").cast("int"))))


def icu_full_time(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes per day in which each hospital had no ICU bed free."""
    return full_minutes(read_table(spark, folder, "icu_changes"))


ICU_FULL_TIME_SQL = """
WITH events AS (
    SELECT facility_id, commit_time, lsn, CASE WHEN op <> 'd' THEN icu_beds_available END AS free
    FROM (SELECT DISTINCT facility_id, commit_time, lsn, op, icu_beds_available FROM icu_changes)
    QUALIFY lsn = max(lsn) OVER (PARTITION BY facility_id ORDER BY commit_time)),
spans AS (
    SELECT *, coalesce(lead(commit_time) OVER (PARTITION BY facility_id ORDER BY commit_time),
                       (SELECT max(commit_time) FROM icu_changes)) AS ended FROM events),
days AS (
    SELECT *, unnest(generate_series(date_trunc('day', commit_time), ended, INTERVAL 1 DAY)) AS day FROM spans WHERE free >= 0),
parts AS (
    SELECT facility_id, CAST(day AS DATE) AS day, free,
           (epoch_us(least(ended, day + INTERVAL 1 DAY)) - epoch_us(greatest(commit_time, day))) / 60e6 AS minutes FROM days)
SELECT facility_id, day, sum(minutes) AS known_min, coalesce(sum(minutes) FILTER (free = 0), 0) AS full_min
FROM parts WHERE minutes > 0 GROUP BY ALL
"""


UNIT_RADIUS_M = 10_000


def known_states(fixes: DataFrame, last_hour: Column) -> DataFrame:
    """What was known of each unit: its latest fix among those received by ``since``, valid up to ``until``.

    States are cut at full hours, up to ``last_hour`` (hours since 1970), so a unit with very
    many fixes is spread over many groups. ``until`` is null for the last state of an hour.
    """
    fixes = (fixes.where(geo.coords_valid(F.col("lat"), F.col("lon")) & F.col("unit_status").isNotNull())
             .select("unit_id", F.floor(F.unix_seconds("received_at") / HOUR_S).alias("hour"), F.col("received_at").alias("since"),
                     F.struct("fix_time", "fix_id", "lat", "lon", "unit_status").alias("state")))
    by_hour = Window.partitionBy("unit_id").orderBy("hour")
    held = (fixes.groupBy("unit_id", "hour").agg(F.max("state").alias("state"))
            .select("unit_id", "hour", F.max("state").over(by_hour).alias("state"), F.coalesce(F.lead("hour").over(by_hour), last_hour).alias("end"))
            .where("end > hour").select("unit_id", F.explode(F.sequence(F.col("hour") + 1, "end")).alias("hour"), "state")
            .withColumn("since", F.timestamp_seconds(F.col("hour") * HOUR_S)))
    inside = Window.partitionBy("unit_id", "hour").orderBy("since", "state")
    return (fixes.unionByName(held)
            .select("unit_id", "hour", "since", F.lead("since").over(inside).alias("until"), F.max("state").over(inside).alias("state"))
            .select("unit_id", "hour", "since", "until", "state.*"))


def nearest_units(incidents: DataFrame, fixes: DataFrame, radius_m: float = UNIT_RADIUS_M) -> DataFrame:
    """The nearest unit known to be available when each incident was reported; nulls if none was in range.

    Incidents meet the states of the same hour in the map cubes around them, so no incident
    is compared with all units.
    """
    incidents = incidents.select(F.col("ID").alias("incident_id"), F.col("kafka_timestamp").alias("reported_at"), "Start_Lat", "Start_Lng",
                                 F.floor(F.unix_seconds("kafka_timestamp") / HOUR_S).alias("hour"))
    free = (known_states(fixes, incidents.agg(F.max("hour")).scalar())
            .where((F.col("unit_status") == "available") & (F.col("until").isNull() | (F.col("until") > F.col("since")))))
    pairs = radius_pairs(free, "lat", "lon", incidents, "Start_Lat", "Start_Lng", radius_m, equal=("hour",))
    nearest = (pairs.where((F.col("since") <= F.col("reported_at")) & (F.col("until").isNull() | (F.col("until") > F.col("reported_at"))))
               .groupBy("incident_id").agg(F.min(F.struct("distance_m", "unit_id", "fix_id", "fix_time")).alias("unit")))
    return incidents.select("incident_id").join(nearest, "incident_id", "left").select(
        "incident_id", "unit.unit_id", "unit.fix_id", "unit.fix_time", "unit.distance_m")


def nearest_ambulance(spark: SparkSession, folder: str) -> DataFrame:
    """For each located incident, the nearest ambulance known to be available when the report came in."""
    located = kept_incidents(spark, folder).where(geo.coords_valid(F.col("Start_Lat"), F.col("Start_Lng")))
    return nearest_units(located, read_table(spark, folder, "ambulance_fixes"))


NEAREST_AMBULANCE_SQL = f"""
WITH reports AS (
    SELECT * FROM (SELECT ID AS incident_id, kafka_timestamp, Start_Lat AS lat, Start_Lng AS lon FROM ({FIRST_DELIVERY_SQL}))
    WHERE {VALID_FIX_SQL}),
known AS (
    SELECT r.incident_id, a.unit_id, max({{'fix_time': a.fix_time, 'fix_id': a.fix_id, 'lat': a.lat, 'lon': a.lon, 'status': a.unit_status}}) AS fix
    FROM reports r JOIN (SELECT * FROM ambulance_fixes WHERE {VALID_FIX_SQL} AND unit_status IS NOT NULL) a ON a.received_at <= r.kafka_timestamp
    GROUP BY r.incident_id, a.unit_id),
free AS (SELECT incident_id, unit_id, fix.fix_id AS fix_id, fix.fix_time AS fix_time, fix.lat AS lat, fix.lon AS lon FROM known WHERE fix.status = 'available'),
near AS (
    SELECT i.incident_id, f.unit_id, f.fix_id, f.fix_time, {DISTANCE_SQL} AS distance_m
    FROM reports i JOIN free f ON f.incident_id = i.incident_id),
best AS (SELECT DISTINCT ON (incident_id) * FROM near WHERE distance_m <= {UNIT_RADIUS_M} ORDER BY incident_id, distance_m, unit_id)
SELECT r.incident_id, unit_id, fix_id, fix_time, distance_m FROM reports r LEFT JOIN best ON best.incident_id = r.incident_id
"""
