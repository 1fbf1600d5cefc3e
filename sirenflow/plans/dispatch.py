"""Dispatch: candidate hospitals, drive times and the chosen target per incident.

The whole decision is one chain of DataFrame transformations over parsed
incidents (:func:`dispatch`), so a batch backfill and a stream micro-batch run
the same code:

1. candidates: facilities within the radius, nearest first, cut to ``k``
   (a left join to per-cube facility lists, ranked inside the row);
2. snap: the incident's nearest road node (the same join on road-node cubes);
3. route: each candidate's drive time and distance from that node, looked up
   in the precomputed travel matrix stored as one map per node; -1.0 when
   there is no route;
4. choose: the reference or corrected rule of :mod:`sirenflow.operators.choice`.

No row leaves the JVM and the incident side never needs to be shuffled when the
lookup tables are broadcast (their sizes are checked first).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dispatch import required_beds
from ..functions.timeutil import utc_date
from ..operators.choice import RULES
from ..operators.spatial import cube_lists, nearest_within, radius_pairs
from ..session import new_path
from ..sources.schemas import DISPATCH_COLUMNS
from ..sources.tables import read_table
from . import facilities as fac
from . import routing
from .incidents import parse_incidents

RADIUS_M = 10_000.0
MAX_CANDIDATES = 5
CANDIDATE_FIELDS = ["facility_id", "name", "lat", "lon", "icu_beds"]
ROUTED_FIELDS = CANDIDATE_FIELDS + ["distance_m", "duration_sec", "distance_meters"]
CHOICE_FIELDS = ["facility_id", "name", "lat", "lon", "icu_beds", "duration_sec", "distance_meters"]
UNROUTABLE = -1.0
# An incident's road node lies so near to those of its candidates: both are placed at nodes within the snap radius.
NEARBY_M = RADIUS_M + 2 * routing.SNAP_RADIUS_M + 1.0
# Lookup tables up to this size in memory are broadcast to every executor; larger ones are shuffle-joined.
BROADCAST_BYTES = 256 * 2**20
# Bytes of a row without its list, and of a list element: a road node with its position, a facility with its costs.
ROW_BYTES, NODE_BYTES, COST_BYTES = 64, 48, 40
# Bytes of a facility record without its name, and the cubes that each is filed under.
FACILITY_BYTES, FACILITY_CUBES = 160, 27


def facility_cubes(facilities: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Per-cube lists of candidate records for the radius search."""
    return cube_lists(fac.candidate_records(facilities), "lat", "lon", radius_m, CANDIDATE_FIELDS)


def with_candidates(incidents: DataFrame, cubes: DataFrame, radius_m: float = RADIUS_M,
                    k: int | None = MAX_CANDIDATES, broadcast: bool = False) -> DataFrame:
    """Add ``candidates``: facilities within the radius, nearest first (ties by id), at most k."""
    return nearest_within(incidents, "Start_Lat", "Start_Lng", cubes, radius_m, radius_m, k,
                          ["facility_id"], CANDIDATE_FIELDS, "candidates", broadcast_cubes=broadcast)


def node_costs(matrix: DataFrame) -> DataFrame:
    """The travel matrix as one map per road node: facility_id -> (duration_s, distance_m)."""
    # Lists of plain numbers take two thirds of the space that lists of structs take when they are shuffled.
    fields = ["facility_id", "duration_s", "distance_m"]
    lists = matrix.groupBy("node_id").agg(*[F.collect_list(c).alias(c) for c in fields])
    return lists.select("node_id", F.map_from_arrays("facility_id", F.arrays_zip("duration_s", "distance_m")).alias("costs"))


def with_routes(df: DataFrame, costs: DataFrame | None, broadcast: bool = False) -> DataFrame:
    """Add ``routed``: candidates with duration_sec and distance_meters (-1.0 when unroutable).

    ``df`` carries ``node_id`` (its snapped road node, or NULL). With no cost
    table at all (router down) every metric is -1.0.
    """
    if costs is None:
        joined = df.withColumn("costs", F.lit(None).cast("map<bigint,struct<duration_s:double,distance_m:double>>"))
    else:
        joined = df.join(F.broadcast(costs) if broadcast else costs, "node_id", "left")

    def route(c):
        hit = F.try_element_at(F.col("costs"), c["facility_id"])
        return F.struct(*[c[f].alias(f) for f in CANDIDATE_FIELDS + ["distance_m"]],
                        F.coalesce(hit["duration_s"], F.lit(UNROUTABLE)).alias("duration_sec"),
                        F.coalesce(hit["distance_m"], F.lit(UNROUTABLE)).alias("distance_meters"))
    return joined.withColumn("routed", F.transform("candidates", route)).drop("costs")


def with_choice(df: DataFrame, rule: str = "reference") -> DataFrame:
    return df.withColumn("best", RULES[rule](F.col("routed"), required_beds(F.col("Severity")), CHOICE_FIELDS))


def records(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The 13 dispatch columns (plus ``extra`` pass-through columns)."""
    b = F.col("best")
    return df.select(
        *(extra or []),
        F.col("ID").alias("incident_id"), F.col("Severity").alias("severity"),
        F.col("Start_Time").alias("incident_start_time"), F.col("Start_Lat").alias("incident_lat"),
        F.col("Start_Lng").alias("incident_lon"), F.col("Description").alias("incident_description"),
        "kafka_timestamp",
        b["name"].alias("target_hospital_name"), b["lat"].alias("target_hospital_lat"),
        b["lon"].alias("target_hospital_lon"), b["icu_beds"].alias("available_icu_beds"),
        b["duration_sec"].alias("travel_duration_seconds"), b["distance_meters"].alias("travel_distance_meters"))


def _fits_broadcast(df: DataFrame, total_bytes: Column) -> bool:
    """Whether the rows, of ``total_bytes`` in memory together, are small enough to broadcast."""
    return (df.agg(total_bytes).first()[0] or 0) <= BROADCAST_BYTES


@dataclass
class RoadMap:
    """Stored tables of one road map: its moves for the search and its nodes (node_id, lat, lon)."""

    moves: DataFrame
    nodes: DataFrame

    @cached_property
    def node_cubes(self) -> DataFrame:
        """The lists that places are snapped with, several times as large as the nodes: stored when first asked for."""
        path = new_path(self.nodes.sparkSession, "node-cubes")
        routing.node_cubes(self.nodes, routing.SNAP_RADIUS_M).write.parquet(path)
        return self.nodes.sparkSession.read.parquet(path)

    @cached_property
    def broadcast_nodes(self) -> bool:
        return _fits_broadcast(self.node_cubes, F.sum(ROW_BYTES + NODE_BYTES * F.size("_items")))


@dataclass
class RoutingStore:
    """A road map with the drive times to the facilities routed on it, stored for reuse.

    ``search`` finds the drive times: all, or only those that dispatch can ask for (``nearby``).
    """

    roads: RoadMap
    facilities: DataFrame
    search: Callable[[bool], DataFrame]

    @property
    def moves(self) -> DataFrame:
        return self.roads.moves

    @property
    def node_cubes(self) -> DataFrame:
        return self.roads.node_cubes

    @property
    def broadcast_nodes(self) -> bool:
        return self.roads.broadcast_nodes

    @cached_property
    def matrix(self) -> DataFrame:
        """All drive times, stored when first asked for."""
        return _stored(self.search(False), "drive-times")

    @property
    def times(self) -> DataFrame:
        """All drive times for a single pass over them: read if they are stored, else searched without storing them."""
        return self.matrix if "matrix" in vars(self) else self.search(False)

    @cached_property
    def nearby(self) -> DataFrame:
        """Drive times from nodes around each facility, about a third of all: stored when dispatch first looks one up."""
        return self.matrix if "matrix" in vars(self) else _stored(self.search(True), "nearby-times")

    @cached_property
    def node_costs(self) -> DataFrame:
        return node_costs(self.nearby)

    @cached_property
    def broadcast_costs(self) -> bool:
        return _fits_broadcast(self.nearby, ROW_BYTES * F.approx_count_distinct("node_id") + COST_BYTES * F.count("*"))


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = new_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def build_routing_store(edges: DataFrame, nodes: DataFrame, facilities: DataFrame) -> RoutingStore:
    """Store the road nodes and the search moves, for drive times to ``facilities``."""
    spark = edges.sparkSession
    path = new_path(spark, "road-map")
    routing.search_moves(edges, nodes).write.parquet(f"{path}/moves")
    moves = spark.read.parquet(f"{path}/moves")
    ends = moves.select(F.col("src").alias("from_node"), F.col("dst").alias("to_node"))
    routing.road_nodes(ends, nodes).write.parquet(f"{path}/nodes")
    roads = RoadMap(moves, spark.read.parquet(f"{path}/nodes"))
    targets = _stored(routing.facility_nodes(facilities, routing.node_cubes(roads.nodes, routing.SNAP_RADIUS_M)), "facility-nodes")
    return RoutingStore(roads, _stored(facilities.select(*routing.PLACE), "facilities"),
                        lambda nearby: routing.drive_times(moves, targets, nodes=roads.nodes if nearby else None, within_m=NEARBY_M))


def refreshed_store(store: RoutingStore, facilities: DataFrame) -> RoutingStore:
    """``store`` itself if it was built for these facilities, else a new version with drive times to them.

    Only new and moved facilities are searched for.
    """
    now, before = facilities.select(*routing.PLACE), store.facilities
    if now.subtract(before).unionByName(before.subtract(now)).isEmpty():
        return store
    now = _stored(now, "facilities")
    return RoutingStore(store.roads, now, lambda nearby: routing.refreshed_times(
        store.nearby if nearby else store.matrix, before, now, store.moves, store.node_cubes,
        store.roads.nodes if nearby else None, NEARBY_M).drop("refreshed"))


_STORES: dict[tuple[str, str, bool], tuple[list, list, RoutingStore]] = {}


def _last_change(spark: SparkSession, folder: str, tables: list[str]) -> list:
    """When the files of each table last changed, and its number of rows."""
    return [tuple(read_table(spark, folder, t).agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first())
            for t in tables]


def routing_store(spark: SparkSession, folder: str, traffic: bool = False) -> RoutingStore:
    """The routing store of a data folder, built once per application and reused.

    It is rebuilt when the road map has changed, and refreshed when the hospital
    registry has. ``traffic`` takes drive times by observed speeds.
    """
    key = (spark.sparkContext.applicationId, folder, traffic)
    roads = _last_change(spark, folder, ["osm_ways", "osm_nodes"] + ["traffic_speeds"] * traffic)
    registry = _last_change(spark, folder, ["hospital_registry"])
    built_roads, built_registry, store = _STORES.get(key, (None, None, None))
    if roads != built_roads:
        edges = routing.load_edges(spark, folder)
        if traffic:
            edges = routing.with_traffic(edges, read_table(spark, folder, "traffic_speeds"))
        store = build_routing_store(edges, read_table(spark, folder, "osm_nodes"), fac.facility_preparation(spark, folder))
    elif registry != built_registry:
        store = refreshed_store(store, fac.facility_preparation(spark, folder))
    _STORES[key] = (roads, registry, store)
    return store


def with_stored_times(snapped: DataFrame, store: RoutingStore, radius_m: float = RADIUS_M) -> DataFrame:
    """:func:`with_routes` by the drive times of ``store``, for candidates within ``radius_m``."""
    if radius_m <= RADIUS_M and store.broadcast_costs:
        return with_routes(snapped, store.node_costs, broadcast=True)
    # There are many more drive times than incidents: only those from incidents to their candidates are gathered and shuffled.
    times = store.nearby if radius_m <= RADIUS_M else store.matrix
    snapped = _stored(snapped, "snapped")
    asked = (snapped.where("node_id IS NOT NULL").select("node_id", F.explode("candidates.facility_id").alias("facility_id"))
             .groupBy("node_id").agg(F.collect_set("facility_id").alias("asked")))
    if _fits_broadcast(asked, F.sum(ROW_BYTES + 8 * F.size("asked"))):
        here = asked.select(F.col("node_id").alias("at"), "asked")
        times = times.join(F.broadcast(here), (F.col("node_id") == F.col("at")) & F.array_contains("asked", F.col("facility_id")), "left_semi")
    return with_routes(snapped, node_costs(times))


def dispatch(incidents: DataFrame, facilities: DataFrame, store: RoutingStore | None,
             rule: str = "reference", radius_m: float = RADIUS_M, k: int | None = MAX_CANDIDATES,
             broadcast_facilities: bool = True) -> DataFrame:
    """Parsed incidents -> incidents with candidates, routed candidates and ``best``.

    ``store`` None means no drive times are available: every candidate is
    unroutable (-1.0) and the nearest with enough beds wins.
    """
    df = with_candidates(incidents, facility_cubes(facilities, radius_m), radius_m, k, broadcast_facilities)
    if store is None:
        df = df.withColumn("node_id", F.lit(None).cast("long"))
        df = with_routes(df, None)
    else:
        df = routing.snap(df, "Start_Lat", "Start_Lng", store.node_cubes, routing.SNAP_RADIUS_M, store.broadcast_nodes)
        df = with_stored_times(df, store, radius_m)
    return with_choice(df, rule)


def _facilities_size_ok(facilities: DataFrame) -> bool:
    name = F.coalesce(F.octet_length("name"), F.lit(0))
    return _fits_broadcast(facilities, F.sum(FACILITY_CUBES * (FACILITY_BYTES + name)))


def decide(spark: SparkSession, folder: str, rule: str = "reference", routed: bool = True, traffic: bool = False,
           incidents: DataFrame | None = None) -> DataFrame:
    """Dispatch ``incidents`` (all messages of the feed, unless given) with the folder's facilities and road map."""
    facilities = fac.facility_preparation(spark, folder)
    store = routing_store(spark, folder, traffic) if routed else None
    incidents = parse_incidents(spark, folder) if incidents is None else incidents
    return dispatch(incidents, facilities, store, rule, broadcast_facilities=_facilities_size_ok(facilities))


# ---------------------------------------------------------------- candidate queries

def nearest_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest valid facilities within 10 km of each incident message, nearest first."""
    facilities = fac.facility_preparation(spark, folder)
    df = with_candidates(parse_incidents(spark, folder), facility_cubes(facilities), RADIUS_M, MAX_CANDIDATES,
                         _facilities_size_ok(facilities))
    return df.select("topic_partition", "msg_offset", F.col("ID").alias("incident_id"), "candidates")


def radius_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (incident, facility) pair within 10 km, one incident per id (no cap per incident)."""
    inc = (parse_incidents(spark, folder).where(F.col("ID").isNotNull())
           .groupBy("ID").agg(F.min(F.struct("topic_partition", "msg_offset", "Start_Lat", "Start_Lng")).alias("f"))
           .select(F.col("ID").alias("incident_id"), "f.Start_Lat", "f.Start_Lng"))
    facilities = fac.facility_preparation(spark, folder).select("facility_id", "lat", "lon")
    pairs = radius_pairs(inc, "Start_Lat", "Start_Lng", facilities, "lat", "lon", RADIUS_M)
    return pairs.select("incident_id", "facility_id", "distance_m")


def unmatched_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incident messages without any candidate, with the reason."""
    facilities = fac.facility_preparation(spark, folder)
    inc = parse_incidents(spark, folder).dropDuplicates(["topic_partition", "msg_offset"])
    df = with_candidates(inc, facility_cubes(facilities), RADIUS_M, 1, _facilities_size_ok(facilities))
    reason = F.when(F.col("Start_Lat").isNull() | F.col("Start_Lng").isNull(), F.lit("no_location")) \
        .otherwise(F.lit("out_of_range"))
    return (df.where(F.size("candidates") == 0)
            .select("topic_partition", "msg_offset", F.col("ID").alias("incident_id"), F.col("Severity").alias("severity"),
                    F.col("Start_Lat").alias("incident_lat"), F.col("Start_Lng").alias("incident_lon"),
                    reason.alias("reason")))


def travel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident's candidates with drive time and distance from its snapped road node."""
    df = decide(spark, folder)
    cands = F.transform("routed", lambda c: F.struct(*[c[f].alias(f) for f in ROUTED_FIELDS]))
    return df.select("topic_partition", "msg_offset", F.col("ID").alias("incident_id"),
                     F.col("Severity").alias("severity"), cands.alias("candidates"))


def _choice_rows(df: DataFrame) -> DataFrame:
    b = F.col("best")
    return df.select("topic_partition", "msg_offset", F.col("ID").alias("incident_id"),
                     *[b[f].alias(f) for f in CHOICE_FIELDS if f not in ("lat", "lon")], b["rank"].alias("rank"))


def best_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen hospital per incident message under the established selection rule."""
    return _choice_rows(decide(spark, folder, "reference"))


def best_hospital_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen hospital with unroutable candidates last and zero durations first."""
    return _choice_rows(decide(spark, folder, "corrected"))


def dispatch_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected choice of hospital by traffic-adjusted drive times."""
    return _choice_rows(decide(spark, folder, "corrected", traffic=True))


def dispatch_router_down(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch records when no drive times are available (every metric -1.0)."""
    return records(decide(spark, folder, routed=False))


def dispatch_records(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch records of every incident_feed row, with their source position."""
    return records(decide(spark, folder), extra=["topic_partition", "msg_offset"])


def dispatch_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feed replayed through dispatch, with the UTC date used to partition the history."""
    return records(decide(spark, folder)).withColumn("dispatch_date", utc_date(F.col("kafka_timestamp")))


def write_dispatch_backfill(spark: SparkSession, folder: str, table_path: str) -> None:
    """Write the backfill partitioned by dispatch_date; a rerun replaces the rows it covers."""
    (dispatch_backfill(spark, folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dispatch_date").parquet(table_path))


def payload_value():
    """The 13 dispatch fields as one JSON object: NULL fields omitted, times in UTC with milliseconds."""
    return F.to_json(F.struct(*[F.col(c) for c in DISPATCH_COLUMNS]),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"})


def payload(recs: DataFrame) -> DataFrame:
    """Broker messages: key = incident id, value = the 13 fields as JSON."""
    return recs.select(F.col("incident_id").cast("string").alias("key"), payload_value().alias("value"))


def dispatch_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch records as keyed JSON broker messages."""
    return payload(records(decide(spark, folder)))


def alerts(recs: DataFrame) -> DataFrame:
    from .incidents import strip_text
    d = F.col("travel_duration_seconds")
    eta_s = F.round((F.unix_micros("kafka_timestamp") + d * 1_000_000.0) / 1_000_000.0)
    eta_us = eta_s.cast("long") * 1_000_000
    eta = F.when(d >= 0, F.timestamp_micros(eta_us))
    cond = strip_text(F.col("incident_description"))
    msg = F.format_string("Incident %s (severity %s) -> %s, ETA %s",
                          F.coalesce("incident_id", F.lit("?")), F.coalesce(F.col("severity").cast("string"), F.lit("?")),
                          F.coalesce("target_hospital_name", F.lit("unnamed facility")),
                          F.coalesce(F.date_format(eta, "yyyy-MM-dd HH:mm:ss"), F.lit("unknown")))
    return (recs.where(F.col("target_hospital_lat").isNotNull() | F.col("available_icu_beds").isNotNull())
            .select("incident_id", "severity", "target_hospital_name", eta.alias("eta"), cond.alias("condition"),
                    msg.alias("message")))


def dispatch_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per dispatch with a target: ETA and the patient's condition."""
    return alerts(dispatch_backfill(spark, folder))


# ---------------------------------------------------------------- weighted choice

# Specialty an incident needs, from words in its description (first match wins).
SPECIALTY_RULES = [
    ("cardiac", r"(?i)cardiac|heart"),
    ("stroke", r"(?i)stroke"),
    ("burn", r"(?i)burn|fire"),
    ("obstetric", r"(?i)pregnan|labou?r|obstetric"),
    ("pediatric", r"(?i)child|pediatric|infant"),
    ("psychiatric", r"(?i)overdose|psychiatric"),
    ("trauma", r"(?i)collision|crash|rollover|overturned|injur|accident|pedestrian|fall|trauma|head-on"),
]
# Score weights: w1 / travel seconds + w2 * ICU beds + w3 * specialty match + w4 / ER wait minutes.
DEFAULT_WEIGHTS = (600.0, 0.05, 1.0, 10.0)


def needed_specialty(description) -> F.Column:
    out = F.lit(None).cast("string")
    for name, pattern in reversed(SPECIALTY_RULES):
        out = F.when(F.coalesce(description.rlike(pattern), F.lit(False)), F.lit(name)).otherwise(out)
    return out


def weighted_choice(routed: DataFrame, reports: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """The candidate with the highest weighted score (ties to the nearest).

    ER wait and specialties come from each facility's latest report at or
    before the incident's broker time (an as-of lookup); a missing, zero or
    negative time or wait adds nothing to the score.
    """
    from ..operators.asof import asof_latest
    from .incidents import strip_text
    w1, w2, w3, w4 = weights
    rows = routed.select("topic_partition", "msg_offset", "kafka_timestamp",
                         needed_specialty(F.col("Description")).alias("need"),
                         F.posexplode("routed").alias("pos", "c")).withColumn("facility_id", F.col("c.facility_id"))
    rep = reports.select("facility_id", "reported_at", "er_wait_minutes",
                         F.transform(F.coalesce("specialties", F.array().cast("array<string>")),
                                     lambda s: F.lower(strip_text(s))).alias("spec"))
    looked = asof_latest(rows, "facility_id", "kafka_timestamp", rep, "facility_id", "reported_at",
                         "reported_at", ["er_wait_minutes", "spec"], "_er")
    d = F.col("c.duration_sec")
    wait = F.col("_er.er_wait_minutes")
    match = F.coalesce(F.array_contains(F.col("_er.spec"), F.col("need")), F.lit(False))
    score = (F.when(d > 0, F.lit(w1) / d).otherwise(0.0) + F.lit(w2) * F.col("c.icu_beds")
             + F.when(match, F.lit(w3)).otherwise(0.0) + F.when(wait > 0, F.lit(w4) / wait).otherwise(0.0))
    scored = looked.withColumn("score", score)
    best = (scored.groupBy("topic_partition", "msg_offset")
            .agg(F.max_by(F.struct("c", "pos", "score"), F.struct("score", -F.col("pos"))).alias("b")))
    return best.select("topic_partition", "msg_offset", F.col("b.c.facility_id").alias("facility_id"),
                       F.col("b.c.name").alias("name"), F.col("b.c.icu_beds").alias("icu_beds"),
                       F.col("b.c.duration_sec").alias("duration_sec"), (F.col("b.pos") + 1).alias("rank"),
                       F.col("b.score").alias("score"))


def weighted_best_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct incident message, the candidate with the highest weighted score."""
    decided = decide(spark, folder)
    distinct = decided.dropDuplicates(["topic_partition", "msg_offset"])
    chosen = weighted_choice(distinct, read_table(spark, folder, "er_reports"))
    return (distinct.select("topic_partition", "msg_offset", F.col("ID").alias("incident_id"))
            .join(chosen, ["topic_partition", "msg_offset"], "left"))


# ---------------------------------------------------------------- SQL statements of the expected results

def _ecef_sql(lat: str, lon: str) -> tuple[str, str, str]:
    n = f"(6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians({lat})), 2)))"
    return (f"{n} * cos(radians({lat})) * cos(radians({lon}))",
            f"{n} * cos(radians({lat})) * sin(radians({lon}))",
            f"{n} * 0.9933056200098587 * sin(radians({lat}))")


_IX, _IY, _IZ = _ecef_sql("i.lat", "i.lon")
_FX, _FY, _FZ = _ecef_sql("f.lat", "f.lon")
DISTANCE_SQL = (f"2 * 6371008.8 * asin(least(sqrt(pow(({_IX}) - ({_FX}), 2) + pow(({_IY}) - ({_FY}), 2) "
                f"+ pow(({_IZ}) - ({_FZ}), 2)) / (2 * 6371008.8), 1))")


def _radius_join_sql() -> str:
    from .facilities import FACILITY_PREPARATION_SQL
    from .incidents import PARSED_INCIDENTS_SQL
    return f"""
SELECT incident_id, facility_id, distance_m FROM (
  SELECT i.incident_id, f.facility_id, {DISTANCE_SQL} AS distance_m
  FROM (SELECT ID AS incident_id, arg_min_null(Start_Lat, (topic_partition, msg_offset)) AS lat,
               arg_min_null(Start_Lng, (topic_partition, msg_offset)) AS lon
        FROM ({PARSED_INCIDENTS_SQL}) WHERE ID IS NOT NULL GROUP BY ID) i
  CROSS JOIN ({FACILITY_PREPARATION_SQL}) f
  WHERE i.lat IS NOT NULL AND i.lon IS NOT NULL AND f.lat IS NOT NULL AND f.lon IS NOT NULL)
WHERE distance_m <= 10000
"""


RADIUS_JOIN_SQL = _radius_join_sql()


def _nearest_hospitals_sql() -> str:
    from .facilities import FACILITY_PREPARATION_SQL
    from .incidents import PARSED_INCIDENTS_SQL
    return f"""
SELECT topic_partition, msg_offset, incident_id, rank, facility_id, distance_m FROM (
  SELECT i.topic_partition, i.msg_offset, i.ID AS incident_id, i.copy, f.facility_id, {DISTANCE_SQL} AS distance_m,
         row_number() OVER (PARTITION BY i.topic_partition, i.msg_offset, i.copy
                            ORDER BY {DISTANCE_SQL}, f.facility_id) AS rank
  FROM (SELECT *, row_number() OVER (PARTITION BY topic_partition, msg_offset) AS copy,
               Start_Lat AS lat, Start_Lng AS lon FROM ({PARSED_INCIDENTS_SQL})) i
  JOIN ({FACILITY_PREPARATION_SQL}) f ON {DISTANCE_SQL} <= 10000
  WHERE i.lat IS NOT NULL AND i.lon IS NOT NULL AND f.lat IS NOT NULL AND f.lon IS NOT NULL)
WHERE rank <= 5
"""


def _unmatched_sql() -> str:
    from .facilities import FACILITY_PREPARATION_SQL
    from .incidents import PARSED_INCIDENTS_SQL
    return f"""
SELECT topic_partition, msg_offset, incident_id, severity, lat AS incident_lat, lon AS incident_lon,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_location' ELSE 'out_of_range' END AS reason
FROM (SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, ID AS incident_id, Severity AS severity,
             Start_Lat AS lat, Start_Lng AS lon FROM ({PARSED_INCIDENTS_SQL})) i
WHERE lat IS NULL OR lon IS NULL OR NOT EXISTS (
    SELECT 1 FROM ({FACILITY_PREPARATION_SQL}) f WHERE f.lat IS NOT NULL AND f.lon IS NOT NULL AND {DISTANCE_SQL} <= 10000)
"""


UNMATCHED_INCIDENTS_SQL = _unmatched_sql()

# Candidate lists flattened to one row per (message, rank).
NEAREST_HOSPITALS_SQL = _nearest_hospitals_sql()


def nearest_k_pairs(pairs: DataFrame, k: int = MAX_CANDIDATES, row_key: list[str] | None = None) -> DataFrame:
    """Window form of the nearest-k cut for batch pair tables: rank per incident, keep the first k.

    ``pairs`` holds one row per (incident row, facility) within the radius and a
    unique incident row key. Catalyst plans the ``rank <= k`` filter as a
    per-partition group limit before the shuffle.
    """
    from pyspark.sql import Window
    key = row_key or ["topic_partition", "msg_offset"]
    w = Window.partitionBy(*key).orderBy("distance_m", "facility_id")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def detours(recs: DataFrame) -> DataFrame:
    from ..functions.geo import geodesic_m
    straight = geodesic_m(F.col("incident_lat"), F.col("incident_lon"),
                          F.col("target_hospital_lat"), F.col("target_hospital_lon"))
    d = F.col("travel_distance_meters")
    return (recs.where(F.col("target_hospital_lat").isNotNull() & F.col("incident_lat").isNotNull())
            .select("topic_partition", "msg_offset", "incident_id", "target_hospital_name",
                    straight.alias("geodesic_m"), d.alias("drive_m"),
                    F.when(d > 0, F.try_divide(d, straight)).alias("detour_factor")))


def geodesic_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line WGS84 distance from each dispatched incident to its target, beside the drive distance."""
    return detours(dispatch_records(spark, folder))
