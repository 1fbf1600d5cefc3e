"""Declared schemas of every input and of the dispatch records.

Nothing is inferred: each reader passes one of these schemas, so a changed
upstream export fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

TAGS = T.ArrayType(T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())]))
MEMBERS = T.ArrayType(T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("ref", T.LongType()),
    T.StructField("role", T.StringType()),
]))



TABLE_SCHEMAS: dict[str, T.StructType] = {
    "hospital_registry": T.StructType([
        T.StructField("facility_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("beds", T.DoubleType()),
        T.StructField("revised_at", T.TimestampType()),
    ]),
    "hospital_csv": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "hospital_dump": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "incident_csv": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "incident_feed": T.StructType([
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]),
    "incident_closures": T.StructType([
        T.StructField("incident_id", T.StringType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("disposition", T.StringType()),
        T.StructField("unit_id", T.StringType()),
    ]),
    "icu_changes": T.StructType([
        T.StructField("lsn", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("facility_id", T.LongType()),
        T.StructField("icu_beds_total", T.IntegerType()),
        T.StructField("icu_beds_available", T.IntegerType()),
    ]),
    "er_reports": T.StructType([
        T.StructField("report_id", T.LongType()),
        T.StructField("facility_id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("er_wait_minutes", T.IntegerType()),
        T.StructField("specialties", T.ArrayType(T.StringType())),
        T.StructField("on_diversion", T.BooleanType()),
    ]),
    "ambulance_fixes": T.StructType([
        T.StructField("fix_id", T.LongType()),
        T.StructField("unit_id", T.StringType()),
        T.StructField("fix_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("speed_kmh", T.FloatType()),
        T.StructField("heading_deg", T.FloatType()),
        T.StructField("unit_status", T.StringType()),
        T.StructField("incident_id", T.StringType()),
    ]),
    "osm_nodes": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tags", TAGS),
    ]),
    "osm_ways": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("node_ids", T.ArrayType(T.LongType())),
        T.StructField("tags", TAGS),
    ]),
    "osm_relations": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("members", MEMBERS),
        T.StructField("tags", TAGS),
    ]),
    "traffic_speeds": T.StructType([
        T.StructField("way_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("samples", T.IntegerType()),
        T.StructField("provider", T.StringType()),
    ]),
}

# The six fields of an incident message as they travel on the wire. Start_Time
# is declared as text so that each accepted layout is parsed explicitly.
INCIDENT_WIRE = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("Severity", T.IntegerType()),
    T.StructField("Start_Time", T.StringType()),
    T.StructField("Start_Lat", T.DoubleType()),
    T.StructField("Start_Lng", T.DoubleType()),
    T.StructField("Description", T.StringType()),
])

# The six typed incident fields after parsing.
INCIDENT = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("Severity", T.IntegerType()),
    T.StructField("Start_Time", T.TimestampType()),
    T.StructField("Start_Lat", T.DoubleType()),
    T.StructField("Start_Lng", T.DoubleType()),
    T.StructField("Description", T.StringType()),
])

# One dispatch record, in published field order.
DISPATCH = T.StructType([
    T.StructField("incident_id", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("incident_start_time", T.TimestampType()),
    T.StructField("incident_lat", T.DoubleType()),
    T.StructField("incident_lon", T.DoubleType()),
    T.StructField("incident_description", T.StringType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("target_hospital_name", T.StringType()),
    T.StructField("target_hospital_lat", T.DoubleType()),
    T.StructField("target_hospital_lon", T.DoubleType()),
    T.StructField("available_icu_beds", T.IntegerType()),
    T.StructField("travel_duration_seconds", T.DoubleType()),
    T.StructField("travel_distance_meters", T.DoubleType()),
])

DISPATCH_COLUMNS = [f.name for f in DISPATCH.fields]

# The raw facility CSV export: NAME, X (longitude), Y (latitude), STATE, STATUS, BEDS.
FACILITY_CSV = T.StructType([
    T.StructField("NAME", T.StringType()),
    T.StructField("X", T.DoubleType()),
    T.StructField("Y", T.DoubleType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("STATUS", T.StringType()),
    T.StructField("BEDS", T.DoubleType()),
])

# Incident history exported as CSV: the six incident fields, Start_Time as text.
INCIDENT_CSV = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("Severity", T.StringType()),
    T.StructField("Start_Time", T.StringType()),
    T.StructField("Start_Lat", T.DoubleType()),
    T.StructField("Start_Lng", T.DoubleType()),
    T.StructField("Description", T.StringType()),
])

#: Columns of the served hospital table, in the order of its dump; geom is a point in hexadecimal EWKB.
SERVED_HOSPITALS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("beds", T.DoubleType()),
    T.StructField("icu_beds", T.DoubleType()),
    T.StructField("geom", T.StringType()),
])
