"""Facility registry: validation, ICU estimate, current facility table and its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import geo
from ..functions.facility import beds_usable, estimate_icu_beds as icu_rule
from ..session import new_path
from ..sources.schemas import FACILITY_CSV
from ..sources.tables import read_table
from .incidents import strip_text

REGISTRY_KEY = ["facility_id", "revised_at"]
REGISTRY_COLUMNS = ["facility_id", "name", "x", "y", "state", "status", "beds", "revised_at"]
FACILITY_COLUMNS = ["facility_id", "name", "lat", "lon", "state", "status", "beds", "icu_beds", "revised_at"]


def registry_revisions(registry: DataFrame) -> DataFrame:
    """One row per (facility_id, revised_at); rows equal in that key are copies."""
    return registry.dropDuplicates(REGISTRY_KEY)


def valid_rows(registry: DataFrame) -> DataFrame:
    return registry_revisions(registry).where(beds_usable(F.col("beds"))).select(*REGISTRY_COLUMNS)


def valid_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every registry revision with a usable bed count, columns unchanged."""
    return valid_rows(read_table(spark, folder, "hospital_registry"))


def estimate_icu_beds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ICU beds of every registry revision."""
    reg = registry_revisions(read_table(spark, folder, "hospital_registry"))
    return reg.select("facility_id", "revised_at", "beds", icu_rule(F.col("beds")).alias("icu_beds"))


def current_facilities(registry: DataFrame) -> DataFrame:
    """The latest revision of each facility, kept only if its bed count is usable.

    ``lat`` is the registry's y and ``lon`` its x, copied as they are. A
    partial aggregate per facility: revisions are combined map-side.
    """
    # One max_by per column (revisions of a facility differ in revised_at), so
    # columns a consumer does not use are pruned from the scan.
    cur = registry.groupBy("facility_id").agg(
        *[F.max_by(c, "revised_at").alias(c) for c in REGISTRY_COLUMNS if c not in ("facility_id", "revised_at")],
        F.max("revised_at").alias("revised_at"))
    return (cur.where(beds_usable(F.col("beds")))
            .select("facility_id", "name", F.col("y").alias("lat"), F.col("x").alias("lon"),
                    "state", "status", "beds", icu_rule(F.col("beds")).alias("icu_beds"), "revised_at"))


def facility_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """The current, typed facility table: one row per facility with usable beds."""
    return current_facilities(read_table(spark, folder, "hospital_registry"))


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def facilities_from_csv(lines: DataFrame) -> DataFrame:
    """The current facilities from the lines of CSV exports (line_id, exported_at, line_no, line).

    A facility is a distinct name and position, and its line of the latest export counts.
    Its id is a hash of these three, so further exports never change it. Facilities without a
    usable bed count are left out; those missing from later exports stay.
    """
    text_schema = ", ".join(f"{field.name} string" for field in FACILITY_CSV)
    raw = lines.where("line_no > 1").select("line_id", F.col("exported_at").alias("revised_at"), F.from_csv("line", F.lit(text_schema), {"escape": '"'}).alias("r"))

    def text(name: str) -> Column:
        return F.when(F.col(f"r.{name}") != "", F.col(f"r.{name}"))

    def number(name: str) -> Column:
        # Adding zero turns -0.0 into 0.0, which is the same place.
        return F.when(text(name).rlike(NUMBER), text(name).try_cast("double") + 0.0)

    rows = raw.select("line_id", "revised_at", text("NAME").alias("name"), number("X").alias("lon"), number("Y").alias("lat"),
                      text("STATE").alias("state"), text("STATUS").alias("status"), number("BEDS").alias("beds"))
    latest = F.max_by(F.struct("state", "status", "beds", "revised_at"), F.struct("revised_at", "line_id")).alias("r")
    identity = F.to_json(F.struct("name", "lon", "lat"), {"ignoreNullFields": "false"})
    return (rows.groupBy("name", "lon", "lat").agg(latest).select(F.xxhash64(identity).alias("facility_id"), "name", "lat", "lon", "r.*")
            .where(beds_usable(F.col("beds"))).withColumn("icu_beds", icu_rule(F.col("beds"))).select(*FACILITY_COLUMNS))


def facility_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The facility table loaded from the registry's CSV exports, written and read back."""
    path = new_path(spark, "facilities")
    facilities_from_csv(read_table(spark, folder, "hospital_csv")).write.parquet(path)
    return spark.read.parquet(path).select("facility_id", "name", "lon", "lat", "state", "status", "beds", "icu_beds", "revised_at")


def with_points(facilities: DataFrame) -> DataFrame:
    x, y, z = geo.ecef(F.col("lat"), F.col("lon"))
    return facilities.withColumns({"x": x, "y": y, "z": z,
                                   "wkt": geo.wkt_point(F.col("lon"), F.col("lat"))})


def facility_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared facility with earth-centred coordinates and a WKT point."""
    return with_points(facility_preparation(spark, folder)).select("facility_id", "lat", "lon", "x", "y", "z", "wkt")


def candidate_records(facilities: DataFrame) -> DataFrame:
    """What a facility contributes to a dispatch: name, position and whole ICU beds."""
    beds = F.coalesce(F.col("icu_beds"), F.lit(0))
    return facilities.select("facility_id", "name", "lat", "lon", beds.cast("int").alias("icu_beds"))


def normalize_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """One candidate record per prepared facility; a NULL name stays NULL."""
    return candidate_records(facility_preparation(spark, folder))


def status_code(status) -> F.Column:
    s = F.upper(strip_text(status))
    return F.when(s.isin("OPEN", "CLOSED"), s).otherwise(F.lit("UNKNOWN"))


def state_code(state) -> F.Column:
    return F.upper(strip_text(state))


def cast_registry(registry: DataFrame) -> DataFrame:
    finite = (F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
              & (F.abs("x") < F.lit(float("inf"))) & (F.abs("y") < F.lit(float("inf"))))
    return registry_revisions(registry).select(
        "facility_id", "revised_at",
        status_code(F.col("status")).alias("status_code"),
        state_code(F.col("state")).alias("state_code"),
        F.when(beds_usable(F.col("beds")), F.col("beds")).alias("beds_value"),
        F.when(finite, F.col("x")).alias("lon"),
        F.when(finite, F.col("y")).alias("lat"))


def silver_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Registry fields cast to clean types and enumerations."""
    return cast_registry(read_table(spark, folder, "hospital_registry"))


def gold(facilities: DataFrame) -> DataFrame:
    kept = facilities.where(geo.coords_valid(F.col("lat"), F.col("lon")))
    return kept.select(
        "facility_id", strip_text(F.col("name")).alias("name"),
        state_code(F.col("state")).alias("state_code"), status_code(F.col("status")).alias("status_code"),
        "lat", "lon", "beds", "icu_beds", geo.wkt_point(F.col("lon"), F.col("lat")).alias("geom_wkt"))


def gold_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """The clean hospital registry with geometry, for dashboards and dispatch."""
    return gold(facility_preparation(spark, folder))


def write_gold_hospitals(spark: SparkSession, folder: str, table: str) -> None:
    """Write the clean registry as the catalog table ``table``, replacing its previous version."""
    gold_hospitals(spark, folder).write.mode("overwrite").saveAsTable(table)


def history(registry: DataFrame) -> DataFrame:
    """Validity interval of every revision: valid until the facility's next revision."""
    w = Window.partitionBy("facility_id").orderBy("revised_at")
    revs = registry_revisions(registry)
    nxt = F.lead("revised_at").over(w)
    return revs.select("facility_id", F.col("revised_at").alias("valid_from"), nxt.alias("valid_to"),
                       nxt.isNull().alias("is_current"), "beds", "status")


def facility_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Every registry revision with its validity interval (type-2 history)."""
    return history(read_table(spark, folder, "hospital_registry"))


def merge_history(existing: DataFrame, new_revisions: DataFrame) -> DataFrame:
    """Merge newly arrived registry revisions into an existing history table.

    Only facilities touched by the new revisions are recomputed (their open
    interval is closed by the next revision); all other rows pass through.
    """
    cols = ["facility_id", "valid_from", "beds", "status"]
    touched = new_revisions.select("facility_id").distinct()
    untouched = existing.join(touched, "facility_id", "left_anti")
    old = existing.join(touched, "facility_id", "left_semi").select(*cols)
    new = registry_revisions(new_revisions).select("facility_id", F.col("revised_at").alias("valid_from"),
                                                   "beds", "status")
    merged = old.unionByName(new).dropDuplicates(["facility_id", "valid_from"])
    w = Window.partitionBy("facility_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    redone = merged.select("facility_id", "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
                           "beds", "status")
    return untouched.unionByName(redone)


def write_facility_table(facilities: DataFrame, table_path: str) -> bool:
    """Create the typed facility table if it is absent; returns True when it was written."""
    from ..sources.files import path_exists
    if path_exists(facilities.sparkSession, table_path):
        return False
    with_points(facilities).write.mode("ignore").parquet(table_path)
    return True


def prepare_facilities(spark: SparkSession, registry_path: str, table_path: str, csv_path: str) -> DataFrame:
    """The facility job: registry -> current facilities -> table (if absent) and CSV export."""
    from ..sources.schemas import TABLE_SCHEMAS
    registry = spark.read.schema(TABLE_SCHEMAS["hospital_registry"]).parquet(registry_path)
    facilities = current_facilities(registry)
    write_facility_table(facilities, table_path)
    with_points(facilities).write.mode("overwrite").option("header", True).csv(csv_path)
    return spark.read.parquet(table_path)


# ---------------------------------------------------------------- SQL statements of the expected results

VALID_FACILITIES_SQL = """
SELECT DISTINCT facility_id, name, x, y, state, status, beds, revised_at FROM hospital_registry
WHERE beds IS NOT NULL AND NOT isnan(beds) AND beds > 0 AND isfinite(beds)
"""

ICU_ESTIMATE_SQL = """CASE WHEN beds IS NULL OR isnan(beds) OR beds <= 0 OR NOT isfinite(beds) THEN 0
     ELSE greatest(1, CAST(round_even(beds * CASE WHEN beds < 100 THEN 0.05 WHEN beds < 500 THEN 0.10 ELSE 0.15 END, 0) AS INTEGER)) END"""

ESTIMATE_ICU_BEDS_SQL = f"""
SELECT DISTINCT facility_id, revised_at, beds, {ICU_ESTIMATE_SQL} AS icu_beds FROM hospital_registry
"""

FACILITY_PREPARATION_SQL = f"""
SELECT facility_id, name, y AS lat, x AS lon, state, status, beds, {ICU_ESTIMATE_SQL} AS icu_beds, revised_at
FROM (SELECT DISTINCT ON (facility_id) * FROM hospital_registry ORDER BY facility_id, revised_at DESC)
WHERE beds IS NOT NULL AND NOT isnan(beds) AND beds > 0 AND isfinite(beds)
"""

NORMALIZE_CANDIDATES_SQL = f"""
SELECT facility_id, name, lat, lon, CAST(trunc(coalesce(icu_beds, 0)) AS INTEGER) AS icu_beds
FROM ({FACILITY_PREPARATION_SQL})
"""

FACILITY_HISTORY_SQL = """
SELECT facility_id, revised_at AS valid_from,
       lead(revised_at) OVER (PARTITION BY facility_id ORDER BY revised_at) AS valid_to,
       lead(revised_at) OVER (PARTITION BY facility_id ORDER BY revised_at) IS NULL AS is_current, beds, status
FROM (SELECT DISTINCT ON (facility_id, revised_at) * FROM hospital_registry)
"""

SILVER_CAST_SQL = """
SELECT facility_id, revised_at,
       CASE WHEN upper(trim(status)) IN ('OPEN', 'CLOSED') THEN upper(trim(status)) ELSE 'UNKNOWN' END AS status_code,
       upper(trim(state)) AS state_code,
       CASE WHEN beds > 0 AND isfinite(beds) THEN beds END AS beds_value,
       CASE WHEN isfinite(x) AND isfinite(y) THEN x END AS lon,
       CASE WHEN isfinite(x) AND isfinite(y) THEN y END AS lat
FROM (SELECT DISTINCT ON (facility_id, revised_at) * FROM hospital_registry)
"""
