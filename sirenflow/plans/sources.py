"""Jobs over exported files and several sources: CSV backfill, table dumps and schema normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.wkb import point_from_ewkb
from ..sources.dumps import rows_from_dump
from ..sources.files import incidents_from_lines
from ..sources.schemas import SERVED_HOSPITALS
from ..sources.tables import read_table
from .incidents import parse_incidents

COMMON_INCIDENT = ["incident_id", "severity", "start_time", "lat", "lon", "description", "source"]


def incident_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The incident history of earlier years, from the lines of its CSV exports."""
    return incidents_from_lines(read_table(spark, folder, "incident_csv"))


def served_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """The hospital table that dispatch is served from, read from its text dump, with the coordinates of its stored points.

    Every line gives a row, repeated ones too. Points may differ from latitude and longitude; neither is corrected.
    """
    rows = rows_from_dump(read_table(spark, folder, "hospital_dump"), SERVED_HOSPITALS).withColumn("point", point_from_ewkb(F.col("geom")))
    return rows.withColumns({"geom_lon": F.col("point.x"), "geom_lat": F.col("point.y")}).drop("geom", "point")


def normalize(sources: dict[str, tuple[DataFrame, dict[str, str]]], columns: list[str] | None = None) -> DataFrame:
    """Map several sources onto one schema.

    ``sources`` maps a source name to (DataFrame, {common column: source column}).
    Missing common columns are NULL; a ``source`` column records the origin.
    """
    columns = columns or COMMON_INCIDENT
    out = None
    for name, (df, mapping) in sources.items():
        sel = df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()], F.lit(name).alias("source"))
        out = sel if out is None else out.unionByName(sel, allowMissingColumns=True)
    return out.select(*[c for c in columns if c in out.columns])


INCIDENT_FEED_MAPPING = {"incident_id": "ID", "severity": "Severity", "start_time": "Start_Time",
                         "lat": "Start_Lat", "lon": "Start_Lng", "description": "Description"}
INCIDENT_CSV_MAPPING = INCIDENT_FEED_MAPPING


def silver_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Live and exported incidents in one layout, with the source of each row."""
    return normalize({"feed": (parse_incidents(spark, folder), INCIDENT_FEED_MAPPING),
                      "csv_export": (incident_csv_scan(spark, folder), INCIDENT_CSV_MAPPING)})
