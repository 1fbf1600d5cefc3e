"""File and database connectors: CSV, JDBC, Parquet tables and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import parse_utc_text
from .schemas import FACILITY_CSV, INCIDENT_CSV


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_paths(spark: SparkSession, path: str) -> list[str]:
    """The paths of a folder's entries, in order of their names; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(status.getPath().toString()) for status in fs.listStatus(hpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_facility_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """The raw facility export: header row, quoted commas, X = longitude, Y = latitude.

    Returned in the registry layout (facility_id is NULL: the export has none).
    ``line_breaks`` allows them inside quoted fields; Spark then reads each file in one task.
    """
    raw = (spark.read.schema(FACILITY_CSV).option("header", True).option("quote", '"')
           .option("escape", '"').option("multiLine", line_breaks).csv(path))
    return raw.select(F.lit(None).cast("long").alias("facility_id"), F.col("NAME").alias("name"),
                      F.col("X").alias("x"), F.col("Y").alias("y"), F.col("STATE").alias("state"),
                      F.col("STATUS").alias("status"), F.col("BEDS").alias("beds"),
                      F.lit(None).cast("timestamp").alias("revised_at"))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV export with a header row, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


# Time layouts of exported incident history: the ISO-like text of the live feed,
# and the month/day/year clock with AM/PM of older exports.
US_CLOCK_PATTERN = "M/d/yyyy h:mm a"


def typed_incidents(raw: DataFrame) -> DataFrame:
    """Rows of an incident export in the parsed-incident layout.

    Start_Time may be ``YYYY-MM-DD hh:mm:ss[.fffffffff]`` (or with ``T``/``Z``)
    or ``MM/DD/YYYY h:mm AM``; both are read as UTC. Empty cells are NULL and a
    non-integer severity is NULL.
    """
    text = F.trim(F.col("Start_Time"))
    us = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(US_CLOCK_PATTERN + " XXX"))
    sev = F.col("Severity")
    return raw.select(
        F.col("ID"),
        F.when(sev.rlike(r"^-?[0-9]+$"), sev.try_cast("int")).alias("Severity"),
        F.coalesce(parse_utc_text(text), us).alias("Start_Time"),
        "Start_Lat", "Start_Lng", "Description")


def read_incident_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Incident history exported as CSV files, as :func:`typed_incidents` gives it.

    ``line_breaks`` allows them inside quoted fields; Spark then reads each file in one task.
    """
    return typed_incidents(spark.read.schema(INCIDENT_CSV).option("header", True).option("escape", '"')
                           .option("multiLine", line_breaks).csv(path))


def incidents_from_lines(lines: DataFrame) -> DataFrame:
    """The same from the lines of exported files (line_no, line); line 1 of a file is its header."""
    layout = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in INCIDENT_CSV)
    return typed_incidents(lines.where("line_no > 1").select(F.from_csv("line", F.lit(layout), {"escape": '"'}).alias("r")).select("r.*"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """One scan of a database table; split into ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "ignore",
                     properties: dict[str, str] | None = None) -> None:
    """Write a table through JDBC; ``ignore`` creates it only when absent."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON document per line, UTF-8, non-ASCII characters unescaped."""
    df.write.mode("overwrite").option("encoding", "UTF-8").option("ignoreNullFields", False).json(path)


def write_text(df: DataFrame, column: str, path: str) -> None:
    """One text value per line (e.g. pre-rendered JSON documents)."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
