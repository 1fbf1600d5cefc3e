"""Exported incident history and the hospital table, on small rows made up for the test."""

from sirenflow.plans.facilities import gold_hospitals, write_gold_hospitals
from sirenflow.sources.files import incidents_from_lines, read_incident_csv

from .helpers import spark_rows

LINES = ["ID,Severity,Start_Time,Start_Lat,Start_Lng,Description", 'A-1,2,2022-11-05 14:21:49.000000000,39.5,-84.25,"Crash, ""two"" cars"',
         "A-2,,11/05/2022 2:21 PM,,,", "A-3,2.0,soon,1,2,x"]


def test_lines_and_files_give_the_same_incidents(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join(LINES))
    lines = spark.createDataFrame([(n, line) for n, line in enumerate(LINES, 1)], "line_no int, line string")
    found = incidents_from_lines(lines).selectExpr("ID", "Severity", "date_format(Start_Time, 'yyyy-MM-dd HH:mm:ss') AS at", "Start_Lat", "Start_Lng", "Description")
    assert sorted(map(tuple, found.collect())) == [
        ("A-1", 2, "2022-11-05 14:21:49", 39.5, -84.25, 'Crash, "two" cars'), ("A-2", None, "2022-11-05 14:21:00", None, None, None), ("A-3", None, None, 1.0, 2.0, "x")]
    assert spark_rows(read_incident_csv(spark, str(tmp_path))) == spark_rows(incidents_from_lines(lines))


def test_gold_hospitals_replaces_its_previous_version(spark, sf001, odd, tmp_path):
    spark.sql(f"CREATE DATABASE gold_test LOCATION '{tmp_path}/gold'")
    for folder in (odd, sf001):
        write_gold_hospitals(spark, folder, "gold_test.hospitals")
    assert spark_rows(spark.table("gold_test.hospitals")) == spark_rows(gold_hospitals(spark, sf001))
    spark.sql("DROP DATABASE gold_test CASCADE")
