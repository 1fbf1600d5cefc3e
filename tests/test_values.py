"""Values of jobs that only pass rows on or format them, worked out again in plain Python."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from sirenflow.plans import dispatch, facilities, incidents, roads, sources
from sirenflow.sources.schemas import DISPATCH, DISPATCH_COLUMNS
from sirenflow.sources.tables import read_table
from sirenflow.streaming import jobs

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def counted(df):
    """Rows of any type as text with how often each occurs."""
    return {r.row: r.n for r in df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")).groupBy("row").agg(F.count("*").alias("n")).collect()}


def records(spark, **columns):
    """One dispatch record made up for the test; other columns are NULL."""
    return spark.createDataFrame([tuple(columns.get(c) for c in DISPATCH_COLUMNS)], DISPATCH)


def test_alerts(spark):
    given = {"incident_id": "A-1", "severity": 3, "kafka_timestamp": NOON, "incident_description": " \n chest pain\u00a0", "target_hospital_name": "St. Mary",
             "target_hospital_lat": 1.0, "target_hospital_lon": 2.0, "available_icu_beds": 4, "travel_duration_seconds": 90.5}
    alert = lambda **changed: dispatch.alerts(records(spark, **{**given, **changed})).withColumn("eta_s", F.unix_seconds("eta") - int(NOON.timestamp())).collect()
    (row,) = alert()
    assert (row.incident_id, row.severity, row.target_hospital_name, row.condition) == ("A-1", 3, "St. Mary", "chest pain") and row.eta_s in (90, 91)
    assert all(part in row.message for part in ("A-1", "3", "St. Mary", "12:01:3"))
    (row,) = alert(travel_duration_seconds=-1.0, incident_id=None, target_hospital_name=None, incident_description=None)
    assert row.eta is None and row.condition is None and row.message
    assert alert(target_hospital_lat=None, target_hospital_lon=None, available_icu_beds=None, target_hospital_name=None) == []


def test_payloads_read_back_as_the_records_they_came_from(spark, folder):
    recs = dispatch.dispatch_backfill(spark, folder).select(DISPATCH_COLUMNS).persist()
    back = dispatch.payload(recs).select("key", F.from_json("value", DISPATCH, {"timeZone": "UTC"}).alias("r")).select("key", "r.*")
    # Times are sent with milliseconds.
    times = [f.name for f in DISPATCH if f.dataType.typeName() == "timestamp"]
    assert counted(back.drop("key")) == counted(recs.withColumns({c: F.date_trunc("millisecond", c) for c in times}))
    assert back.where("NOT key <=> incident_id").count() == 0


def test_facility_points(spark, folder):
    found = facilities.facility_points(spark, folder).collect()
    assert len(found) == facilities.facility_preparation(spark, folder).count()
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    for r in found:
        if r.lat is None or r.lon is None:
            assert (r.x, r.y, r.wkt) == (None,) * 3 and (r.z is None) == (r.lat is None)
            continue
        lat, lon = math.radians(r.lat), math.radians(r.lon)
        n = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
        want = (n * math.cos(lat) * math.cos(lon), n * math.cos(lat) * math.sin(lon), n * (1 - e2) * math.sin(lat))
        assert all(math.isclose(x, y, abs_tol=1e-6) for x, y in zip((r.x, r.y, r.z), want))
        assert r.wkt.startswith("POINT(") and tuple(map(float, r.wkt[6:-1].split(" "))) == (r.lon, r.lat)


def test_landed_messages_equal_the_topic(spark, folder, tmp_path):
    landed = jobs.bronze_landing(spark, folder)
    assert counted(landed.drop("landed_date")) == counted(read_table(spark, folder, "incident_feed"))
    assert landed.where("landed_date <> to_date(broker_time)").count() == 0


def test_landing_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    feed, source = read_table(spark, sf001, "incident_feed"), f"{tmp_path}/in"
    for part in (feed.where("msg_offset % 2 = 0"), feed.where("msg_offset % 2 = 1")):
        part.write.mode("append").parquet(source)
        stream = spark.readStream.schema(feed.schema).parquet(source)
        jobs._drain(jobs.start_bronze_landing(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint", available_now=True))
    assert counted(spark.read.parquet(f"{tmp_path}/table").select(feed.columns)) == counted(feed)
    assert all(name.startswith(("landed_date=", "_")) for name in os.listdir(f"{tmp_path}/table"))


def test_sources_in_one_layout(spark, folder):
    found = sources.silver_normalize(spark, folder)
    names = {"incident_id": "ID", "severity": "Severity", "start_time": "Start_Time", "lat": "Start_Lat", "lon": "Start_Lng", "description": "Description"}
    for source, rows in (("feed", incidents.parse_incidents(spark, folder)), ("csv_export", sources.incident_csv_scan(spark, folder))):
        assert counted(found.where(F.col("source") == source).drop("source")) == counted(rows.select(*[F.col(old).alias(new) for new, old in names.items()]))
    assert {r.source for r in found.select("source").distinct().collect()} == {"feed", "csv_export"}


def test_written_road_extract(spark, folder, tmp_path):
    roads.write_road_extract(spark, folder, str(tmp_path))
    tables = {"nodes": read_table(spark, folder, "osm_nodes"), "ways": read_table(spark, folder, "osm_ways").join(roads.drivable_ways(spark, folder).select("id"), "id", "left_semi"),
              "relations": read_table(spark, folder, "osm_relations").where("exists(tags, t -> t.k = 'type' AND t.v = 'restriction')")}
    for name, rows in tables.items():
        assert counted(spark.read.parquet(f"{tmp_path}/{name}")) == counted(rows)
