"""Hospitals loaded from CSV lines that are made up for the test."""

import datetime as dt

from sirenflow.plans.facilities import facilities_from_csv

LINES = [
    (1, 1, "NAME,X,Y,STATE,STATUS,BEDS"),
    (1, 2, '"ST. ""MARY"", INC.",-73.9,40.7,NY,OPEN,90.0'),
    (2, 3, '"ST. ""MARY"", INC.",-73.90,40.7, ny ,CLOSED,600'),
    (1, 4, "GONE LATER,1,2,NY,OPEN,200"),
    (1, 5, "NO BEDS,1,2,NY,OPEN,-999.0"),
    (1, 6, "NOT A NUMBER,1,2,NY,OPEN,NaN"),
    (1, 7, ",x,2,,,50"),
    (2, 8, "NO BEDS NOW,1,2,NY,OPEN,"),
    (1, 9, "NO BEDS NOW,1,2,NY,OPEN,70"),
]


def load(spark, lines):
    rows = [(line_id, "h.csv", dt.datetime(2025, month, 1), line_id, line) for month, line_id, line in lines]
    return {r.name: r for r in facilities_from_csv(spark.createDataFrame(rows, "line_id long, file_name string, exported_at timestamp, line_no int, line string")).collect()}


def test_latest_line_of_each_facility(spark):
    found = load(spark, LINES)
    assert {n: (r.lon, r.lat, r.state, r.status, r.beds, r.icu_beds) for n, r in found.items()} == {
        'ST. "MARY", INC.': (-73.9, 40.7, " ny ", "CLOSED", 600.0, 90), "GONE LATER": (1.0, 2.0, "NY", "OPEN", 200.0, 20), None: (None, 2.0, None, None, 50.0, 2)}


def test_ids_depend_on_name_and_place_alone(spark):
    first, second = load(spark, LINES), load(spark, [(3, n + 20, line) for _, n, line in reversed(LINES[1:7])])
    assert {n: r.facility_id for n, r in first.items()} == {n: second[n].facility_id for n in first}
    assert len({r.facility_id for r in first.values()}) == 3
