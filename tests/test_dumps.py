"""Hospitals from the text dump of their table: escapes, numbers and points, against plain Python."""

import math
import struct

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenflow.functions.wkb import double_from_hex, point_from_ewkb
from sirenflow.plans.sources import served_hospitals
from sirenflow.sources.dumps import rows_from_dump


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def test_doubles_from_their_bits(spark):
    numbers = [0.0, -0.0, 1.0, -1.0, 0.1, -73.98765432101, 5e-324, -2.2250738585072014e-308, 2.225073858507201e-308, 1.7976931348623157e308, math.inf, -math.inf, math.nan, 1 / 3, 2**53 + 2.0]
    rows = spark.createDataFrame([(n, struct.pack(">d", x).hex()) for n, x in enumerate(numbers)], "n int, bits string")
    for row in rows.select("n", double_from_hex(F.col("bits")).alias("x")).collect():
        assert same(row.x, numbers[row.n]) and math.copysign(1, row.x) == math.copysign(1, numbers[row.n]) or math.isnan(row.x)


def ewkb(x, y, order="<", srid=4326, kind=1, more=()):
    flags = (0x20000000 if srid else 0) | (0x80000000 if more else 0)
    return (struct.pack("B", order == "<") + struct.pack(order + "I", kind | flags) + (struct.pack(order + "I", srid) if srid else b"")
            + struct.pack(f"{order}{2 + len(more)}d", x, y, *more)).hex()


def test_points_of_both_byte_orders(spark):
    cases = {ewkb(-73.5, 40.25): (-73.5, 40.25), ewkb(-73.5, 40.25, ">").upper(): (-73.5, 40.25), ewkb(1.5, -2.5, srid=0): (1.5, -2.5), ewkb(1.5, 2.5, ">", more=(9.0,)): (1.5, 2.5),
             ewkb(math.nan, math.nan): (math.nan, math.nan), ewkb(1.0, 2.0, kind=2): None, ewkb(1.0, 2.0)[:-2]: None, "": None, "01": None, "POINT(1 2)": None, "zz" + ewkb(1.0, 2.0)[2:]: None}
    rows = spark.createDataFrame([(text,) for text in [*cases, None]], "geom string").select("geom", point_from_ewkb(F.col("geom")).alias("p")).collect()
    for row in rows:
        want = cases.get(row.geom)
        assert row.p is None if want is None else all(map(same, row.p, want)), row.geom


def test_escapes_and_missing_fields(spark):
    #: Lines made up for the test, with every escape and with too few and too many fields.
    lines = [r"a\tb\nc\\d", r"\\N", r"\N", "", r"\\t", r"\\\t", r"\\\\n", " Ünï ", r"x\\"]
    want = ["a\tb\nc\\d", "\\N", None, "", "\\t", "\\\t", "\\\\n", " Ünï ", "x\\"]
    schema = StructType.fromDDL("name string, beds double")
    rows = spark.createDataFrame([(n, f"{text}\tNaN\tmore") for n, text in enumerate(lines)] + [(90, "alone"), (91, None), (92, "x\tmany"), (93, "x\t-999")], "line_id long, line string")
    found = {r.line_id: (r.name, r.beds) for r in rows_from_dump(rows, schema).collect()}
    assert [found[n][0] for n in range(len(lines))] == want and all(math.isnan(found[n][1]) for n in range(len(lines)))
    assert [found[n] for n in (90, 91, 92, 93)] == [("alone", None), (None, None), ("x", None), ("x", -999.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_served_hospitals(spark, folder, request):
    folder = request.getfixturevalue(folder)
    found = {r.line_id: r for r in served_hospitals(spark, folder).collect()}
    lines = duckdb.sql(f"SELECT line_id, line FROM '{folder}/hospital_dump.parquet'").fetchall()
    assert len(found) == len(lines)
    for line_id, line in lines:
        escapes = {"\\t": "\t", "\\n": "\n", "\\\\": "\\"}
        name, *numbers, geom = [None if f == r"\N" else f for f in line.split("\t")]
        state, status = numbers.pop(2), numbers.pop(2)
        unescape = lambda text: text and "".join(escapes.get(text[i:i + 2], text[i]) for i in range(len(text)) if not _inside_escape(text, i))
        point = struct.unpack("<dd", bytes.fromhex(geom)[9:]) if geom else (None, None)
        want = (unescape(name), *(None if n is None else float(n) for n in numbers[:2]), unescape(state), unescape(status), *(None if n is None else float(n) for n in numbers[2:]), *point)
        assert all(map(same, tuple(found[line_id])[1:], want))


def _inside_escape(text, i):
    """Whether the character at i is the second one of an escape: an odd number of backslashes before it starts one."""
    return (len(text[:i]) - len(text[:i].rstrip("\\"))) % 2 == 1
