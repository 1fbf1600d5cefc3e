"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["hospital_registry", "incident_feed", "incident_closures", "icu_changes", "er_reports",
          "ambulance_fixes", "osm_nodes", "osm_ways", "osm_relations", "traffic_speeds", "incident_csv"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bytes):
        return v.hex()
    if isinstance(v, bytearray):
        return bytes(v).hex()
    return v


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return normalized_rows(rel)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return round(v, 2)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def assert_same(df, con, sql: str) -> None:
    cols = [f'"{c}"' for c in df.columns]
    got = sorted(spark_rows(df), key=lambda r: repr(_coarse(r)))
    want = sorted(duck_rows(con, sql, cols), key=lambda r: repr(_coarse(r)))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
