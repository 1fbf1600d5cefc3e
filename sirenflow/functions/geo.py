"""Positions and distances on the WGS84 ellipsoid.

A point is turned into earth-centred (ECEF) coordinates at height 0. The
straight-line chord between two such points is exact; it is turned into a
surface distance with the mean earth radius. For the ranges used here (metres
to a few hundred kilometres) this agrees with an ellipsoidal geodesic to well
under a millimetre at 10 km, and it needs only native arithmetic, so joins on
it stay inside whole-stage code generation.

Because a chord never exceeds its arc, every pair within ``r`` metres lies in
one of the 27 cubes of side ``r`` around a point; that is what the spatial
joins in :mod:`sirenflow.operators.spatial` rely on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (m), flattening, and first eccentricity squared.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
# IUGG mean earth radius (m), used to turn a chord into an arc.
MEAN_RADIUS = 6371008.8


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of (lat, lon) in degrees, at height 0."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1.0 - WGS84_E2) * F.sin(phi)
    return x, y, z


def chord(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    """Straight-line distance between two ECEF points."""
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2) + F.pow(z1 - z2, 2))


def arc_from_chord(c: Column) -> Column:
    """Surface distance in metres for a chord length in metres."""
    return F.lit(2.0 * MEAN_RADIUS) * F.asin(F.least(c / F.lit(2.0 * MEAN_RADIUS), F.lit(1.0)))


def chord_for_arc(metres: float) -> float:
    """The chord length of a surface distance; a cheap pre-filter threshold."""
    return 2.0 * MEAN_RADIUS * math.sin(min(metres / (2.0 * MEAN_RADIUS), math.pi / 2))


def distance_xyz(x1, y1, z1, x2, y2, z2) -> Column:
    """Geodesic distance in metres between two ECEF points."""
    return arc_from_chord(chord(x1, y1, z1, x2, y2, z2))


def geodesic_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic distance in metres between two (lat, lon) points in degrees."""
    return distance_xyz(*ecef(lat1, lon1), *ecef(lat2, lon2))


def cube(v: Column, size_m: float) -> Column:
    """Index of the cube of side ``size_m`` holding one ECEF coordinate."""
    return F.floor(v / F.lit(float(size_m)))


def cube_in_range(point: list[Column], index: list[Column], size_m: float, radius_m: float | None = None) -> Column:
    """Whether the cube ``index`` of side ``size_m`` can hold a point of the ellipsoid within ``radius_m`` (at most and by default ``size_m``) of ``point``.

    The surface never rises above the tangent plane at ``point``, and at a distance d it lies at most
    d * d / (2 * the least radius of curvature) below it.
    """
    slack = 1e-6 * size_m + 1e-3
    centre = [(i + 0.5) * F.lit(float(size_m)) - p for p, i in zip(point, index)]
    gaps = [F.greatest(F.abs(c) - size_m / 2, F.lit(0.0)) for c in centre]
    near = gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2] <= ((radius_m or size_m) + slack) ** 2
    up = [point[0], point[1], point[2] / (1.0 - WGS84_E2)]
    norm = F.sqrt(up[0] * up[0] + up[1] * up[1] + up[2] * up[2])
    height = (centre[0] * up[0] + centre[1] * up[1] + centre[2] * up[2]) / norm
    half = (F.abs(up[0]) + F.abs(up[1]) + F.abs(up[2])) / norm * (size_m / 2) + slack
    drop = 12.0 * size_m ** 2 / (2.0 * WGS84_A * (1.0 - WGS84_E2))
    return near & (height <= half) & (height >= -half - drop)


def coords_valid(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90], longitude in [-180, 180], both set, not both 0.

    Never NULL: a missing coordinate is simply invalid.
    """
    ok = (lat.isNotNull() & lon.isNotNull()
          & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
          & ~((lat == 0.0) & (lon == 0.0)))
    return F.coalesce(ok, F.lit(False))


def wkt_point(lon: Column, lat: Column) -> Column:
    """``POINT(lon lat)``; a double prints as the shortest text that reads back the same."""
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.concat(F.lit("POINT("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")")))
