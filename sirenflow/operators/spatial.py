"""Spatial joins on earth-centred cubes.

Points get ECEF coordinates (see :mod:`sirenflow.functions.geo`). For a search
radius ``r`` every point is filed under the cube of side ``r`` that holds it,
and the searched side is copied to those of the 27 cubes around it that can hold
a point within ``r``: about 11, as all points lie on the ellipsoid. A pair within ``r``
then shares exactly one cube key, so the spatial join is an equi-join followed
by an exact distance filter: no cross join, no duplicate pairs, no special
case at the poles or the date line.

Two shapes are offered:

* :func:`radius_pairs` emits every pair within the radius (an exploded join;
  the pair count is the output size).
* :func:`nearest_within` gathers the searched side per cube into an array and
  ranks inside each probe row. It needs no shuffle of the probe side when the
  cube table is broadcast and no state on a stream, so the same code serves
  batch and Structured Streaming.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo

CUBE = ["_cx", "_cy", "_cz"]
OFFSETS = [-1, 0, 1]


def with_ecef(df: DataFrame, lat: str, lon: str, prefix: str = "_") -> DataFrame:
    x, y, z = geo.ecef(F.col(lat), F.col(lon))
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def with_cube(df: DataFrame, size_m: float, prefix: str = "_") -> DataFrame:
    """Add the cube key of the point already carrying ``<prefix>x/y/z``."""
    return df.withColumns({c: geo.cube(F.col(f"{prefix}{a}"), size_m).cast("long")
                           for c, a in zip(CUBE, "xyz")})


def with_neighbour_cubes(df: DataFrame, size_m: float, prefix: str = "_", radius_m: float | None = None) -> DataFrame:
    """One row per cube around each point (the searched side) that a point of the surface within ``radius_m`` (else ``size_m``) can lie in."""
    out = df
    for c, a in zip(CUBE, "xyz"):
        base = geo.cube(F.col(f"{prefix}{a}"), size_m).cast("long")
        out = out.withColumn(c, F.explode(F.array(*[base + F.lit(o) for o in OFFSETS])))
    return out.where(geo.cube_in_range([F.col(f"{prefix}{a}") for a in "xyz"], [F.col(c) for c in CUBE], size_m, radius_m))


def radius_pairs(probe: DataFrame, probe_lat: str, probe_lon: str,
                 target: DataFrame, target_lat: str, target_lon: str,
                 radius_m: float, distance_col: str = "distance_m", equal: tuple[str, ...] = ()) -> DataFrame:
    """Every (probe, target) pair at most ``radius_m`` apart, boundary included.

    Columns named in ``equal`` exist on both sides; only pairs with the same values in them count.
    Rows with a NULL coordinate on either side never match. Columns of both
    sides are kept (they must not clash) and ``distance_col`` is added.
    """
    p = with_cube(with_ecef(probe.where(F.col(probe_lat).isNotNull() & F.col(probe_lon).isNotNull()),
                            probe_lat, probe_lon, "_p"), radius_m, "_p")
    t = with_neighbour_cubes(
        with_ecef(target.where(F.col(target_lat).isNotNull() & F.col(target_lon).isNotNull()),
                  target_lat, target_lon, "_t"), radius_m, "_t")
    limit = geo.chord_for_arc(radius_m) * (1 + 1e-12)
    c = geo.chord(F.col("_px"), F.col("_py"), F.col("_pz"), F.col("_tx"), F.col("_ty"), F.col("_tz"))
    joined = p.join(t, on=[*equal, *CUBE], how="inner").where(c <= F.lit(limit))
    d = geo.arc_from_chord(c)
    return (joined.withColumn(distance_col, d).where(F.col(distance_col) <= F.lit(float(radius_m)))
            .drop(*CUBE, "_px", "_py", "_pz", "_tx", "_ty", "_tz"))


def cube_lists(target: DataFrame, lat: str, lon: str, size_m: float, payload: list[str], radius_m: float | None = None) -> DataFrame:
    """Cube key -> array of the targets within ``radius_m`` of it, by default the cube's side ``size_m``.

    Each element is ``struct(_x, _y, _z, <payload>...)``. Built once from the
    static side; its row count is at most 27 times the target count, and about 11 times on average,
    or about half of that in cubes twice as wide as the radius.
    """
    pts = with_ecef(target.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()), lat, lon, "_")
    item = F.struct(F.col("_x"), F.col("_y"), F.col("_z"), *[F.col(c) for c in payload])
    return (with_neighbour_cubes(pts, size_m, "_", radius_m)
            .groupBy(*CUBE).agg(F.collect_list(item).alias("_items")))


def nearest_within(probe: DataFrame, lat: str, lon: str, cubes: DataFrame, size_m: float,
                   radius_m: float, k: int | None, order: list[str], element: list[str],
                   out: str, broadcast_cubes: bool = False) -> DataFrame:
    """Add ``out``: the targets within ``radius_m`` of each probe row, nearest first.

    ``cubes`` comes from :func:`cube_lists` with the same ``size_m`` (which must
    be at least ``radius_m``) and no smaller radius. Ties in distance are ordered by the ``order``
    payload fields. At most ``k`` are kept (all when ``k`` is None). Each output
    element has the ``element`` fields plus ``distance_m``. Rows without a
    position or without a target in range get an empty array, never NULL.
    """
    assert size_m >= radius_m
    p = with_cube(with_ecef(probe, lat, lon, "_q"), size_m, "_q")
    if broadcast_cubes:
        joined = p.join(F.broadcast(cubes), on=CUBE, how="left")
    else:
        # Keys rebuilt by an expression make Spark shuffle both sides for the join, so it can split a
        # cube with very many probe rows even if ``cubes`` comes straight from an aggregate.
        # The hint keeps Spark from collecting the lists to broadcast them: it takes them for as small as the file of the points.
        right = cubes.select(*[(F.col(c) + 0).alias(f"_of{c}") for c in CUBE], "_items").hint("merge")
        joined = p.join(right, [F.col(c) == F.col(f"_of{c}") for c in CUBE], "left").drop(*[f"_of{c}" for c in CUBE])
    limit = geo.chord_for_arc(radius_m) * (1 + 1e-12)

    def scored(i: Column) -> Column:
        c = geo.chord(i["_x"], i["_y"], i["_z"], F.col("_qx"), F.col("_qy"), F.col("_qz"))
        return F.struct(c.alias("_c"), *[i[f].alias(f) for f in element])

    # Most targets of the cubes around are out of range along some axis, which is cheaper to tell than their distance.
    close = F.filter(F.coalesce(F.col("_items"), F.array()), lambda i: reduce(and_, [F.abs(i[f"_{a}"] - F.col(f"_q{a}")) <= F.lit(limit) for a in "xyz"]))
    near = F.filter(F.transform(close, scored),
                    lambda e: e["_c"] <= F.lit(limit))
    with_d = F.transform(near, lambda e: F.struct(
        geo.arc_from_chord(e["_c"]).alias("_d"), *[e[f].alias(f) for f in order],
        *[e[f].alias(f"_e_{f}") for f in element]))
    inside = F.filter(with_d, lambda e: e["_d"] <= F.lit(float(radius_m)))
    ranked = F.array_sort(inside)
    if k is not None:
        ranked = F.slice(ranked, 1, k)
    shaped = F.transform(ranked, lambda e: F.struct(*[e[f"_e_{f}"].alias(f) for f in element],
                                                     e["_d"].alias("distance_m")))
    return (joined.withColumn(out, shaped)
            .drop("_items", *CUBE, "_qx", "_qy", "_qz"))
