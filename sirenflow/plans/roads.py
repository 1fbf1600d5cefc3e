"""Road map preparation: drivable ways, turn restrictions, coordinates and GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import geo
from ..functions.roads import ROAD_PROPERTY_DEFAULTS, is_drivable, tag
from ..sources.files import write_json_lines, write_text
from ..sources.tables import read_table


def drivable(ways: DataFrame, allowed: list[str] | None = None, rejected: list[str] | None = None) -> DataFrame:
    """Ways whose exact ``highway`` tag is a drivable class (all columns kept)."""
    return ways.where(is_drivable(tag(F.col("tags"), "highway"), allowed, rejected))


def restriction_relations(relations: DataFrame) -> DataFrame:
    """Relations whose ``type`` tag is exactly ``restriction``."""
    return relations.where(F.coalesce(tag(F.col("tags"), "type") == "restriction", F.lit(False)))


def drivable_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Ways a car may use, with their highway class and node references."""
    ways = drivable(read_table(spark, folder, "osm_ways"))
    return ways.select("id", tag(F.col("tags"), "highway").alias("highway"), "node_ids")


def road_extract_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(nodes, ways, relations) kept by the road filter, with all their columns."""
    nodes = read_table(spark, folder, "osm_nodes")
    ways = drivable(read_table(spark, folder, "osm_ways"))
    rels = restriction_relations(read_table(spark, folder, "osm_relations"))
    return nodes, ways, rels


def road_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Which entities the road filter keeps: every node, drivable ways, turn restrictions."""
    nodes, ways, rels = road_extract_tables(spark, folder)
    return (nodes.select(F.lit("node").alias("entity"), "id")
            .unionByName(ways.select(F.lit("way").alias("entity"), "id"))
            .unionByName(rels.select(F.lit("relation").alias("entity"), "id")))


def write_road_extract(spark: SparkSession, folder: str, out: str) -> None:
    """Write kept nodes, ways and relations as three Parquet outputs under ``out``."""
    nodes, ways, rels = road_extract_tables(spark, folder)
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    ways.write.mode("overwrite").parquet(f"{out}/ways")
    rels.write.mode("overwrite").parquet(f"{out}/relations")


def flatten_restrictions(rels: DataFrame) -> DataFrame:
    def first_ref(kind: str, role: str):
        return F.get(F.filter(F.col("members"), lambda m: (m["type"] == kind) & (m["role"] == role)), 0)["ref"]
    return rels.select("id", tag(F.col("tags"), "restriction").alias("restriction"),
                       first_ref("way", "from").alias("from_way"),
                       first_ref("node", "via").alias("via_node"),
                       first_ref("way", "to").alias("to_way"))


def turn_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """Turn restrictions as (restriction, from_way, via_node, to_way)."""
    return flatten_restrictions(restriction_relations(read_table(spark, folder, "osm_relations")))


def way_points(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per node reference of each way, with the node's position (NULL if missing).

    The ways are exploded and joined to the nodes on node id (a shuffle join;
    the node table grows with the map, so it is not broadcast).
    """
    refs = ways.select(F.col("id").alias("way_id"), F.posexplode("node_ids").alias("pos", "node_id"))
    pos = nodes.select(F.col("id").alias("node_id"), "lat", "lon")
    return refs.join(pos, on="node_id", how="left").select("way_id", F.col("pos").cast("int").alias("pos"),
                                                          "node_id", "lat", "lon")


def way_node_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each drivable way's ordered node references resolved to coordinates."""
    return way_points(drivable(read_table(spark, folder, "osm_ways")), read_table(spark, folder, "osm_nodes"))


def way_lines(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Complete ways only: (way_id, points, coordinates) with [lon, lat] per reference in order.

    A way with any missing node is dropped whole. Points are gathered per way
    and put back in order by position, so the order survives any repartition.
    """
    pts = way_points(ways, nodes)
    grouped = pts.groupBy("way_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("lat").alias("located"),
        F.array_sort(F.collect_list(F.struct("pos", "lon", "lat"))).alias("p"))
    return (grouped.where(F.col("n") == F.col("located"))
            .select("way_id", F.col("n").cast("int").alias("points"),
                    F.transform("p", lambda e: F.array(e["lon"], e["lat"])).alias("coordinates")))


def complete_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Drivable ways whose every node has a location, with their reference count."""
    lines = way_lines(drivable(read_table(spark, folder, "osm_ways")), read_table(spark, folder, "osm_nodes"))
    return lines.select(F.col("way_id").alias("id"), "points")


def way_linestrings(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete drivable way as its ordered [lon, lat] pairs."""
    lines = way_lines(drivable(read_table(spark, folder, "osm_ways")), read_table(spark, folder, "osm_nodes"))
    return lines.select("way_id", "coordinates")


def road_properties(tags) -> F.Column:
    props = [F.coalesce(tag(tags, k), F.lit(d)).alias(k) for k, d in ROAD_PROPERTY_DEFAULTS.items()]
    return props


def features(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """One GeoJSON LineString feature per complete way."""
    lines = way_lines(ways, nodes)
    props = ways.select(F.col("id").alias("way_id"), F.struct(
        F.concat(F.lit("way/"), F.col("id").cast("string")).alias("@id"),
        *road_properties(F.col("tags"))).alias("properties"))
    return lines.join(props, on="way_id").select(
        "way_id", F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), F.col("coordinates")).alias("geometry"),
        "properties")


def road_geojson_export(spark: SparkSession, folder: str) -> DataFrame:
    """GeoJSON features of the kept roads."""
    return features(drivable(read_table(spark, folder, "osm_ways")), read_table(spark, folder, "osm_nodes"))


def tiles(feats: DataFrame) -> DataFrame:
    """One FeatureCollection per one-degree tile of each feature's first point."""
    first = F.col("geometry.coordinates")[0]
    feature_json = F.to_json(F.struct("type", "geometry", "properties"))
    keyed = feats.select(F.floor(first[0]).cast("int").alias("tile_lon"), F.floor(first[1]).cast("int").alias("tile_lat"),
                         "way_id", feature_json.alias("f"))
    grouped = keyed.groupBy("tile_lon", "tile_lat").agg(
        F.count(F.lit(1)).alias("features"),
        F.array_sort(F.collect_list(F.struct("way_id", "f"))).alias("items"))
    body = F.concat(F.lit('{"type":"FeatureCollection","features":['),
                    F.array_join(F.transform("items", lambda e: e["f"]), ","), F.lit("]}"))
    return grouped.select("tile_lon", "tile_lat", "features",
                          F.transform("items", lambda e: e["way_id"]).alias("way_ids"), body.alias("collection"))


def feature_collection_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Road features grouped into one FeatureCollection per one-degree tile."""
    return tiles(road_geojson_export(spark, folder))


def road_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of exported road features."""
    return road_geojson_export(spark, folder).agg(F.count(F.lit(1)).alias("roads"))


def export_geojson(spark: SparkSession, folder: str, out: str) -> None:
    """Write one feature per line (``out/features``) and one collection per tile (``out/tiles``)."""
    feats = road_geojson_export(spark, folder)
    write_json_lines(feats.select("type", "geometry", "properties"), f"{out}/features")
    write_text(tiles(feats), "collection", f"{out}/tiles")


def segment_lengths(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """(way_id, pos, a, b, length_m) for consecutive references with both nodes present."""
    w = Window.partitionBy("way_id").orderBy("pos")
    pts = way_points(ways, nodes)
    seg = pts.select("way_id", "pos", F.col("node_id").alias("a"), F.col("lat").alias("lat_a"),
                     F.col("lon").alias("lon_a"), F.lead("node_id").over(w).alias("b"),
                     F.lead("lat").over(w).alias("lat_b"), F.lead("lon").over(w).alias("lon_b"))
    seg = seg.where(F.col("b").isNotNull() & F.col("lat_a").isNotNull() & F.col("lat_b").isNotNull())
    return seg.select("way_id", "pos", "a", "b",
                      geo.geodesic_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")).alias("length_m"))


def road_length_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Number of drivable ways and their total length (km) per highway class."""
    ways = drivable(read_table(spark, folder, "osm_ways"))
    seg = segment_lengths(ways, read_table(spark, folder, "osm_nodes"))
    per_way = seg.groupBy("way_id").agg(F.sum("length_m").alias("m"))
    cls = ways.select(F.col("id").alias("way_id"), tag(F.col("tags"), "highway").alias("highway"))
    return (cls.join(per_way, "way_id", "left").groupBy("highway")
            .agg(F.count(F.lit(1)).alias("ways"), (F.coalesce(F.sum("m"), F.lit(0.0)) / 1000.0).alias("length_km")))


def restriction_checks(restrictions: DataFrame, ways: DataFrame) -> DataFrame:
    w = ways.select(F.col("id").alias("way"), "node_ids")
    f = w.select(F.col("way").alias("from_way"), F.col("node_ids").alias("from_nodes"))
    t = w.select(F.col("way").alias("to_way"), F.col("node_ids").alias("to_nodes"))
    j = restrictions.join(f, "from_way", "left").join(t, "to_way", "left")
    status = (F.when(F.col("from_way").isNull() | F.col("via_node").isNull() | F.col("to_way").isNull(), "incomplete")
              .when(F.col("from_nodes").isNull(), "missing_from_way")
              .when(F.col("to_nodes").isNull(), "missing_to_way")
              .when(~F.array_contains("from_nodes", F.col("via_node")), "via_not_on_from")
              .when(~F.array_contains("to_nodes", F.col("via_node")), "via_not_on_to")
              .otherwise("ok"))
    return j.select("id", "restriction", status.alias("status"))


def restriction_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each turn restriction checked against the drivable ways it names."""
    return restriction_checks(turn_restrictions(spark, folder), drivable(read_table(spark, folder, "osm_ways")))


# ---------------------------------------------------------------- SQL statements of the expected results

DRIVABLE_WAYS_SQL = """
SELECT id, list_filter(tags, lambda t: t.k = 'highway')[1].v AS highway, node_ids FROM osm_ways
WHERE list_filter(tags, lambda t: t.k = 'highway')[1].v IN ('motorway', 'trunk', 'primary', 'secondary', 'tertiary',
  'residential', 'motorway_link', 'trunk_link', 'primary_link', 'secondary_link', 'tertiary_link', 'unclassified')
"""

TURN_RESTRICTIONS_SQL = """
SELECT id, list_filter(tags, lambda t: t.k = 'restriction')[1].v AS restriction,
       list_filter(members, lambda m: m.type = 'way' AND m.role = 'from')[1].ref AS from_way,
       list_filter(members, lambda m: m.type = 'node' AND m.role = 'via')[1].ref AS via_node,
       list_filter(members, lambda m: m.type = 'way' AND m.role = 'to')[1].ref AS to_way
FROM osm_relations WHERE list_filter(tags, lambda t: t.k = 'type')[1].v = 'restriction'
"""

WAY_NODE_JOIN_SQL = f"""
SELECT w.id AS way_id, CAST(r.pos AS INTEGER) AS pos, r.node_id, n.lat, n.lon
FROM ({DRIVABLE_WAYS_SQL}) w,
     LATERAL (SELECT unnest(range(len(w.node_ids))) AS pos, unnest(w.node_ids) AS node_id) r
LEFT JOIN osm_nodes n ON n.id = r.node_id
"""

COMPLETE_WAYS_SQL = f"""
SELECT way_id AS id, CAST(count(*) AS INTEGER) AS points FROM ({WAY_NODE_JOIN_SQL})
GROUP BY way_id HAVING count(lat) = count(*)
"""

ROAD_COUNT_SQL = f"SELECT count(*) AS roads FROM ({COMPLETE_WAYS_SQL})"
