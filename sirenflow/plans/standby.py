"""Where ambulances should wait: hospitals ranked by the incidents that they reach in time and no better post does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_path
from ..sources.tables import read_table
from . import facilities as fac
from . import routing
from .incidents import kept_incidents

REACH_S = 480.0


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked_by_new_cover(cover: DataFrame) -> DataFrame:
    """(post, added): the posts that a greedy choice takes one after another, and the weight that each adds.

    ``cover`` (place, weight, post) has a row for each place that a post covers. The greedy choice takes the post
    that adds the most, ties going to the smaller number, until none adds anything; that is the order of the
    result by ``added``. Posts that no other post with a common place beats can be taken at once: what they
    add can't change before their turn. So there are a few rounds, not one for each post.
    """
    taken = []
    cover = _written(cover.where("weight > 0"), "cover")
    while not cover.isEmpty():
        gains = cover.groupBy(F.col("post").alias("gaining")).agg(F.sum("weight").alias("added"))
        rated = cover.join(gains, F.col("post") == F.col("gaining")).select("place", "post", "added")
        best = rated.groupBy(F.col("place").alias("best_place")).agg(F.max(F.struct("added", -F.col("post"))).alias("best"))
        chosen = _written(rated.join(best, F.col("place") == F.col("best_place")).groupBy("post", "added")
                          .agg(F.bool_and(F.col("best.col2") == -F.col("post")).alias("unbeaten")).where("unbeaten").select("post", "added"), "posts")
        taken.append(chosen)
        covered = cover.join(chosen.select("post"), "post", "left_semi").select("place").distinct()
        cover = _written(cover.join(covered, "place", "left_anti"), "cover")
    result = cover.select("post", F.col("weight").alias("added"))  # no rows
    for chosen in taken:
        result = result.unionByName(chosen)
    return result


def standby_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals as waiting posts, those first that reach the most incidents within eight minutes that no earlier one reaches."""
    nodes, edges = read_table(spark, folder, "osm_nodes"), routing.load_edges(spark, folder)
    # The search runs towards its targets. Ambulances leave the posts, so all roads are turned round.
    turned = edges.select(F.col("to_node").alias("from_node"), F.col("from_node").alias("to_node"), "duration_s", "length_m")
    moves = _written(routing.search_moves(turned, nodes), "turned-moves")
    ends = moves.select(F.col("src").alias("from_node"), F.col("dst").alias("to_node"))
    cubes = routing.node_cubes(_written(routing.road_nodes(ends, nodes), "road-nodes"), routing.SNAP_RADIUS_M)
    posts = routing.facility_nodes(fac.facility_preparation(spark, folder), cubes)
    reached = routing.drive_times(moves, posts, REACH_S)

    located = kept_incidents(spark, folder).where("Start_Lat IS NOT NULL AND Start_Lng IS NOT NULL")
    places = _written(routing.snap(located, "Start_Lat", "Start_Lng", cubes, routing.SNAP_RADIUS_M).where("node_id IS NOT NULL")
                      .groupBy("node_id").agg(F.count("*").alias("weight")), "incident-nodes")
    total = places.agg(F.sum("weight")).first()[0]
    ranked = ranked_by_new_cover(reached.join(places, "node_id").select(F.col("node_id").alias("place"), "weight", F.col("facility_id").alias("post")))
    order = Window.orderBy(F.col("added").desc(), "post")  # one row a hospital
    return ranked.select(F.row_number().over(order).alias("rank"), F.col("post").alias("facility_id"), "added",
                         (F.sum("added").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.lit(total)).alias("covered_share"))
