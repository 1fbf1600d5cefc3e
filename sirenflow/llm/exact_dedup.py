"""Exact duplicates by content hash, with the bytes compared inside each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Rows are grouped by the 128-bit hash of their text and, inside a hash, by the text
    itself, so a collision never joins different texts. Of each group the row with the
    ``smallest`` or ``largest`` id stays. A null text counts as empty; null ids are never
    kept unless a group has no other. Rows that repeat a kept id are all marked as kept.
    """
    content = F.coalesce(F.col(text_col), F.lit(""))
    choose = F.min if keep == "smallest" else F.max
    docs = docs.select(F.col(id_col).alias("doc_id"), content.alias("content"))
    # Copies merge before the shuffle, so a group of any size sends one row per task.
    groups = (docs.groupBy(F.md5("content").alias("hash"), "content")
              .agg(choose("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
              .select(F.sha2("content", 256).alias("sha256"), "keep_id", "group_size"))
    # A written table has no partitioning of its own: Spark can split the rows of a huge group in the join.
    groups = written(groups, "groups")
    return (docs.select("doc_id", F.sha2("content", 256).alias("text_sha256"))
            .join(groups, F.col("text_sha256") == F.col("sha256"), "left")
            .select("doc_id", F.when(F.col("sha256").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
