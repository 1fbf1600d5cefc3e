"""A mix of sources with target weights, dealt to output shards.

Each source's documents form one stream of words in a random but repeatable order, and
the mix reads the stream from its start, over again if the target is larger than the
source. The stream is cut into blocks. A splitting tree deals the blocks: each node
halves its shards and draws how many blocks of every source go left, like drawing
without replacement (multivariate hypergeometric). So each shard gets its exact quota
of blocks, which no other shard reads, in about the proportions of the whole mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

WORD = r"[^\x20\x09-\x0D]+"
#: Stretches that each source's order is cut into, so that no task orders a whole source.
STRETCHES = 4_096


def document_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(doc_id, source, size): the number of words split at ASCII white space; null texts have none."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """(source, source_size, place, target) for each source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words by weight. No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("limit_per_weight", "place")
    up_to_here = full_first.rowsBetween(Window.unboundedPreceding, 0)
    from_here = full_first.rowsBetween(0, Window.unboundedFollowing)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.array(*map(F.lit, weights))[F.col("place") % len(weights)].cast("double"))
               .withColumn("limit", F.col("source_size") * most).withColumn("limit_per_weight", F.col("limit") / F.col("weight")))
    # What a weight of 1 gets if this source and all with a higher limit per weight stay below their limits.
    level = (F.sum("source_size").over(Window.partitionBy()) * share - F.sum("limit").over(up_to_here) + F.col("limit")) / F.sum("weight").over(from_here)
    final = F.max(F.when(F.col("limit_per_weight") >= F.col("level"), F.col("level"))).over(Window.partitionBy())
    return sources.withColumn("level", level).select(
        "source", "source_size", "place", F.least("limit", F.coalesce(final * F.col("weight"), F.col("limit"))).alias("target"))


def _normal(*parts: Column) -> Column:
    """A repeatable standard normal number for the given values."""
    uniform = [(F.pmod(F.xxhash64(*parts, F.lit(n)), F.lit(2 ** 40)) + 0.5) / 2 ** 40 for n in (1, 2)]
    return F.sqrt(-2 * F.log(uniform[0])) * F.cos(6.283185307179586 * uniform[1])


def shard_quotas(targets: DataFrame, levels: int, block: int, seed: int) -> DataFrame:
    """(place, shards): for each source the word ranges of its stream that the 2 ** levels shards read."""
    blocks = F.ceil(F.col("target") / block).cast("long")
    nodes = targets.agg(F.sort_array(F.collect_list(F.struct("place", blocks.alias("blocks")))).alias("quota")).withColumn("node", F.lit(1).cast("long"))
    for _ in range(levels):
        total = F.aggregate("quota", F.lit(0).cast("long"), lambda sum_, q: sum_ + q.blocks)

        def draw(state: Column, q: Column) -> Column:
            """Blocks of this source among the ``left`` drawn from ``rest``: normal approximation, inside the exact bounds."""
            mean = state.left * q.blocks / F.greatest(state.rest, F.lit(1))
            spread = F.sqrt(mean * (1 - q.blocks / F.greatest(state.rest, F.lit(1))) * (state.rest - state.left) / F.greatest(state.rest - 1, F.lit(1)))
            drawn = F.round(mean + spread * _normal(F.col("node"), q.place, F.lit(seed))).cast("long")
            drawn = F.least(F.greatest(drawn, F.lit(0).cast("long"), state.left - state.rest + q.blocks), q.blocks, state.left)
            return F.struct((state.left - drawn).alias("left"), (state.rest - q.blocks).alias("rest"), F.concat(state.drawn, F.array(drawn)).alias("drawn"))

        start = F.struct(F.floor(F.col("total") / 2).cast("long").alias("left"), F.col("total").alias("rest"), F.array().cast("array<bigint>").alias("drawn"))
        nodes = nodes.withColumn("total", total).withColumn("drawn", F.aggregate("quota", start, draw, lambda state: state.drawn))
        left = F.zip_with("quota", "drawn", lambda q, d: F.struct(q.place.alias("place"), d.alias("blocks")))
        right = F.zip_with("quota", "drawn", lambda q, d: F.struct(q.place.alias("place"), (q.blocks - d).alias("blocks")))
        nodes = nodes.select(F.explode(F.array(F.struct((F.col("node") * 2).alias("node"), left.alias("quota")),
                                               F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quota")))).alias("half")).select("half.*")
    quotas = nodes.select((F.col("node") - 2 ** levels).cast("int").alias("shard"), F.inline("quota"))
    end = F.sum("blocks").over(Window.partitionBy("place").orderBy("shard")) * block
    return (quotas.withColumn("end", end).withColumn("start", end - F.col("blocks") * block)
            .groupBy("place").agg(F.sort_array(F.collect_list(F.struct("shard", "start", "end"))).alias("shards")))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, levels: int = 4, block: int = 1_000,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, taken, draws and place_in_shard.

    ``draws`` lists what the mix takes of the document as (shard, first_word, n_words), and
    ``taken`` is its number of words, repeats counted; the taken words of a source add up
    to its target, rounded. ``most`` is at most 2. To shuffle a shard, sort its
    documents by place_in_shard. Reruns give the same mix; an empty table gives no rows.
    """
    sizes = written(document_sizes(docs, id_col, source_col, text_col), "sizes")
    targets = written(source_targets(sizes, weights, share, most), "targets")
    plan = written(targets.join(shard_quotas(targets, levels, block, seed), "place"), "plan")
    sizes = sizes.withColumn("stretch", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(STRETCHES)))
    stretches = sizes.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    by_source = Window.partitionBy("source").orderBy("stretch")
    stretches = stretches.select(F.col("source").alias("of_source"), F.col("stretch").alias("of_stretch"),
                                 (F.sum("words").over(by_source) - F.col("words")).alias("stretch_start"))
    inside = Window.partitionBy("source", "stretch").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (sizes.withColumn("before", F.sum("size").over(inside) - F.col("size"))
              .join(stretches, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("stretch") == F.col("of_stretch")))
              .withColumn("first", F.col("stretch_start") + F.col("before")).select("doc_id", "source", "size", "first"))
    plan = plan.withColumnRenamed("source", "of_source")

    def drawn(first: Column) -> Column:
        """What the shards read of a document whose words begin at ``first`` in the stream."""
        def part(s: Column) -> Column:
            start = F.greatest(first, s.start)
            end = F.least(first + F.col("size"), s.end, F.round("target").cast("long"))
            return F.struct(s.shard.alias("shard"), (start - first).alias("first_word"), (end - start).alias("n_words"))
        return F.filter(F.transform("shards", part), lambda d: d.n_words > 0)

    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("draws", F.concat(drawn(F.col("first")), drawn(F.col("first") + F.col("source_size"))))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.aggregate("draws", F.lit(0).cast("long"), lambda sum_, d: sum_ + d.n_words).alias("taken"), "draws",
                    F.xxhash64("doc_id", F.lit(seed + 2)).alias("place_in_shard")))
