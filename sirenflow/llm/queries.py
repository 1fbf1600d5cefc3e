"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_path
from . import exact_dedup, filter_audit, language, mixing, near_dedup, neighbours, ngram_scores, pieces, placement, quality, token_store, url_filter
from .tables import written
from .text_counts import text_counts

#: Weights of the sources in the training mix, taken in turn.
SOURCE_WEIGHTS = [3, 1, 2]
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
#: When a document fails each filter: too short, repetitive, shouting, with symbols of code or markup, a copy of an earlier one.
DOCUMENT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
SHARDS = [f"shard-{n:03d}" for n in range(64)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold number for each document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the copy that stays for each: the one with the largest id."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of each document: one and a half times the corpus, no source more than twice."""
    return mixing.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS, share=1.5, most=2).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "draws")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with the allow or block rule that fits their URL best."""
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.85 or more between their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from a newly written token store."""
    path = new_path(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path)
    return token_store.token_checksums(token_store.read_tokens(spark, path))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model learned from nine tenths of the documents."""
    held_out = fold("doc_id", 10) == 0
    scores = ngram_scores.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each with its shard in a set of 64."""
    return placement.place_rows(_table(spark, folder, "documents"), SHARDS)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document, and the text decoded from them."""
    return pieces.decode_ids(pieces.encode_texts(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")).withColumnRenamed("decoded", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learned from two thirds of the labelled ones."""
    held_out = fold("doc_id", 3) == 1
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return language.identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source in every order, and the good and toxic documents among that."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", "source", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    counted = filter_audit.with_earlier_copy(written(text_counts(docs), "text-counts"))
    labels = _table(spark, folder, "labels").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = counted.join(labels, F.col("doc_id") == F.col("labelled_id"), "left")
    return filter_audit.audit_filters(labelled, F.col("source"), {name: F.expr(fails) for name, fails in DOCUMENT_FILTERS.items()},
                                      {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from two thirds of the labelled ones."""
    held_out = fold("doc_id", 3) == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(_table(spark, folder, "documents"), labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
