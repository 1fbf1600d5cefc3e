"""From raw documents to encoded training text.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last adds piece ids and the text decoded from them. ``run`` writes
each stage's result as a table in the shared folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm import exact_dedup, language, mixing, near_dedup, pieces
from sirenflow.llm.queries import SOURCE_WEIGHTS
from sirenflow.llm.tables import written


#: Probability that the likeliest language of a text must have; below it, the text is in none that is known. Texts of one short word reach about 0.5.
LEAST_SCORE = 0.4


def apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns renamed so that they can't clash with those that a stage adds, and the new name of each."""
    names = {name: f"column_{n}" for n, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Give rows without an id, and all but one of different texts that share an id, an id made from the text.

    New ids are above 2 ** 62, so that of equal texts the one with a given id stays.
    """
    own, names = apart(docs)
    doc_id, text = names["doc_id"], names["text"]
    made_id = F.xxhash64(doc_id, text).bitwiseAND(F.lit(2 ** 62 - 1)).bitwiseOR(F.lit(2 ** 62))
    own = own.withColumn(doc_id, F.coalesce(doc_id, made_id))
    text_hash = F.xxhash64(text)
    shared = written(own.groupBy(F.col(doc_id).alias("shared_id")).agg(F.min(text_hash).alias("first_hash"), F.max(text_hash).alias("last_hash"))
                     .where("first_hash <> last_hash"), "shared-ids")
    keeps = F.col("first_hash").isNull() | (F.col("first_hash") == text_hash)
    return (own.join(shared, F.col(doc_id) == F.col("shared_id"), "left")
            .withColumn(doc_id, F.when(keeps, F.col(doc_id)).otherwise(made_id)).select(*names.values()).toDF(*names))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language: those without a letter, and those that no language fits better than several others.

    If no document is labelled, no language can be told, and all documents with a letter stay.
    The later stages tell documents apart by id, so each text gets one of its own here.
    """
    own, names = apart(with_own_ids(docs))
    judged = language.identify_languages(own, F.lit(True), id_col=names["doc_id"], text_col=names["text"], lang_col=names["lang"])
    can_tell = bool(docs.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}")).take(1))
    known = F.col("score") >= LEAST_SCORE if can_tell else F.col(names["text"]).rlike(r"\p{L}")
    return judged.where(known).select(*names.values()).toDF(*names)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts; repeated rows go."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 0.8 similarity of five-word shingles."""
    kept = near_dedup.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that each source comes near its target number of words."""
    passes = F.ceil(F.col("taken") / F.col("size")).cast("int")
    taken = mixing.mix_sources(docs, SOURCE_WEIGHTS, share=1.5, most=2).where("taken > 0").select(F.col("doc_id").alias("taken_id"), passes.alias("passes"))
    own, names = apart(docs)
    repeated = own.join(taken, F.col(names["doc_id"]) == F.col("taken_id")).withColumn("pass", F.explode(F.sequence(F.lit(1), "passes")))
    return repeated.select(*names.values()).toDF(*names)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text, and the text decoded from them."""
    return pieces.decode_ids(pieces.encode_texts(docs))


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
