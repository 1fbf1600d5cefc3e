"""Token ids of documents in a compressed columnar store.

The ids of consecutive documents form chunks. A chunk's ids are cut into blocks of
fixed size, each block is transposed into byte planes (all lowest bytes, then the
next, ...), and each plane is compressed with zstandard. A row of the store is one
chunk: its place, its documents with their lengths, and its planes. Spark commits
the rows, so a lost executor leaves no partial files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import slices

#: Ids in a block, and the number of ids after which a chunk ends with its document.
BLOCK_IDS, CHUNK_IDS = 65_536, 524_288
END_ID = 0
MARKS = ".,!?;:"
#: The character that stands for a space in a byte-level vocabulary.
SPACE_MARK = "\u0120"
#: Encoded words that a worker remembers; then it starts afresh.
REMEMBERED = 1_000_000
STORE_SCHEMA = "shard int, chunk int, first_doc long, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of each block of 32-bit ids, block after block."""
    pack = zstandard.ZstdCompressor(level=1).compress
    planes = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start:start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [pack(np.ascontiguousarray(block[:, i])) for i in range(4)]
    return planes


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`to_planes` packed."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), dtype=np.uint8) for p in planes[i:i + 4]], axis=1) for i in range(0, len(planes), 4)]
    return np.concatenate([np.ascontiguousarray(b).view("<u4").ravel() for b in blocks]) if blocks else np.empty(0, dtype="<u4")


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as little-endian 32-bit numbers.

    A byte-level tokenizer never joins letters across a single space, so words are
    encoded once and remembered for as long as the worker lives. Texts where white
    space meets a space go through the tokenizer whole, as do those that contain a
    special token.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    #: Ids of each word with the space before it; None where white space must be seen in context.
    known: dict[str, bytes | None] = {}

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    begins_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    begins_word[[i for token, i in tokenizer.get_vocab().items() if token[0] == SPACE_MARK]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it; one call takes many words, whose ids are told apart by their spaces."""
        found = []
        for start in range(0, len(words), 1_000):
            call = tokenizer.encode_batch_fast([[" " + w for w in words[start:start + 1_000]]], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(call[0].ids, dtype="<u4")
            packed, cuts = ids.tobytes(), (4 * np.append(np.flatnonzero(begins_word[ids]), len(ids))).tolist()
            found += [packed[a:b] for a, b in zip(cuts, cuts[1:])]
        return found

    def learn(words: set[str]) -> None:
        in_context = {w for w in words if not w or w[0].isspace() or w[-1].isspace()}
        known.update(dict.fromkeys(in_context))
        words -= in_context
        # A mark after a letter is a token of its own: "word," is "word" and ",".
        marked = {w for w in words if len(w) > 1 and w[-1] in MARKS and w[-2].isalpha()}
        plain = list((words - marked) | {w[:-1] for w in marked}.difference(known))
        known.update(zip(plain, encode_words(plain), strict=True))
        marks = dict(zip(MARKS, encode(list(MARKS))))
        known.update((w, known[w[:-1]] + marks[w[-1]]) for w in marked)

    def encode_all(texts: list[str]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
        cut = [t.split(" ") for t in texts]
        firsts = encode([words.pop(0) for words in cut])
        learn(set().union(*cut).difference(known))
        found = []
        for text, first, words in zip(texts, firsts, cut):
            try:
                ids = first + b"".join(map(known.__getitem__, words))
            except TypeError:
                ids = None
            if ids is None or text.partition(" ")[0][-1:].isspace() or any(s in text for s in special):
                ids = encode([text])[0]
            found.append(ids)
        return found

    return encode_all


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them as a store at ``path``, in ascending order of ids.

    Each document's ids end with END_ID; a null or empty text has that id alone. Rows
    with a null document id come first; rows that repeat an id are all written.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, chunk, first_id = text_encoder(tokenizer.value), TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        found: list[bytes] = []
        end = np.array([END_ID], dtype="<u4").tobytes()

        def row() -> pa.RecordBatch:
            lengths = [len(f) // 4 for f in found]
            values = [shard, chunk, doc_ids[0], first_id, sum(lengths), doc_ids, lengths, to_planes(np.frombuffer(b"".join(found), dtype="<u4"))]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=[f.split()[0] for f in STORE_SCHEMA.split(", ")])

        held = 0
        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode([t or "" for t in part["text"].to_pylist()])):
                    doc_ids.append(doc_id)
                    found.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= CHUNK_IDS:
                        yield row()
                        chunk, first_id, held, doc_ids, found = chunk + 1, first_id + held, 0, [], []
        if found:
            yield row()

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, STORE_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The store's chunks with ``start``: the number of ids in all chunks before, in order of documents."""
    chunks = spark.read.schema(STORE_SCHEMA).parquet(path)
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "of_shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (chunks.groupBy(F.col("shard").alias("of_shard")).agg(F.min_by("first_doc", "chunk").alias("first_doc"), F.sum("n_ids").alias("n"))
              .select("of_shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))
    return (chunks.join(F.broadcast(shards), F.col("shard") == F.col("of_shard"))
            .withColumn("start", F.col("shard_start") + F.col("first_id")).drop("of_shard", "shard_start"))


def token_checksums(chunks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from the planes of the chunks."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                ids = from_planes(batch["planes"][n].as_py())
                lengths = batch["lengths"][n].values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - length:end]) for end, length in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][n].values, pa.array(batch["start"][n].as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return chunks.select("start", "doc_ids", "lengths", "planes").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
