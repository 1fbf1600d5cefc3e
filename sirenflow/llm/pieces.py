"""SentencePiece encoding and decoding over a lattice of pieces.

The substrings of a word that are in the piece table are the edges of its lattice.
For a merge-ranked (BPE) vocabulary the best path follows from one pass over the
edges in rank order: an edge joins all that lies between its ends, unless an earlier
one has joined across one of them. The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .tables import schema_with
from .words import mix, places, slices

SPACE = "▁"
#: Words whose ids a worker remembers; then it starts afresh.
REMEMBERED = 800_000
WORDS = re.compile(r" *[^ \n]+|\n| +")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PieceTable:
    """A public vocabulary: pieces with their ids and merge ranks in the same order, and the ids of single bytes."""

    pieces: list[str]
    ids: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str | None = None) -> PieceTable:
        """Read a sentencepiece BPE model with byte fallback; by default the one in the folder TOKENIZER_DIR."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        every = range(model.vocab_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls([model.id_to_piece(i) for i in plain], np.array(plain, dtype=np.int32), np.array([-model.get_score(i) for i in plain]),
                   np.array([i for i in every if model.is_byte(i)], dtype=np.int32))

    @cached_property
    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of all beginnings of pieces, and the number of the piece that each one is, or -1."""
        found: dict[int, int] = {}
        for number, piece in enumerate(self.pieces):
            hashes = np.zeros(1, dtype=np.uint64)
            for n, code in enumerate(piece.encode("utf-32-le")[i:i + 4] for i in range(0, 4 * len(piece), 4)):
                hashes = extend(hashes, np.frombuffer(code, dtype=np.uint32))
                if n + 1 == len(piece):
                    found[int(hashes[0])] = number
                else:
                    found.setdefault(int(hashes[0]), -1)
        hashes = np.array(list(found), dtype=np.uint64)
        order = np.argsort(hashes)
        return hashes[order], np.array(list(found.values()))[order]

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """UTF-8 bytes of all ids one after another, and where each id's bytes start and how many they are."""
        spelled = dict(zip(self.ids.tolist(), [piece.replace(SPACE, " ").encode() for piece in self.pieces]))
        spelled |= {i: bytes([b]) for b, i in enumerate(self.byte_ids.tolist())}
        texts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        lengths = np.array([len(t) for t in texts])
        return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths

    @cached_property
    def word_ids(self) -> dict[str, bytes]:
        """Encoded words, remembered as long as the worker holds this table."""
        return {}


def extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings made longer by one character each."""
    return mix(hashes * FACTOR + codes + np.uint64(1))


class Lattice:
    """All pieces in many words: edges from ``start`` to ``end``, counted over the characters of all words.

    ``piece`` is the piece's number in the table. A character that is no piece has an edge with -1.
    """

    def __init__(self, words: list[str], table: PieceTable) -> None:
        hashes, numbers = table.prefixes
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        at, limit = np.arange(len(self.codes)), np.repeat(self.first + self.lengths, self.lengths)
        made, size, edges = np.zeros(len(at), dtype=np.uint64), 0, []
        while len(at):
            made, size = extend(made, self.codes[at + size]), size + 1
            place = places(made, hashes)
            piece = np.where(place < 0, -1, numbers[place])
            real = (piece >= 0) | (size == 1)
            edges.append((at[real], at[real] + size, piece[real]))
            longer = (place >= 0) & (at + size < limit)
            at, limit, made = at[longer], limit[longer], made[longer]
        self.start, self.end, self.piece = map(np.concatenate, zip(*edges)) if edges else np.zeros((3, 0), dtype=np.int64)


def encode_words(words: list[str], table: PieceTable) -> list[bytes]:
    """The ids of each word as 32-bit numbers: the edges of its lattice folded in rank order."""
    lattice = Lattice([w.replace(" ", SPACE) for w in words], table)
    size = len(lattice.codes)
    bounds, piece = np.ones(size + 1, dtype=bool), np.full(size, -1)
    single = lattice.end == lattice.start + 1
    piece[lattice.start[single]] = lattice.piece[single]
    start, end, number = lattice.start[~single], lattice.end[~single], lattice.piece[~single]
    owner = lattice.owner[start]
    order = np.lexsort((start, table.ranks[number], owner))
    turn = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    order = order[np.argsort(turn, kind="stable")]
    # Each turn takes the next edge of every word that has one.
    for edges in np.split(order, np.cumsum(np.bincount(turn))[:-1]) if len(order) else []:
        edges = edges[bounds[start[edges]] & bounds[end[edges]]]
        piece[start[edges]] = number[edges]
        inner = start[edges] + 1
        while len(inner):
            inside = inner < end[edges]
            edges, inner = edges[inside], inner[inside]
            bounds[inner] = False
            inner = inner + 1
    cuts = np.flatnonzero(bounds[:-1])
    ids, unknown = table.ids[piece[cuts]], np.flatnonzero(piece[cuts] < 0)
    counts = np.ones(len(cuts), dtype=np.int64)
    spelled = [chr(c).encode() for c in lattice.codes[cuts[unknown]].tolist()]
    counts[unknown] = [len(s) for s in spelled]
    ids = np.repeat(ids, counts)
    ids[np.repeat(piece[cuts] < 0, counts)] = table.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
    ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(cuts, np.append(lattice.first, size))] * 4
    packed = ids.astype(np.int32).tobytes()
    return [packed[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]


def encode_texts(docs: DataFrame, model_file: str | None = None, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``ids_col``; a null text has null ids, an empty one none.

    All other columns stay; a column that is named like ``ids_col`` is replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable.load(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value.word_ids
        for batch in batches:
            for part in slices(batch, text_col):
                texts = part[text_col].to_pylist()
                words = [WORDS.findall(" " + text) if text else [] for text in texts]
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*words).difference(known))
                known.update(zip(new, encode_words(new, table.value)))
                found = [b"".join(map(known.__getitem__, w)) for w in words]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)),
                                               mask=pa.array([text is None for text in texts]))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, ids_col])

    docs = docs.drop(ids_col)
    return docs.mapInArrow(encode, schema_with(docs, **{ids_col: "array<int>"}))


def spell(ids: pa.ListArray, table: PieceTable) -> pa.Array:
    """The text of each list of ids, without the space that encoding puts first; bytes that are no UTF-8 are replaced."""
    data, starts, lengths = table.spelling
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    flat = ids.flatten().to_numpy()
    starts, lengths = starts[flat], lengths[flat]
    first = ends[:-1][np.diff(ends) > 0]
    first = first[data[starts[first]] == ord(" ")]
    starts[first] += 1
    lengths[first] -= 1
    before = np.concatenate([[0], np.cumsum(lengths)])
    spelled = data[np.arange(before[-1]) + np.repeat(starts - before[:-1], lengths)]
    texts = pa.StringArray.from_buffers(len(ids), pa.py_buffer(before[ends].astype(np.int32)), pa.py_buffer(spelled))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([t.decode("utf-8", "replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def decode_ids(docs: DataFrame, model_file: str | None = None, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the piece ids stand for in ``text_col``; null ids give a null text.

    All other columns stay; a column that is named like ``text_col`` is replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable.load(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, ids_col):
                yield pa.RecordBatch.from_arrays([*part.columns, spell(part[ids_col], table.value)], names=[*part.schema.names, text_col])

    docs = docs.drop(text_col)
    return docs.mapInArrow(decode, schema_with(docs, **{text_col: "string"}))
