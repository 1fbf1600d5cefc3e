"""Counts of characters and words in Arrow text columns, by one pass of a byte transducer.

Each byte of UTF-8 text belongs to a class. The transducer has two states, between words
and inside a word; a word is a run of bytes without ASCII white space, its case counts.
The class of a byte alone decides the state after it, so the states of a whole batch are
known at once. Entering a word starts a span; the spans of each text go into a hash table
that compares their bytes, so different words never count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .tables import schema_with
from .words import WHITE_SPACE, mix, slices

CLASSES = ["space", "line", "capital", "small", "digit", "symbol", "mark", "lead", "inner"]
SPACE, LINE, CAPITAL, SMALL, DIGIT, SYMBOL, MARK, LEAD, INNER = range(len(CLASSES))
COUNTS = ["n_code_points", "n_words", "n_distinct", "n_lines", "n_capitals", "n_small", "n_digits", "n_symbols", "n_marks"]
#: Words up to this length are read eight bytes at a time for all texts together, longer ones one by one.
SHORT = 64


def _byte_classes() -> np.ndarray:
    classes = np.full(256, MARK, dtype=np.uint8)
    classes[list(WHITE_SPACE)] = SPACE
    classes[ord("\n")] = LINE
    classes[ord("A"):ord("Z") + 1] = CAPITAL
    classes[ord("a"):ord("z") + 1] = SMALL
    classes[ord("0"):ord("9") + 1] = DIGIT
    classes[list(b"#$%&*|")] = SYMBOL
    classes[0x80:0xC0] = INNER
    classes[0xC0:] = LEAD
    return classes


BYTE_CLASSES = _byte_classes()
#: The state after a byte of each class, whatever the state before: 1 inside a word, 0 between words.
NEXT_STATE = np.array([0, 0, 1, 1, 1, 1, 1, 1, 1], dtype=np.uint8)
#: Whether a word starts, by the state before a byte and the byte's class.
STARTS_WORD = np.array([NEXT_STATE == 1, np.zeros(len(CLASSES), dtype=bool)])
#: Keeps the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Spans:
    """Words as places in a buffer, each owned by a text."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, owner: np.ndarray) -> None:
        self.data, self.start, self.length, self.owner = data, start, length, owner
        self.eights = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, dtype=np.uint8)), 8)

    def part(self, spans: np.ndarray, skip: int) -> np.ndarray:
        """Up to eight bytes of each span from its byte ``skip`` on, as a number."""
        values = self.eights[self.start[spans] + skip].view("<u8")[:, 0]
        return values & FIRST_BYTES[np.minimum(self.length[spans] - skip, 8)]

    def whole(self, span: int) -> bytes:
        return self.data[self.start[span]:self.start[span] + self.length[span]].tobytes()

    def keys(self) -> np.ndarray:
        """A hash of each span's text and bytes."""
        keys = mix((self.owner.astype(np.uint64) << np.uint64(32)) + self.length.astype(np.uint64))
        for skip in range(0, SHORT, 8):
            more = np.flatnonzero(self.length > skip)
            keys[more] = mix(keys[more] ^ self.part(more, skip))
        for span in np.flatnonzero(self.length > SHORT).tolist():
            keys[span] ^= np.uint64(hash(self.whole(span)) & 0xFFFFFFFFFFFFFFFF)
        return keys

    def same(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether the spans of each pair have the same text and equal bytes."""
        equal = (self.owner[some] == self.owner[others]) & (self.length[some] == self.length[others])
        for skip in range(0, SHORT, 8):
            more = np.flatnonzero(equal & (self.length[some] > skip))
            equal[more] = self.part(some[more], skip) == self.part(others[more], skip)
        for pair in np.flatnonzero(equal & (self.length[some] > SHORT) & (some != others)).tolist():
            equal[pair] = self.whole(some[pair]) == self.whole(others[pair])
        return equal

    def distinct(self) -> np.ndarray:
        """One span of each different word of each text.

        All spans look for a slot at once. A span that meets another word moves to the next
        slot; equal words take the same way, so they end in one slot.
        """
        slots = 1 << max(2 * len(self.start), 2).bit_length()
        table, slot = np.full(slots, -1), (self.keys() & np.uint64(slots - 1)).astype(np.int64)
        waiting = np.arange(len(self.start))
        while len(waiting):
            free = table[slot[waiting]] < 0
            table[slot[waiting[free]]] = waiting[free]
            waiting = waiting[~self.same(waiting, table[slot[waiting]])]
            slot[waiting] = (slot[waiting] + 1) % slots
        return table[table >= 0]


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for each text; a null counts as empty. n_lines is the number of line feeds."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    first = offsets[:-1] - offsets[0]
    filled = np.flatnonzero(np.diff(offsets))
    found = {name: np.zeros(len(texts), dtype=np.int64) for name in COUNTS}
    if not len(filled):
        return found

    classes = BYTE_CLASSES[data]
    inside = NEXT_STATE[classes]
    before = np.append(np.uint8(0), inside[:-1])
    before[first[filled]] = 0
    start = np.flatnonzero(STARTS_WORD[before, classes])
    # A word ends before a byte that doesn't go on with it.
    length = np.flatnonzero(inside & ~np.append(inside[1:] & before[1:], np.uint8(0))) + 1 - start
    owner = filled[np.searchsorted(first[filled], start, side="right") - 1]

    def count(chosen: np.ndarray) -> np.ndarray:
        return np.add.reduceat(chosen, first[filled], dtype=np.int64)

    found["n_code_points"][filled] = count(classes != INNER)
    for name, of_class in (("n_lines", LINE), ("n_capitals", CAPITAL), ("n_small", SMALL), ("n_digits", DIGIT), ("n_symbols", SYMBOL), ("n_marks", MARK)):
        found[name][filled] = count(classes == of_class)
    found["n_words"] = np.bincount(owner, minlength=len(texts))
    found["n_distinct"] = np.bincount(owner[Spans(data, start, length, owner).distinct()], minlength=len(texts))
    return found


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of its text in place of the text."""
    others = docs.drop(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                counts = count_texts(part[text_col])
                rest = part.drop_columns([text_col])
                yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, counts.values())], names=[*rest.schema.names, *counts])

    return docs.mapInArrow(count, schema_with(others, **dict.fromkeys(COUNTS, "long")))
