"""Words of Arrow text columns as 64-bit hashes, computed on whole batches at once.

A word is a run of bytes without ASCII white space; A to Z count as a to z. Equal
words have equal hashes; two different words share one with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Text handled at once, in bytes: bounds the memory of the arrays beside it.
SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the finalizer of splitmix64)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_numbers(n: int, seed: int) -> np.ndarray:
    """The same n odd 64-bit numbers on every machine."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _byte_values() -> np.ndarray:
    values = random_numbers(256, seed=1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(WHITE_SPACE)] = 0
    return values


BYTE_VALUES = _byte_values()
IN_WORD = BYTE_VALUES != 0


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text or of 32-bit ids, or one row."""
    values = batch[column]
    lengths = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words in each text (null: 0)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    lengths = np.diff(np.append(at, len(data)))
    place = np.arange(at[0], len(data)) - np.repeat(at, lengths)
    terms = BYTE_VALUES[data[at[0]:]] * random_numbers(int(lengths.max()), seed=2)[place]
    hashes = mix(np.add.reduceat(terms, at - at[0]))
    counts = np.diff(np.searchsorted(at, offsets))
    return hashes, counts


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's set of runs of ``size`` words, as sorted distinct hashes.

    A text with fewer words has its whole sequence as the only member; one
    without words has an empty set.
    """
    hashes, counts = word_hashes(texts)
    factors = random_numbers(size, seed=3)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    runs = mix(sum(padded[i:i + len(hashes)] * factors[i] for i in range(size)))
    sets, start = [], 0
    for n in counts.tolist():
        if n >= size:
            sets.append(np.unique(runs[start:start + n - size + 1]))
        elif n:
            sets.append(mix(np.sum(hashes[start:start + n] * factors[:n], keepdims=True)))
        else:
            sets.append(runs[:0])
        start += n
    return sets


def places(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted array ``among``, or -1."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)
