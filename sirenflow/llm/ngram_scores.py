"""Log-probability of texts under a backoff automaton of word pairs.

Each word is a state: the one in which the automaton is after reading it. A state has arcs for the
words seen after it in training, and a failure arc that leads to the root, at a price, for all others; the
root holds the probability of each single word. With K as the weight of the root,

    P(word | before) = (pairs(before, word) + K * P(word)) / (count(before) + K)

A text is read once from left to right. Each step adds the root's log-probability, the failure
price of the state that it leaves and, if there is an arc, what the arc gains over that.

All words and all pairs count. Every task holds the most frequent words and the pairs of the very
frequent ones. The other pairs of a text travel to where their counts come together: once, in packed
arrays, and from there the sum of their gains goes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .tables import written
from .words import mix, places, slices, word_hashes

#: Words whose counts every task holds, at most (16 bytes each).
SHARED_WORDS = 1_000_000
#: A word is busy if it is more than one in so many tokens. There are fewer busy words than that, so at
#: most its square of busy pairs (16 bytes each), and no other pair makes up a larger share of the tokens.
BUSY = 2048
#: Tokens per place where counts come together, on average: about 100 bytes of memory each.
GATHERED = 3_000_000
#: Weight of the root beside the words seen after a state, in tokens.
ROOT_WEIGHT = 300
#: Stands for the end of a text among the words' hashes.
END = np.uint64(0)

SUMS = "slice long, docs array<int>, ids array<{id}>, n_tokens array<long>, n_known array<long>, base array<double>, score array<double>"
PAIRS = "place long, times array<int>, learned array<int>, words array<long>, pairs array<long>"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by END, and the number of tokens in each."""
    hashes, counts = word_hashes(texts)
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in ``docs`` (text); words are hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, n = np.unique(tokens(part["text"])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> Column:
    """Holds for the rows of ``counts`` (n) above the lowest frequency that at most ``most`` rows reach."""
    level = F.floor(F.log2("n") * 16)
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    kept = int(np.searchsorted(np.cumsum([row["count"] for row in levels]), most, side="right"))
    return level >= levels[kept - 1].level if kept else F.lit(False)


def busy_pairs(docs: DataFrame, busy: np.ndarray) -> DataFrame:
    """(pair, n): how often one word of the sorted array ``busy`` follows another within a text of ``docs`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashed, _ = tokens(part["text"])
                place = places(hashed, busy)
                both = (place[1:] >= 0) & (place[:-1] >= 0) & (hashed[:-1] != END)
                pairs, n = np.unique(place[:-1][both] * len(busy) + place[1:][both], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    return docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


class Automaton:
    """The counts that every task holds, and the log-probabilities that follow from counts."""

    def __init__(self, words: pa.Table, total: int, distinct: int, busy: np.ndarray, pairs: pa.Table) -> None:
        self.total, self.distinct = total, distinct
        self.words, self.counts = self._sorted(words["word"].to_numpy().view(np.uint64), words["n"].to_numpy())
        self.busy = busy
        self.pairs, self.pair_counts = self._sorted(pairs["pair"].to_numpy(), pairs["n"].to_numpy())

    @staticmethod
    def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        return keys[order], np.append(values[order], 0)  # place -1 has no count

    def chance(self, n: np.ndarray) -> np.ndarray:
        """Probability at the root of words that were seen n times."""
        return (n + 0.1) / (self.total + 0.1 * (self.distinct + 1))

    def leave(self, n: np.ndarray) -> np.ndarray:
        """Price of the failure arc of the state of a word seen n times."""
        return np.log10(ROOT_WEIGHT / (n + ROOT_WEIGHT))

    def gain(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What the arc of a pair seen ``pairs`` times adds, if its second word was seen n times."""
        return np.log10(1 + pairs / (ROOT_WEIGHT * self.chance(n)))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


def read_slice(model: Automaton, part: pa.RecordBatch, number: int, gatherings: int) -> Iterator[dict[str, pa.Array]]:
    """Read the texts of a slice: what the automaton tells of each text at once, and the words and pairs that must be gathered.

    A word that tasks don't hold travels with all its pairs, under its hash (negative); other pairs
    carry the count of their second word instead.
    """
    hashed, lengths = tokens(part["text"])
    text = np.repeat(np.arange(len(lengths)), lengths)
    distinct, word = np.unique(hashed, return_inverse=True)
    held = places(distinct, model.words)
    n, held = model.counts[held][word], held[word] >= 0
    before = np.roll(word, 1)
    follows = np.ones(len(word), dtype=bool)
    follows[np.cumsum(lengths) - lengths] = False  # a text's first word is read at the root
    base = np.where(held, np.log10(model.chance(n)), 0.0)
    score = base + np.where(held & (hashed != END), model.leave(n), 0.0)
    busy = places(distinct, model.busy)
    direct = follows & (busy[word] >= 0) & (busy[before] >= 0)
    arcs = places(busy[before[direct]] * len(model.busy) + busy[word[direct]], model.pairs)
    score[direct] += model.gain(model.pair_counts[arcs], n[direct])
    add = lambda values: np.bincount(text, values, minlength=len(lengths))
    yield {"slice": pa.array([number]), "docs": _lists(np.arange(len(lengths), dtype=np.int32), [len(lengths)]), "ids": pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), part["doc_id"]),
           "n_tokens": _lists(lengths, [len(lengths)]), "n_known": _lists(add(held).astype(np.int64), [len(lengths)]), "base": _lists(add(base), [len(lengths)]),
           "score": _lists(add(score), [len(lengths)]), "place": pa.array([number % gatherings])}

    far = np.flatnonzero(~direct & (follows | ~held))
    if len(far):
        same = (text[far] * len(distinct) + np.where(follows[far], before[far], word[far])) * len(distinct) + word[far]
        _, first, times = np.unique(same * 2 + follows[far], return_index=True, return_counts=True)
        far = far[first]
        pair = mix(mix(np.where(follows[far], hashed[far - 1], END)) + hashed[far])
        key = np.where(held[far], n[far], (hashed[far] | np.uint64(1 << 63)).view(np.int64))
        place = (np.where(held[far], pair, mix(key.view(np.uint64))) % np.uint64(gatherings)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        used, ends = np.unique(place, return_counts=True)
        ends = np.cumsum(ends)
        # The lowest bit tells whether a pair stands behind the word, not the start of a text.
        pair = (pair & ~np.uint64(1)) | follows[far].astype(np.uint64)
        learned = np.asarray(part["training"]).astype(np.int32)[text[far]]
        yield {"slice": pa.array(np.full(len(used), number)), "docs": _lists(text[far][order].astype(np.int32), ends), "place": pa.array(used), "times": _lists(times[order].astype(np.int32), ends),
               "learned": _lists(learned[order], ends), "words": _lists(key[order], ends), "pairs": _lists(pair.view(np.int64)[order], ends)}


def gathered(model: Automaton, rows: pa.Table) -> Iterator[dict[str, pa.Array]]:
    """What the words and pairs of one place add to the texts they came from."""
    flat = lambda name: rows[name].combine_chunks().flatten().to_numpy()
    times, learned, words, pairs, docs = map(flat, ("times", "learned", "words", "pairs", "docs"))
    sizes = np.asarray(rows["docs"].combine_chunks().value_lengths())
    seen = times * learned
    _, same = np.unique(pairs, return_inverse=True)
    n_pairs = np.bincount(same, seen)[same]
    far = words < 0
    n = words.astype(float)
    _, same = np.unique(words[far], return_inverse=True)
    n[far] = np.bincount(same, seen[far])[same]
    base = np.where(far, np.log10(model.chance(n)), 0.0) * times
    score = base + np.where(far, model.leave(n), 0.0) * times + np.where(pairs & 1, model.gain(n_pairs, n), 0.0) * times
    # Rows come one for each slice; entries of a text stand together in them.
    row = np.repeat(np.arange(len(sizes)), sizes)
    first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(docs, prepend=-1))
    add = lambda values: np.add.reduceat(values, first)
    ends = np.cumsum(np.bincount(row[first], minlength=len(sizes)))
    yield {"slice": rows["slice"].combine_chunks(), "docs": _lists(docs[first], ends), "n_known": _lists(add((far & (n > 0)) * times.astype(np.int64)), ends),
           "base": _lists(add(base), ends), "score": _lists(add(score), ends)}


def _batch(columns: dict[str, pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``training`` selects the rows to learn from. Words are split at ASCII white space
    with A to Z lower-cased; one end token follows each text, so a null or empty text has
    one token. base_score is the log10 probability with single words only, score that of
    the automaton, n_known the number of tokens seen in training. Without training rows
    every token has probability 1.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training")
    counts = written(word_counts(learned), "word-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    busy = np.sort(counts.where(F.col("n") * BUSY > total).select("word").toArrow()["word"].to_numpy().view(np.uint64))
    model = docs.sparkSession.sparkContext.broadcast(Automaton(
        counts.where(frequent(counts, SHARED_WORDS) | (F.col("word") == int(END))).toArrow(), total, distinct, busy, busy_pairs(learned, busy).toArrow()))
    gatherings = total // GATHERED + 1
    sums = SUMS.format(id=texts.schema["doc_id"].dataType.simpleString())
    packed, summed = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (f"{sums}, {PAIRS}", sums))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                for columns in read_slice(model.value, part, number, gatherings):
                    yield _batch(columns, packed)
                number += 1

    def gather(rows: pa.Table) -> pa.Table:
        told = rows.filter(pc.is_valid(rows["ids"])).select(summed.names).cast(summed)
        far = rows.filter(pc.is_null(rows["ids"]))
        return pa.concat_tables([told, pa.Table.from_batches([_batch(columns, summed) for columns in gathered(model.value, far)], summed)]) if len(far) else told

    def add_up(rows: pa.Table) -> pa.Table:
        flat = lambda name: rows[name].combine_chunks().flatten()
        at = flat("docs").to_numpy()
        add = lambda name: np.bincount(at, flat(name).to_numpy())
        return pa.table({"doc_id": flat("ids"), "n_tokens": flat("n_tokens"), "n_known": add("n_known").astype(np.int64), "train_tokens": np.full(len(flat("ids")), total),
                         "base_score": add("base"), "score": add("score")})

    result = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return (texts.mapInArrow(read, f"{sums}, {PAIRS}").groupBy("place").applyInArrow(gather, sums)
            .groupBy("slice").applyInArrow(add_up, result))
