"""Language identification by unigram pieces summed over all segmentations.

For each language the pieces of a fixed public vocabulary get probabilities,
fitted by expectation-maximization. A word's probability in a language is the sum
over all ways to cut it into pieces, found by a forward pass over its lattice; a
text's is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .pieces import SPACE, Lattice, PieceTable
from .tables import schema_with
from .words import slices

#: Labelled texts per language that the probabilities are fitted on, and the characters read of each.
SAMPLE_TEXTS, SAMPLE_LENGTH = 400, 20_000
#: A word with the space before it; longer words are cut into stretches.
STRETCH = re.compile(r" ?\S{1,20}")
REMEMBERED = 600_000
UNDETERMINED = "und"
ASCII_LETTER = re.compile("[A-Za-z]")


class WordLattice:
    """The edges of many words' lattices, sorted by their end inside the word."""

    def __init__(self, words: list[str], table: PieceTable) -> None:
        lattice = Lattice([w.replace(" ", SPACE) for w in words], table)
        owner = lattice.owner[lattice.start]
        end = lattice.end - lattice.first[owner]
        order = np.lexsort((owner, end))
        self.end, self.word, self.piece = end[order], owner[order], lattice.piece[order]
        self.start = (lattice.start - lattice.first[owner])[order]
        self.lengths = lattice.lengths
        self.steps = np.searchsorted(self.end, np.arange(1, self.lengths.max(initial=0) + 2))

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Summed probability of each word's beginnings, for each language: [place, word, language]."""
        sums = np.zeros((len(self.steps), len(self.lengths), probabilities.shape[1]))
        sums[0] = 1
        for place in range(1, len(self.steps)):
            at = slice(self.steps[place - 1], self.steps[place])
            words = self.word[at]
            firsts = np.flatnonzero(np.diff(words, prepend=-1))
            if len(firsts):
                sums[place, words[firsts]] = np.add.reduceat(sums[self.start[at], words] * probabilities[self.piece[at]], firsts)
        return sums

    def totals(self, probabilities: np.ndarray) -> np.ndarray:
        """Probability of each whole word in each language."""
        return self.forward(probabilities)[self.lengths, np.arange(len(self.lengths))]

    def expected(self, probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when word w occurs counts[w] times; probabilities has one column."""
        before = self.forward(probabilities)[:, :, 0]
        after = np.zeros_like(before)
        after[self.lengths, np.arange(len(self.lengths))] = 1
        for place in range(len(self.steps) - 1, 0, -1):
            at = slice(self.steps[place - 1], self.steps[place])
            np.add.at(after, (self.start[at], self.word[at]), after[place, self.word[at]] * probabilities[self.piece[at], 0])
        uses = before[self.start, self.word] * probabilities[self.piece, 0] * after[self.end, self.word]
        return np.bincount(self.piece % len(probabilities), uses * (counts / after[0])[self.word], minlength=len(probabilities))


def stretches(text: str) -> list[str]:
    """The lower-cased words of a text with their leading space, long ones in stretches."""
    return STRETCH.findall(" " + text.lower())


def fit(samples: dict[str, list[str]], table: PieceTable, rounds: int = 3) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the probability of each piece in each; the last row is for unknown characters."""
    languages, columns = sorted(samples), []
    size = len(table.pieces) + 1
    for language in languages:
        words = Counter(w for text in samples[language] for w in stretches(text))
        lattice = WordLattice(list(words), table)
        counts = np.array(list(words.values()), dtype=float)
        uses = np.bincount(lattice.piece % size, counts[lattice.word], minlength=size)
        for _ in range(rounds):
            uses = lattice.expected(((uses + 0.1) / (uses + 0.1).sum())[:, None], counts)
        columns.append((uses + 0.1) / (uses + 0.1).sum())
    return languages, np.stack(columns, axis=1) if columns else np.empty((size, 0))


def training_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> dict[str, list[str]]:
    """Up to SAMPLE_TEXTS texts of each language, those whose ids have the least hashes.

    Of each text the first SAMPLE_LENGTH characters from its first letter on count; texts without a letter teach nothing.

    A first cut by hash, from the number of texts in a language, leaves a few times as many as
    needed, so no task orders all texts of a language. Of rows that repeat an id one counts.
    """
    usable = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
              .select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.substring(F.regexp_replace(text_col, r"^\P{L}+", ""), 1, SAMPLE_LENGTH).alias("text"))
              .withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 40)) / 2 ** 40))
    rates = usable.groupBy("lang").agg((4 * SAMPLE_TEXTS / F.count("*")).alias("rate")).withColumnRenamed("lang", "of_lang")
    # One row per language, of which the model holds far more: small enough to broadcast, so the cut comes before any shuffle.
    near = usable.join(F.broadcast(rates), (F.col("lang") == F.col("of_lang")) & (F.col("place") < F.col("rate")))
    one_each = near.groupBy("lang", "place", "doc_id").agg(F.min("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    found: dict[str, list[str]] = {}
    for row in one_each.withColumn("number", F.row_number().over(order)).where(F.col("number") <= SAMPLE_TEXTS).select("lang", "text").collect():
        found.setdefault(row.lang, []).append(row.text)
    return found


def identify_languages(docs: DataFrame, training: Column, model_file: str | None = None, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with the predicted language in ``lang_pred`` and its posterior probability in ``score``.

    The model learns from a bounded sample of the rows where ``training`` holds and
    ``lang_col`` is known. A text that is null or has no letter gets ``und`` with score
    0, as does every text if there is nothing to learn from. Columns named like the
    results are replaced; all others stay.
    """
    table = PieceTable.load(model_file)
    languages, probabilities = fit(training_sample(docs.where(training), id_col, text_col, lang_col), table)
    shared = docs.sparkSession.sparkContext.broadcast((table, languages, probabilities, {}))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``known`` outlives the task: it holds each word's log-probabilities as long as the worker lives.
        table, languages, probabilities, known = shared.value
        for batch in batches:
            for part in slices(batch, text_col):
                texts = [t if t and languages and (ASCII_LETTER.search(t) or any(map(str.isalpha, t))) else None for t in part[text_col].to_pylist()]
                words = [stretches(t) if t else [] for t in texts]
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*words).difference(known))
                for i in range(0, len(new), 20_000):
                    some = new[i:i + 20_000]
                    logs = np.log(WordLattice(some, table).totals(probabilities)).astype(np.float32)
                    known.update(zip(some, map(bytes, logs)))
                names, scores = [], []
                for text, ws in zip(texts, words):
                    if not text:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    sums = np.frombuffer(b"".join(map(known.__getitem__, ws)), dtype=np.float32).reshape(-1, len(languages)).sum(axis=0, dtype=float)
                    best = int(sums.argmax())
                    names.append(languages[best])
                    scores.append(float(1 / np.exp(sums - sums[best]).sum()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(predict, schema_with(docs, lang_pred="string", score="double"))
