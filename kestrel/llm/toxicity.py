"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each text is the set of its words, word pairs and pairs with one word between,
hashed into a fixed number of cells.  Training keeps a learning rate per cell;
its L1 penalty leaves few weights other than zero, which every task gets as one
small table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.shingles import WordHasher, mix, text_chunks
from kestrel.sources.files import read_table

FEATURE_BITS = 20
#: Words are runs of letters, digits and bytes beyond ASCII, so punctuation and markup don't hide a word.
_WORD_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Log-odds of a text before anything is learned: what isn't known to be toxic counts as clean.
PRIOR = -0.25
_SECOND, _SKIPPED = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


@dataclass
class Ftrl:
    """FTRL-proximal settings: learning rate, its smoothing, and the L1 and L2 penalties.

    The last weight is the bias, which has no L1 penalty and begins at `PRIOR`.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        l1 = np.full(len(z), self.l1)
        l1[-1] = 0.0
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """One weight per cell; the last is the bias."""
        z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)
        z[-1] = -PRIOR * (self.beta / self.alpha + self.l2)
        for _ in range(self.epochs):
            for cells, y in zip(rows, labels, strict=True):
                w = self.weights(z[cells], n[cells])
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
                z[cells] += g - (np.sqrt(n[cells] + g * g) - np.sqrt(n[cells])) / self.alpha * w
                n[cells] += g * g
        return self.weights(z, n)


def _cells(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of rows, row, cell) of every word, pair and skip-pair, repeats included."""
    for at, data, offsets in text_chunks(texts):
        n = len(offsets) - 1
        if not len(data):
            yield at, n, np.empty(0, np.int64), np.empty(0, np.int64)
            continue
        words, bounds = hasher.words(data, offsets)
        row = np.repeat(np.arange(n), np.diff(bounds))
        rows, hashes = [row], [words]
        for gap, factor in ((1, _SECOND), (2, _SKIPPED)):
            same = row[gap:] == row[:-gap]
            rows.append(row[gap:][same])
            hashes.append(mix(words[:-gap] * factor + words[gap:])[same])
        yield at, n, np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _trainer(settings: Ftrl):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rows, labels, bias = WordHasher(_WORD_BREAKS), [], [], 1 << FEATURE_BITS
        for batch in batches:
            labels += batch.column("label").to_pylist()
            for _, n, row, cell in _cells(batch.column("text"), hasher):
                order = np.argsort(row, kind="stable")
                ends, cell = np.searchsorted(row[order], np.arange(n + 1)), cell[order]
                rows += [np.append(np.unique(cell[a:b]), bias) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        weights = settings.fit(rows, np.array(labels, dtype=np.float64))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["cell", "weight"])

    return run


def train(docs: DataFrame, labels: DataFrame, allowed: Column, max_examples: int = 20_000,
          settings: Ftrl = Ftrl()) -> tuple[np.ndarray, np.ndarray]:
    """(cells, weights) other than zero, learned from the labelled rows that ``allowed`` admits.

    Training reads at most ``max_examples`` texts, drawn evenly by a hash of
    their id, in one task.  Rows whose id or label is null teach nothing; a null
    text counts as empty.  Without labelled rows nothing is learned, and every
    text has the same score below one half.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & allowed)
             .select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(max_examples))
    examples = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most max_examples rows
    one_task = examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label", "text")
    learned = one_task.select("text", "label").mapInArrow(_trainer(settings), "cell long, weight double").toPandas()
    return learned["cell"].to_numpy(np.int64), learned["weight"].to_numpy(np.float64)


def _scorer(cells: np.ndarray, weights: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    """Maps texts to scores; a null counts as empty."""
    table = np.zeros((1 << FEATURE_BITS) + 1)
    table[-1] = PRIOR
    table[cells] = weights
    hasher = WordHasher(_WORD_BREAKS)

    def score(texts: pa.Array) -> np.ndarray:
        sums = np.full(len(texts), table[-1])
        for at, _, row, cell in _cells(texts, hasher):
            used = table[cell] != 0
            distinct = np.unique((row[used] << FEATURE_BITS) | cell[used])
            np.add.at(sums, at + (distinct >> FEATURE_BITS), table[distinct & ((1 << FEATURE_BITS) - 1)])
        return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))

    return score


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, chosen by checksum, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """One row per input row: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 up).

    Scores depend on the text alone.  A null or empty text gets the score of a
    text without any known word.  Rows without an id are scored like any other
    and never held out.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cells, weights = train(texts, labels, ~held_out(F.col("doc_id")), max_examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(cells, weights)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)))], names=["doc_id", "score"])

    scored = texts.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """``docs`` without the rows predicted to be toxic; all columns stay.

    Rows are judged one by one by their text alone, so rows without an id and
    repeated rows need no special care, and nothing is shuffled after training.
    """
    cells, weights = train(docs, labels, ~held_out(F.col("doc_id")), max_examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(cells, weights)
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return toxicity_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
