"""Language-model scores: a log-bilinear neural model over word counts of the whole corpus.

A word's score after two others is the product of its vector with the sum of
theirs, one vector for each place, plus a bias.  The model is trained by
noise-contrastive estimation: it learns to tell each word of the corpus from
words drawn by frequency.  All training texts are read once, in rounds; in each,
every task trains on its own texts and the results are averaged.

The commonest words have vectors; all others share one and are told apart by
their counts.  Products of the exponentiated scores of all contexts give the
normaliser of every pair of context words, so probabilities add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.corpus_counts import TABLE_KEYS, FrequentKeys, add_rest, split_by_frequency
from kestrel.llm.shingles import WordHasher, text_chunks
from kestrel.operators.stored import stored
from kestrel.sources.files import read_table

#: Words with vectors of their own, at most.
VOCABULARY = 1023
WIDTH = 16
#: Key of the token that ends every text; words have their 64-bit hash.
END = 0


# ---------------------------------------------------------------- tokens

def tokens(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, keys, bounds) of runs of texts: text i has the keys bounds[i]..bounds[i + 1], its end token the last."""
    for at, data, offsets in text_chunks(texts):
        n = len(offsets) - 1
        words, bounds = hasher.words(data, offsets) if len(data) else (np.empty(0, np.uint64), np.zeros(n + 1, np.int64))
        bounds = bounds + np.arange(n + 1)
        keys = np.full(bounds[-1], END, dtype=np.int64)
        inside = np.ones(len(keys), dtype=bool)
        inside[bounds[1:] - 1] = False
        keys[inside] = words.view(np.int64)
        yield at, keys, bounds


def count_words(texts: DataFrame) -> DataFrame:
    """(key, n) for every distinct token of a ``text`` column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, keys, _ in tokens(batch.column(0), hasher):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(keys, return_counts=True)], names=["key", "n"])

    return texts.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The ids 0, 1, ... of the commonest words; all others have the last id.  ``share`` is each id's share of all tokens."""

    known: FrequentKeys
    share: np.ndarray
    #: Counts of all words without an id of their own, each plus one, and one for words never seen.
    others: int

    def ids(self, keys: np.ndarray) -> np.ndarray:
        at, known = self.known.find(keys)
        return np.where(known, at, len(self.share) - 1)

    def contexts(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids one and two places before each token; before its text there are end tokens."""
        end = self.ids(np.array([END]))
        first, second = np.concatenate([end, ids[:-1]]), np.concatenate([end, end, ids])[:len(ids)]
        second[bounds[:-1]] = end
        return first, second


def choose_vocabulary(counts: DataFrame, size: int = VOCABULARY) -> tuple[Vocabulary, int, int]:
    """(vocabulary, tokens, distinct tokens) of stored counts."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = counts.orderBy(F.desc("n"), "key").limit(size).toArrow().sort_by("key")
    n = top["n"].to_numpy()
    others = total - int(n.sum()) + distinct - len(top) + 1
    weights = np.append(n, total - n.sum() + 1.0)
    return Vocabulary(FrequentKeys(top["key"].to_numpy(), {}), weights / weights.sum(), others), total, distinct


# ---------------------------------------------------------------- the model

@dataclass
class Training:
    """Settings: rounds over parts of the texts, tokens a step, noise words a step, learning rate."""

    rounds: int = 3
    batch: int = 2048
    noise: int = 128
    rate: float = 0.03


class LogBilinear:
    """Three vectors for each id, in rows: as the word before, as the one before that, and as the next word.

    The last entry of a next word's vector is its bias; those of a context add up to 1.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = np.ascontiguousarray(weights, dtype=np.float32)
        self.first, self.second, self.next = self.weights

    @classmethod
    def start(cls, share: np.ndarray, width: int = WIDTH) -> LogBilinear:
        """Small random vectors, and biases by which the model begins with each word's share."""
        weights = np.random.default_rng(11).standard_normal((3, len(share), width + 1)) * 0.1
        weights[0, :, -1], weights[1, :, -1], weights[2, :, -1] = 1, 0, np.log(share)
        return cls(weights)

    def train(self, ids: np.ndarray, first: np.ndarray, second: np.ndarray, squares: np.ndarray, share: np.ndarray,
              settings: Training, random: np.random.Generator) -> None:
        """One pass over tokens and their contexts; all tokens of a step share its noise words."""
        cumulated, expected = np.cumsum(share), (np.log(share) + np.log(settings.noise)).astype(np.float32)
        order = random.permutation(len(ids))
        ids, first, second = (np.take(x, order) for x in (ids, first, second))
        for at in range(0, len(ids), settings.batch):
            w, a, b = (x[at:at + settings.batch] for x in (ids, first, second))
            noise = np.minimum(np.searchsorted(cumulated, random.random(settings.noise)), len(share) - 1)
            context = np.take(self.first, a, axis=0) + np.take(self.second, b, axis=0)
            target, drawn = np.take(self.next, w, axis=0), self.next[noise]
            # How likely each word seems to be from the corpus rather than noise; the difference from the truth is the slope.
            own = _sigmoid(np.einsum("ij,ij->i", context, target) - expected[w])[:, None] - 1
            false = _sigmoid(context @ drawn.T - expected[noise])
            to_context = own * target + false @ drawn
            to_context[:, -1] = 0
            slopes = np.stack([_sum_by_row(a, to_context, len(share)), _sum_by_row(b, to_context, len(share)),
                               _sum_by_row(np.concatenate([w, noise]), np.concatenate([own * context, false.T @ context]), len(share))])
            squares += slopes * slopes
            self.weights -= settings.rate * slopes / np.sqrt(squares)

    def log_normalisers(self) -> np.ndarray:
        """For every pair of context ids the logarithm of the summed exponentiated scores of all words."""
        first, second = ((x @ self.next.T).astype(np.float64) for x in (self.first, self.second))
        tops = [x.max(axis=1, keepdims=True) for x in (first, second)]
        return (np.log(np.exp(first - tops[0]) @ np.exp(second - tops[1]).T) + tops[0] + tops[1].T).astype(np.float32)

    def log_probabilities(self, ids: np.ndarray, first: np.ndarray, second: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        context = np.take(self.first, first, axis=0) + np.take(self.second, second, axis=0)
        return np.einsum("ij,ij->i", context, np.take(self.next, ids, axis=0)) - normalisers[first, second]


def _sum_by_row(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """A table of n rows with each row's values added up."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    table = np.zeros((n, values.shape[1]), dtype=np.float32)
    table[rows[starts]] = np.add.reduceat(np.take(values, order, axis=0), starts, axis=0)
    return table


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, without overflow: the logistic function is half a hyperbolic tangent."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def fit(texts: DataFrame, vocabulary: Vocabulary, settings: Training = Training()) -> LogBilinear:
    """Trains on every row of (doc_id, text).

    Each round has its share of the ids.  A task's weights count in the average
    by how often it met each word, so that its share of the work is its weight.
    """
    model, share = LogBilinear.start(vocabulary.share), vocabulary.share
    for turn in range(settings.rounds):
        start = model.weights

        def run(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            hasher, mine, random = WordHasher(), LogBilinear(start.copy()), np.random.default_rng(turn)
            squares, met = np.ones_like(start), np.zeros(len(share))
            for batch in batches:
                for _, keys, bounds in tokens(batch.column(0), hasher):
                    ids = vocabulary.ids(keys)
                    mine.train(ids, *vocabulary.contexts(ids, bounds), squares, share, settings, random)
                    met += np.bincount(ids, minlength=len(share))
            if met.any():
                times = np.broadcast_to(met[:, None] + 1e-3, start.shape)
                yield pa.RecordBatch.from_arrays([pa.array(range(start.size), pa.int32()), pa.array(times.ravel()), pa.array(mine.weights.ravel())],
                                                 names=["place", "n", "weight"])

        part = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(settings.rounds)) == turn).select("text")
        trained = part.mapInArrow(run, "place int, n double, weight float")
        mean = F.sum(F.col("weight") * F.col("n")) / F.sum("n")
        averaged = trained.groupBy("place").agg(mean.alias("weight")).toArrow().sort_by("place")  # one row for each weight
        if len(averaged):
            model = LogBilinear(averaged["weight"].to_numpy().reshape(start.shape))
    return model


# ---------------------------------------------------------------- scores

def held_out(doc_id: Column) -> Column:
    """A seventh of all ids, chosen by checksum, that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def score_texts(docs: DataFrame, settings: Training = Training(), table_keys: int = TABLE_KEYS) -> DataFrame:
    """How likely each text is, by word counts alone and by the model; one row per row.

    Tokens are words in lower case (A-Z only) and one end.  Columns: doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by counts plus one) and score (by the model).
    A null or empty text is its end alone.  Rows without an id are scored and
    learned from like any other; repeated rows count each.  An empty table gives
    an empty result.  Other columns are ignored.  The counts of the
    ``table_keys`` commonest words are looked up where the text is read, all
    others by a join.  Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    training = texts.where(~held_out(F.col("doc_id")))
    counts = stored(count_words(training), "word-counts")
    vocabulary, total, distinct = choose_vocabulary(counts)
    model = fit(training, vocabulary, settings)
    normalisers = model.log_normalisers()
    frequent, rest = split_by_frequency(counts, table_keys)
    base, others = np.log10(total + distinct + 1), np.log10(vocabulary.others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        gains = np.log10(np.append(frequent.values["n"], 0) + 1.0)  # of a word that the table lacks, for now 0
        per_text = lambda values, bounds: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
        for batch in batches:
            for at, keys, bounds in tokens(batch.column(1), hasher):
                place, known = frequent.find(keys)
                gain = gains[np.where(known, place, len(gains) - 1)]
                ids = vocabulary.ids(keys)
                scores = model.log_probabilities(ids, *vocabulary.contexts(ids, bounds), normalisers) / np.log(10)
                other = ids == len(vocabulary.share) - 1  # these share one id and are told apart by their counts
                scores = scores + (gain - others) * other
                size = np.diff(bounds)
                left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~known)])[bounds], pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(keys[~known]), pa.array(np.ones((~known).sum(), dtype=np.int64)), pa.array(other[~known].astype(np.int64))],
                    names=["key", "times", "other"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(size)), pa.array(size), pa.array(per_text(known, bounds), pa.int64()),
                     pa.array(per_text(gain, bounds) - size * base), pa.array(per_text(scores, bounds)), left],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rest_keys"])

    scored = texts.mapInArrow(run, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
                                   "rest_keys array<struct<key: bigint, times: bigint, other: bigint>>")
    scored = stored(scored.withColumn("row_id", F.monotonically_increasing_id()), "scored-texts")
    gain = F.col("times") * F.log10(F.col("n") + 1)
    return add_rest(scored, rest, {"n_known": F.col("times"), "base_score": gain, "score": gain * F.col("other")}).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


def run_text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scores of every document."""
    return score_texts(read_table(spark, base_dir, "documents"))
