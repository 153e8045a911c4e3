"""Packing documents into padded batches with as little padding as possible.

The lengths of all documents are counted in one histogram; dynamic programming
over it picks the bucket lengths that minimise padding; inside each bucket,
batches are filled up to a budget of tokens.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.bpe import WORD_FILE, count_tokens
from kestrel.operators.stored import stored
from kestrel.sources.files import read_table

#: Rows of a bucket that one task numbers; a bucket of any size is split into chunks of about this many.
CHUNK_ROWS = 4096


def optimal_bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``lengths`` such that padding each row up to the next one is cheapest.

    The last length is always chosen.  Ties go to the fewer buckets.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # best[j]: least number of cells, padding included, for the first j lengths.
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    starts, final = [], []
    for _ in range(min(buckets, n)):
        cells = best[:-1, None] + lengths[None, :] * (rows[None, 1:] - rows[:-1, None])
        cells[np.tril_indices(n, -1)] = np.inf  # a bucket holds at least one length
        starts.append(cells.argmin(axis=0))
        best = np.concatenate([[np.inf], cells.min(axis=0)])
        final.append(best[-1])
    chosen, end = [], n - 1
    for start in reversed(starts[:int(np.argmin(final)) + 1]):
        chosen.append(int(lengths[end]))
        end = int(start[end]) - 1
    return chosen[::-1]


def _by_bucket(bucket: Column, values: dict[int, int]) -> Column:
    return F.coalesce(*[F.when(bucket == b, F.lit(v)) for b, v in values.items()])


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_length: int = 2048,
         buckets: int = 8, batch_tokens: int = 65536, tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece: doc_id, piece, start, n_tokens, bucket_length, batch_no, slot.

    Tokens are those of the tokenizer file, by default the one in
    $TOKENIZER_DIR that encodes the documents.  A document longer
    than ``max_length`` is cut into consecutive pieces, so every token is in
    exactly one piece; ``start`` is the piece's first token.  A batch holds
    pieces of one bucket, each padded to ``bucket_length``, and never more than
    ``batch_tokens`` tokens with padding; only the last batch of a bucket may
    have free slots.  A null, empty or blank text gives one row of 0 tokens
    without a batch.  Rows without an id and repeated rows are packed like any
    other.  An empty table gives an empty result.  Other columns are ignored.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must have room for one piece of max_length tokens")
    counted = count_tokens(docs, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), id_col, text_col)
    last = F.greatest(F.lit(0), F.ceil(F.col("tokens") / max_length).cast("int") - 1)
    start = F.col("piece") * max_length
    pieces = (counted.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
              .select("doc_id", "piece", start.alias("start"), F.least(F.lit(max_length), F.col("tokens") - start).alias("n_tokens"),
                      F.monotonically_increasing_id().alias("row_id")))
    pieces = stored(pieces, "pieces")
    histogram = (pieces.where("n_tokens > 0").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy("n_tokens").collect())  # at most max_length rows
    if not histogram:
        none = F.lit(None)
        return pieces.drop("row_id").withColumns({"bucket_length": none.cast("int"), "batch_no": none.cast("long"), "slot": none.cast("long")})
    lengths, counts = (np.array(x) for x in zip(*histogram, strict=True))
    chosen = optimal_bucket_lengths(lengths, counts, buckets)
    inside = np.searchsorted(chosen, lengths)
    chunks = {b: int(-(-counts[inside == i].sum() // CHUNK_ROWS)) for i, b in enumerate(chosen)}

    size = F.coalesce(*[F.when(F.col("n_tokens").between(1, b), F.lit(b)) for b in chosen])
    placed = pieces.withColumn("bucket_length", size)
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("row_id"), _by_bucket(F.col("bucket_length"), chunks)))
    full = placed.where("bucket_length IS NOT NULL")
    earlier = Window.partitionBy("bucket_length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (full.groupBy("bucket_length", "chunk").agg(F.count(F.lit(1)).alias("n"))
               .select("bucket_length", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("bucket_length", "chunk").orderBy("row_id")) - 1
    room = _by_bucket(F.col("bucket_length"), {b: batch_tokens // b for b in chosen})
    columns = ["doc_id", "piece", "start", "n_tokens", "bucket_length"]
    numbered = (full.withColumn("within", within).join(offsets, ["bucket_length", "chunk"])
                .withColumn("at", F.col("before") + F.col("within"))
                .select(*columns, F.floor(F.col("at") / room).alias("batch_no"), (F.col("at") % room).alias("slot")))
    empty = placed.where("bucket_length IS NULL").select(
        *columns, F.lit(None).cast("long").alias("batch_no"), F.lit(None).cast("long").alias("slot"))
    return numbered.union(empty)


def run_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches for the whole documents table."""
    return pack(read_table(spark, base_dir, "documents"))
