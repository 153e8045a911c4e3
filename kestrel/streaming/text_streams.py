"""Streaming word counts over arriving text lines.

* per-interval counts that reset every 5 seconds of arrival time
* sliding 12-second windows every 6 seconds
* running all-time counts kept as durable state

Windowed counts use a watermark on ``arrived_at`` whose delay covers the
promised disorder of arrivals, and are appended only once a window can no
longer change.  When a bounded input has been drained, the windows still open
are computed from the same lines in one batch (see :func:`complete_windows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans.text import tokens
from kestrel.session import run_folder
from kestrel.sources.files import read_table, read_table_stream
from kestrel.streaming.runner import EPOCH, final_watermark, finish, read_batches, start, write_batch

ARRIVAL_DISORDER = "2 minutes"


def _windowed_counts(lines: DataFrame, size: str, slide: str | None) -> DataFrame:
    win = F.window("arrived_at", size, slide) if slide else F.window("arrived_at", size)
    return (tokens(lines, "arrived_at").groupBy(win.alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("counts"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "counts"))


def windowed_word_counts_stream(lines: DataFrame, out: str, checkpoint: str, size: str,
                                slide: str | None = None, delay: str = ARRIVAL_DISORDER,
                                trigger: dict | None = None) -> StreamingQuery:
    """Append ``(window_start, window_end, word, counts)`` rows as windows close."""
    counts = _windowed_counts(lines.withWatermark("arrived_at", delay), size, slide)
    return start(counts.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, out)


WINDOW_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("window_end", T.TimestampType()),
                              T.StructField("word", T.StringType()),
                              T.StructField("counts", T.LongType())])


def complete_windows(spark: SparkSession, out: str, query: StreamingQuery, all_lines: DataFrame,
                     size: str, slide: str | None = None) -> DataFrame:
    """Closed windows from the sink plus, for a drained bounded input, the windows
    the watermark has not passed yet, counted in one batch from ``all_lines``."""
    mark = final_watermark(query) or EPOCH
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(out).where(F.col("window_end") <= F.lit(mark))
    recent = all_lines.where(F.col("arrived_at") >= F.lit(mark) - F.expr(f"INTERVAL {size}"))  # all that open windows hold
    still_open = _windowed_counts(recent, size, slide).where(F.col("window_end") > F.lit(mark))
    return closed.unionByName(still_open)


COUNTS_SCHEMA = "word string, counts bigint"


def _latest(batches: DataFrame) -> DataFrame:
    return batches.groupBy("word").agg(F.max_by("counts", "batch_id").alias("counts"))


def running_word_counts_stream(lines: DataFrame, out: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Cumulative per-word counts; each batch's changed words go to ``batch_id=N``."""
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id, COUNTS_SCHEMA, _latest)

    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every word written by :func:`running_word_counts_stream`."""
    return _latest(read_batches(spark, out, COUNTS_SCHEMA))


def run_socket_word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "batch_word_counts")
    q = finish(windowed_word_counts_stream(read_table_stream(spark, base_dir, "text_lines"),
                                           f"{folder}/out", f"{folder}/checkpoint", "5 seconds"))
    result = complete_windows(spark, f"{folder}/out", q, read_table(spark, base_dir, "text_lines"),
                              "5 seconds")
    return result.select(F.col("window_start").alias("batch_start"), "word", "counts")


def run_sliding_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "sliding_word_counts")
    q = finish(windowed_word_counts_stream(read_table_stream(spark, base_dir, "text_lines"),
                                           f"{folder}/out", f"{folder}/checkpoint",
                                           "12 seconds", "6 seconds"))
    return complete_windows(spark, f"{folder}/out", q, read_table(spark, base_dir, "text_lines"),
                            "12 seconds", "6 seconds")


def run_running_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "running_word_counts")
    finish(running_word_counts_stream(read_table_stream(spark, base_dir, "text_lines"),
                                      f"{folder}/out", f"{folder}/checkpoint"))
    return current_counts(spark, f"{folder}/out")
