"""Word counting over text lines.

Lines are tokenized by splitting on the single space U+0020 with Java's
``split(" ")`` rules (see :func:`kestrel.functions.text.space_tokens`); tokens
keep case, punctuation, tabs and Unicode form, so the empty string can be a
word.  Counting uses partial aggregation, so frequent words collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import clean_text, space_tokens
from kestrel.operators.ranking import ordinal, top_n_per_group
from kestrel.operators.stored import stored
from kestrel.session import run_folder
from kestrel.sources.files import read_lines, read_table


def tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token in a ``word`` column, carrying the ``keep`` columns."""
    return lines.select(*keep, F.explode(space_tokens(F.col("line"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def ranked_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts with ``position``: counts descending, then word by code point."""
    ranked = ordinal(word_counts(lines), [F.col("counts").desc(), F.col("word").asc()],
                     name="position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def write_word_counts(ranked: DataFrame, path: str) -> None:
    """Write ``(word,count)`` text lines in position order (part files in order)."""
    (ranked.orderBy("position")
     .select(F.format_string("(%s,%d)", "word", "counts").alias("value"))
     .write.mode("overwrite").text(path))


def count_words_in_files(spark: SparkSession, source: str, target: str) -> None:
    """Count the words of the text files under ``source`` into ``(word,count)`` lines under ``target``, most frequent first."""
    write_word_counts(stored(ranked_word_counts(read_lines(spark, source)), "word-counts"), target)


def vocabulary_size(lines: DataFrame) -> DataFrame:
    return tokens(lines).agg(F.count_distinct("word").alias("n"))


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens."""
    return tokens(lines).agg(F.approx_count_distinct("word", rsd).alias("n_estimate"))


def top_words_per_hour(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words in each epoch-aligned hour of ``arrived_at``."""
    hourly = tokens(lines.withColumn("hour_start", F.window("arrived_at", "1 hour").start),
                    "hour_start")
    counts = hourly.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("counts"))
    top = top_n_per_group(counts, ["hour_start"], [F.col("counts").desc(), F.col("word").asc()],
                          n, "rank")
    return top.select("hour_start", F.col("rank").cast("int").alias("rank"), "word", "counts")


def cleaned_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", clean_text(F.col("line")).alias("cleaned"))


def run_word_count_files(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = ranked_word_counts(read_table(spark, base_dir, "text_lines"))
    out = run_folder(spark, "word_counts")
    ranked.write.mode("overwrite").parquet(f"{out}/table")
    ranked = spark.read.parquet(f"{out}/table")
    write_word_counts(ranked, f"{out}/text")
    return ranked


def run_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocabulary_size(read_table(spark, base_dir, "text_lines"))


def run_approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_vocabulary_size(read_table(spark, base_dir, "text_lines"))


def run_top_words_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words_per_hour(read_table(spark, base_dir, "text_lines"))


def run_clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned_lines(read_table(spark, base_dir, "text_lines"))
