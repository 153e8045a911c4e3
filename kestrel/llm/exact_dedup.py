"""Exact duplicates: grouping by a 128-bit content hash, with bytes compared inside each group.

DataFrame functions only.  Texts whose hash is unique never move; only texts
that share a hash are gathered and compared in full, so two different texts with
one hash are told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.stored import stored
from kestrel.sources.files import read_table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep`` names the row of each group of equal texts that stays: the one with
    the "smallest" or the "largest" id.  A null text counts as empty.  A row
    without an id is counted, but stays only if no row of its group has an id.
    Repeated rows of one id stay or go together.  Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    choose = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("content_hash", F.unhex(F.md5("text")))
    keys = stored(texts.select("doc_id", "content_hash", F.sha2("text", 256).alias("text_sha256")), "content-keys")
    repeated = stored(keys.groupBy("content_hash").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("content_hash"), "repeated-hashes")

    alike = stored(texts.join(repeated, "content_hash", "left_semi"), "texts-to-compare")
    groups = stored(alike.groupBy("content_hash", "text")
                    .agg(choose("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    compared = (alike.join(groups, ["content_hash", "text"])
                .select("doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")))
    alone = (keys.join(repeated, "content_hash", "left_anti")
             .select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"))
    return alone.union(compared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: the one with the smallest (or "largest") id.

    A null text counts as empty and leaves as such.  A row without an id stays
    only if no row with its text has one; of repeated rows one stays.  Tasks
    drop their own duplicates before the shuffle, so a text that fills a large
    share of the table doesn't travel.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    first = F.asc_nulls_last("doc_id") if keep == "smallest" else F.desc_nulls_last("doc_id")
    equal = Window.partitionBy(F.unhex(F.md5("text")), "text").orderBy(first)  # the hash decides most comparisons
    return (docs.withColumn("text", F.coalesce("text", F.lit("")))
            .select("*", F.row_number().over(equal).alias("_copy_no")).where("_copy_no = 1").select(*docs.columns))


def run_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates of the documents table; of equal texts the newest (largest id) stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"), keep="largest")
