"""The corpus pipeline: from raw documents to packed training batches.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.exact_dedup import drop_exact_duplicates
from kestrel.llm.ngram_join import drop_near_duplicates
from kestrel.llm.packing import pack
from kestrel.llm.secrets import redact_secrets
from kestrel.operators.stored import stored
from kestrel.llm.toxicity import drop_toxic
from kestrel.sources.files import read_table


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents predicted to be toxic go."""
    return drop_toxic(docs, read_table(spark, base_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest id stays."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicate texts, the document with the smallest id stays."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document stays, with its secrets replaced by a marker."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The batch and slot of every piece of every document."""
    return pack(docs)


STAGES = [("toxicity", toxicity), ("exact dedup", exact_dedup), ("near dedup", near_dedup),
          ("secret scan", secret_scan), ("packing", packing)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in turn over the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
