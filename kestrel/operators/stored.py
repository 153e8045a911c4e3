"""Intermediate tables in the shared run folder.

A stored table cuts lineage, survives the loss of executors, is computed once
however often it is read, and lets adaptive execution see its true size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
