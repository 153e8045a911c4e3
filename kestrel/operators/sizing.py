"""Broadcast only what is proven small.

Spark's automatic broadcast relies on size estimates, which are unreliable for
derived tables (after ``explode`` or a filter).  These helpers count the rows
first and hint a broadcast only below an explicit bound; above it the join
stays a shuffle join, which adaptive execution can still re-plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
