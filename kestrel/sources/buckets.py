"""Tables kept in buckets of a join key.

Rows with one key lie in the same bucket of every table stored with the same key
and number of buckets.  Spark then joins and groups them by that key without a
shuffle, however often they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_buckets(rows: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``rows`` under ``path`` as the new catalog table ``table`` and return it.

    Each bucket is one file sorted by ``key``; choose so many that one of them
    fits a task.  The table's name must be free.
    """
    (rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return rows.sparkSession.table(table)
