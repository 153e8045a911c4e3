"""Starting, finishing and reading back streaming queries."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Batches after which their results are merged.
MERGE_EVERY = 100
#: Trigger that processes what is available and stops.
DRAIN = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          path: str | None = None) -> StreamingQuery:
    """Start with a checkpoint; ``trigger`` defaults to draining what is available.

    A restarted query with the same checkpoint resumes after the last
    committed batch.
    """
    trigger = trigger or DRAIN
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    return writer.start(path) if path else writer.start()


def finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def final_watermark(query: StreamingQuery) -> dt.datetime | None:
    """The event-time watermark after the query's last batch, if any.

    It carries its time zone: Spark would read a time without one in the driver's.
    """
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    return dt.datetime.strptime(mark, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


#: The batches whose folders this process made, by the folder that holds them.
_made: defaultdict[str, set[int]] = defaultdict(set)


def write_folder(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``path/batch_id=<batch_id>``, replacing what an earlier attempt left there."""
    folder = f"{path}/batch_id={batch_id}"
    if not exists(rows.sparkSession, folder):
        _made[path].add(batch_id)
    rows.write.mode("overwrite").parquet(folder)


def remove_folders(spark: SparkSession, path: str, before: int) -> None:
    """Remove the folders of batches before ``before`` that this process made; those of earlier runs stay."""
    for batch_id in [b for b in _made[path] if b < before]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={batch_id}")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _made[path].discard(batch_id)


def last_merge(spark: SparkSession, path: str) -> int:
    """The batch up to which all results are merged, -1 if none are."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}-merged/batch_id=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(pattern) or []
    return max((int(s.getPath().getParent().getName().split("=")[1]) for s in done), default=-1)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches with their batch_id: the last merged ones and those of later batches."""
    schema = f"{schema}, batch_id bigint"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    rows, last = spark.read.schema(schema).parquet(path), last_merge(spark, path)
    if last < 0:
        return rows
    merged = spark.read.schema(schema).option("basePath", f"{path}-merged").parquet(f"{path}-merged/batch_id={last}")
    return merged.union(rows.where(F.col("batch_id") > last))


def write_batch(rows: DataFrame, path: str, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame],
                merge_every: int = MERGE_EVERY) -> None:
    """Write one batch's results, replacing those of an earlier attempt.

    Every ``merge_every`` batches, ``merge`` of all results so far is stored beside
    them, so that readers open few files however long the stream has run.  What the
    merge before it replaced is removed then, when no reader needs it any more.
    """
    spark = rows.sparkSession
    write_folder(rows, path, batch_id)
    last = last_merge(spark, path)
    if batch_id - last >= merge_every:
        write_folder(merge(read_batches(spark, path, schema)), f"{path}-merged", batch_id)
        remove_folders(spark, path, last + 1)
        remove_folders(spark, f"{path}-merged", last)
