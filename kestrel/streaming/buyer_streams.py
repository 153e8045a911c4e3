"""Live reports on orders that come late or not at all: restated revenue and silent buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.scans import previous_max
from kestrel.plans.buyers import silences
from kestrel.plans.orders import MESSAGE_KEY, is_order, order_amount
from kestrel.session import run_folder
from kestrel.sources.files import read_table_stream
from kestrel.streaming.runner import finish, read_batches, remove_folders, start, write_batch, write_folder

#: An hour's revenue is published so long after the hour has ended.
PUBLISH_SECONDS = 60
REVENUE_SCHEMA = "hour_start timestamp, first_amount double, late_amount double, late_orders bigint"
PROGRESS_SCHEMA = "topic string, partition int, last_offset bigint, latest timestamp"
#: One row for each order; the row without a user holds the latest time of any message.
ARRIVAL_SCHEMA = "topic string, partition int, offset bigint, user string, timestamp timestamp"


# ---------------------------------------------------------------- restated revenue

def _revenue(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in ("first_amount", "late_amount", "late_orders")])


def restated_revenue_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Adds each batch's orders to their hours, apart by whether the hour had been published when they came.

    Messages of a partition come in the order of their offsets, so what is known
    of a partition is its last offset and latest time: messages up to that
    offset are deliveries again.  Each batch reads the progress that the one
    before it left, so a batch that runs again gives the same.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = (spark.read.schema(PROGRESS_SCHEMA).parquet(f"{out}-progress/batch_id={batch_id - 1}") if batch_id
                 else spark.createDataFrame([], PROGRESS_SCHEMA))
        partition = ["topic", "partition"]
        new = batch.dropDuplicates(MESSAGE_KEY).join(F.broadcast(known), partition, "left").where("last_offset IS NULL OR offset > last_offset").persist()
        reached = new.select(*partition, F.col("offset").alias("last_offset"), F.col("timestamp").alias("latest")).union(known)
        progress = reached.groupBy(*partition).agg(F.max("last_offset").alias("last_offset"), F.max("latest").alias("latest"))
        write_folder(progress, f"{out}-progress", batch_id)
        remove_folders(spark, f"{out}-progress", batch_id - 1)
        amount, hour = order_amount(F.col("value")).alias("amount"), F.window("timestamp", "1 hour").alias("hour")
        scanned = previous_max(new.select(*MESSAGE_KEY, "timestamp", "latest", hour, amount), partition, "offset", "timestamp", "before")
        seen = F.unix_micros(F.greatest("before", "latest"))
        late = F.coalesce(seen >= F.unix_micros("hour.end") + PUBLISH_SECONDS * 1_000_000, F.lit(False))
        total = lambda counted: F.sum(F.when(counted, F.col("amount")).otherwise(0.0))
        sums = (scanned.where("amount IS NOT NULL").withColumn("late", late).groupBy(F.col("hour.start").alias("hour_start"))
                .agg(total(~F.col("late")).alias("first_amount"), total(F.col("late")).alias("late_amount"), F.count_if("late").alias("late_orders")))
        write_batch(sums, out, batch_id, REVENUE_SCHEMA, _revenue)
        new.unpersist()

    return start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


def restated_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Every hour's revenue as first published, what late orders added, and both together."""
    return _revenue(read_batches(spark, out, REVENUE_SCHEMA)).withColumn("amount", F.col("first_amount") + F.col("late_amount"))


# ---------------------------------------------------------------- silent buyers

def _arrivals(rows: DataFrame) -> DataFrame:
    """One row for each order, and one for the latest time."""
    latest = rows.agg(F.max("timestamp").alias("timestamp")).where("timestamp IS NOT NULL")
    none = [F.lit(None).cast(t).alias(c) for c, t in (("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("user", "string"))]
    return (rows.where("user IS NOT NULL").dropDuplicates(MESSAGE_KEY).select(*MESSAGE_KEY, "user", "timestamp")
            .union(latest.select(*none, "timestamp")))


def order_arrivals_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stores who ordered when, once for each message, however often it is delivered."""
    def write(batch: DataFrame, batch_id: int) -> None:
        user = F.when(is_order(F.col("value")), F.substring_index("value", " ", 1))
        write_batch(_arrivals(batch.select(*MESSAGE_KEY, user.alias("user"), "timestamp")), out, batch_id, ARRIVAL_SCHEMA, _arrivals)

    return start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


def silent_buyers(spark: SparkSession, out: str) -> DataFrame:
    """Alerts as of the latest message: a late order takes back an alert that it disproves."""
    arrivals = _arrivals(read_batches(spark, out, ARRIVAL_SCHEMA))
    latest = arrivals.agg(F.max("timestamp")).first()[0]
    return silences(arrivals.where("user IS NOT NULL"), F.lit(latest).cast("timestamp"))


# ---------------------------------------------------------------- runs over tables

def run_restated_revenue_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "restated_revenue")
    finish(restated_revenue_stream(read_table_stream(spark, base_dir, "order_messages"), f"{folder}/hours", f"{folder}/checkpoint"))
    return restated_revenue(spark, f"{folder}/hours")


def run_silent_buyers_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "silent_buyers")
    finish(order_arrivals_stream(read_table_stream(spark, base_dir, "order_messages"), f"{folder}/arrivals", f"{folder}/checkpoint"))
    return silent_buyers(spark, f"{folder}/arrivals")
