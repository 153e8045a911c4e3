"""Streaming jobs over the order topic.

Replays after a restart deliver the same (topic, partition, offset) again.
Exactly-once results come from a ledger of landed keys: each batch keeps only
the keys the ledger does not hold yet (looking only inside the offset ranges the
batch touches), writes them to the ledger folder of its batch id, and derives
its output from those new rows.  A re-run batch overwrites its own folders, so
at-least-once delivery of batches still yields each message once.  Folders of
finished batches are put together as the ledger grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.stored import stored
from kestrel.plans.ip_location import checked_rules
from kestrel.plans.orders import MESSAGE_KEY, TOTAL_KEY, is_order, located_orders, valid_orders
from kestrel.session import run_folder
from kestrel.sources.files import read_table, read_table_stream
from kestrel.streaming.runner import (DRAIN, EPOCH, MERGE_EVERY, exists, final_watermark, finish, last_merge, read_batches,
                                      remove_folders, start, write_batch, write_folder)

ORDER_LATENESS = "15 minutes"  # covers the promised ten minutes of disorder per partition
RELAY_PREFIX = ">>>>:"


def land_new(batch: DataFrame, batch_id: int, ledger: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Rows of ``batch`` whose message key the ledger has not seen, recorded in it.

    Only ledger files within the batch's range of offsets are read.  The ledger
    is read by the batch's schema, so one that a crash left without a finished
    file counts as empty.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(MESSAGE_KEY).persist()
    new = fresh
    if exists(spark, ledger):
        _merge_ledger(spark, ledger, batch.schema, batch_id, merge_every)
        lo, hi = fresh.agg(F.min("offset"), F.max("offset")).first()
        seen = (_read_ledger(spark, ledger, batch.schema)
                .where((F.col("batch_id") != batch_id) & F.col("offset").between(lo, hi))
                .select(*MESSAGE_KEY))
        new = fresh.join(seen, MESSAGE_KEY, "left_anti")
    write_folder(new.sortWithinPartitions("topic", "partition", "offset"), ledger, batch_id)
    fresh.unpersist()
    return spark.read.schema(batch.schema).parquet(f"{ledger}/batch_id={batch_id}")


def _merge_ledger(spark: SparkSession, ledger: str, schema: T.StructType, batch_id: int, merge_every: int) -> None:
    """Put the batches since the last merge into one sorted folder, once there are ``merge_every`` of them.

    All of them are committed, because ``batch_id`` has begun; so none can run
    again and change.  Rows merged before are not written again.
    """
    last = last_merge(spark, ledger)
    if batch_id - 1 - last >= merge_every:
        rows = _read_ledger(spark, ledger, schema).where((F.col("batch_id") > last) & (F.col("batch_id") < batch_id))
        write_folder(rows.drop("batch_id").orderBy(*MESSAGE_KEY), f"{ledger}-merged", batch_id - 1)
        remove_folders(spark, ledger, last + 1)


def _read_ledger(spark: SparkSession, ledger: str, schema: T.StructType) -> DataFrame:
    """All landed rows with a batch_id: that of their batch, or of the last one merged with it."""
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    rows, last = reader.parquet(ledger), last_merge(spark, ledger)
    if last < 0:
        return rows
    return reader.parquet(f"{ledger}-merged").where(F.col("batch_id") <= last).union(rows.where(F.col("batch_id") > last))


def landed(spark: SparkSession, ledger: str) -> DataFrame:
    """Every message landed so far, once."""
    return _read_ledger(spark, ledger, spark.read.parquet(ledger).drop("batch_id").schema).drop("batch_id")


def order_topic_landing(messages: DataFrame, ledger: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Land every distinct message of the topic once, as received."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            land_new(batch, batch_id, ledger)

    return start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


FAMILIES = ("total", "category", "province")
TOTALS_SCHEMA = "metric string, key string, amount double"
HOURLY_SCHEMA = "hour_start timestamp, province string, amount double, orders bigint"
#: Live totals are refreshed this often.
DASHBOARD_TRIGGER = {"processingTime": "5 seconds"}


def _batch_totals(orders: DataFrame, families: tuple[str, ...]) -> DataFrame:
    keys = [k for k in ("category", "province") if k in families]
    sets = ([[]] if "total" in families else []) + [[k] for k in keys]
    agg = orders.groupingSets(sets, *keys).agg(F.sum("amount").alias("amount"),
                                              *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    metric = F.lit("total")
    key = F.lit(TOTAL_KEY)
    for k in keys:
        metric = F.when(F.col(f"_g_{k}") == 0, F.lit(k)).otherwise(metric)
        key = F.when(F.col(f"_g_{k}") == 0, F.col(k)).otherwise(key)
    return agg.select(metric.alias("metric"), key.alias("key"), "amount")


def order_totals_stream(messages: DataFrame, rule_lines: DataFrame | None, ledger: str,
                        totals: str, checkpoint: str, families: tuple[str, ...] = FAMILIES,
                        trigger: dict = DASHBOARD_TRIGGER) -> StreamingQuery:
    """Running revenue (total, per category, per province) as durable per-batch deltas.

    Rules are parsed, checked and stored once, before the stream starts.  Each
    batch validates its records, keeps the messages not seen before, adds
    province labels, and writes ``(metric, key, amount)`` sums for its batch id;
    empty and all-junk batches write nothing.
    """
    rules = stored(checked_rules(rule_lines), "stream-rules") if "province" in families else None

    def write(batch: DataFrame, batch_id: int) -> None:
        orders = valid_orders(batch, dedupe=False).drop("timestamp")
        if orders.isEmpty():
            return
        new = land_new(orders, batch_id, ledger)
        if rules is not None:
            new = located_orders(new, rules)
        write_batch(_batch_totals(new, families), totals, batch_id, TOTALS_SCHEMA, _sums)

    return start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


def _sums(batches: DataFrame) -> DataFrame:
    return batches.groupBy("metric", "key").agg(F.sum("amount").alias("amount"))


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Current totals: the sum of all batch deltas per (metric, key)."""
    return _sums(read_batches(spark, totals, TOTALS_SCHEMA))


def _hourly_sums(batches: DataFrame) -> DataFrame:
    return batches.groupBy("hour_start", "province").agg(F.sum("amount").alias("amount"), F.sum("orders").alias("orders"))


def hourly_province_revenue_stream(messages: DataFrame, rule_lines: DataFrame, ledger: str, out: str, checkpoint: str,
                                   trigger: dict | None = None) -> StreamingQuery:
    """Durable per-batch revenue by hour and buyer province; late orders are added to their hour.

    Rules are parsed, checked and stored once, before the stream starts.
    """
    rules = stored(checked_rules(rule_lines), "stream-rules")

    def write(batch: DataFrame, batch_id: int) -> None:
        orders = valid_orders(batch, dedupe=False)
        if not orders.isEmpty():
            located = located_orders(land_new(orders, batch_id, ledger), rules)
            hour = F.window("timestamp", "1 hour").start.alias("hour_start")
            sums = located.groupBy(hour, "province").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("orders"))
            write_batch(sums, out, batch_id, HOURLY_SCHEMA, _hourly_sums)

    return start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


def read_hourly_province_revenue(spark: SparkSession, out: str) -> DataFrame:
    return _hourly_sums(read_batches(spark, out, HOURLY_SCHEMA))


def _hourly_revenue(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.window("timestamp", "1 hour").alias("w"), "category")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("orders"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "category", "amount", "orders"))


def windowed_category_revenue_stream(messages: DataFrame, out: str, checkpoint: str,
                                     delay: str = ORDER_LATENESS,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Hourly revenue per category, appended once no later record can reach the hour.

    Copies are dropped while their key is within the watermark; a copy older
    than the watermark is late and dropped by the same rule.
    """
    orders = (valid_orders(messages, dedupe=False).withWatermark("timestamp", delay)
              .dropDuplicatesWithinWatermark(MESSAGE_KEY))
    return start(_hourly_revenue(orders).writeStream.format("parquet").outputMode("append"),
                 checkpoint, trigger, out)


def relay(messages: DataFrame, prefix: str = RELAY_PREFIX) -> DataFrame:
    """Prefix every value (a null value relays as the text 'null') and drop the key."""
    return messages.select(F.lit(None).cast("string").alias("key"),
                           F.concat(F.lit(prefix), F.coalesce(F.col("value"), F.lit("null"))).alias("value"))


def route_orders(messages: DataFrame, clean_topic: str = "orders_checked") -> DataFrame:
    """(topic, key, value): valid orders name the clean topic, all other messages name none."""
    return messages.select(F.when(is_order(F.col("value")), F.lit(clean_topic)).alias("topic"), "key", "value")


def publish(messages: DataFrame, default_topic: str | None, checkpoint: str, brokers: str | None = None,
            folder: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish on Kafka, or into ``folder/topic=<topic>`` as files.

    A message's own ``topic``, if it has one, overrides the default.  The stream
    fails at a message that has neither, or an empty one.
    """
    topic = F.lit(default_topic).cast("string")
    if "topic" in messages.columns:
        topic = F.coalesce("topic", topic)
    named = messages.withColumn("topic", F.when(F.length(topic) > 0, topic).otherwise(
        F.raise_error(F.lit("a message has no topic, and there is no default"))))
    if brokers:
        return start(named.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers), checkpoint, trigger)
    return start(named.writeStream.format("parquet").partitionBy("topic").outputMode("append"), checkpoint, trigger, folder)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that :func:`publish` wrote as files."""
    return spark.read.schema("key string, value string, topic string").parquet(folder).select("topic", "key", "value")


# ---------------------------------------------------------------- runs over tables

def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table_stream(spark, base_dir, "order_messages")


def run_order_topic_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "order_landing")
    finish(order_topic_landing(_messages(spark, base_dir), f"{folder}/ledger", f"{folder}/checkpoint"))
    return landed(spark, f"{folder}/ledger").select(*MESSAGE_KEY, "timestamp", "key", "value")


def _run_totals(spark: SparkSession, base_dir: str, families: tuple[str, ...]) -> DataFrame:
    folder = run_folder(spark, "order_totals")
    rules = read_table(spark, base_dir, "ip_rules") if "province" in families else None
    finish(order_totals_stream(_messages(spark, base_dir), rules, f"{folder}/ledger",
                               f"{folder}/totals", f"{folder}/checkpoint", families, DRAIN))
    return read_totals(spark, f"{folder}/totals")


def run_order_dashboard_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_totals(spark, base_dir, FAMILIES)


def run_running_revenue_total(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = _run_totals(spark, base_dir, ("total",))
    return totals.where(F.col("metric") == "total").select("key", "amount")


def run_running_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = _run_totals(spark, base_dir, ("category",))
    return totals.where(F.col("metric") == "category").select(F.col("key").alias("category"), "amount")


def run_running_revenue_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = _run_totals(spark, base_dir, ("province",))
    return totals.where(F.col("metric") == "province").select(F.col("key").alias("province"), "amount")


def run_windowed_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "hourly_category_revenue")
    out = f"{folder}/out"
    q = finish(windowed_category_revenue_stream(_messages(spark, base_dir), out, f"{folder}/checkpoint"))
    mark = final_watermark(q) or EPOCH
    schema = ("window_start timestamp, window_end timestamp, category string, amount double, "
              "orders bigint")
    closed = spark.read.schema(schema).parquet(out).where(F.col("window_end") <= F.lit(mark))
    recent = F.col("timestamp") >= F.lit(mark) - F.expr("INTERVAL 1 HOUR")  # all that open windows hold
    all_orders = valid_orders(read_table(spark, base_dir, "order_messages").where(recent))
    still_open = _hourly_revenue(all_orders).where(F.col("window_end") > F.lit(mark))
    return closed.unionByName(still_open).drop("window_end")


def run_message_relay_stream(spark: SparkSession, base_dir: str, target_topic: str = "orders_relayed") -> DataFrame:
    folder = run_folder(spark, "relay")
    finish(publish(relay(_messages(spark, base_dir)), target_topic, f"{folder}/checkpoint", folder=f"{folder}/topics"))
    return published(spark, f"{folder}/topics").drop("topic")


def run_order_dead_letter_stream(spark: SparkSession, base_dir: str, rejected_topic: str = "orders_rejected") -> DataFrame:
    folder = run_folder(spark, "routed_orders")
    finish(publish(route_orders(_messages(spark, base_dir)), rejected_topic, f"{folder}/checkpoint", folder=f"{folder}/topics"))
    return published(spark, f"{folder}/topics")


def run_hourly_order_revenue_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "hourly_province_revenue")
    finish(hourly_province_revenue_stream(_messages(spark, base_dir), read_table(spark, base_dir, "ip_rules"),
                                          f"{folder}/ledger", f"{folder}/out", f"{folder}/checkpoint"))
    return read_hourly_province_revenue(spark, f"{folder}/out")
