"""Who keeps buying: retention by first day, buyers who fall silent, and a cube of distinct buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.operators.stored import stored
from kestrel.plans.ip_location import checked_rules
from kestrel.plans.orders import located_orders, valid_orders
from kestrel.sources.files import read_table

#: A buyer is silent after so many hours without an order.
SILENT_HOURS = 48
#: Orders that make a buyer a regular one.
REGULAR_ORDERS = 5
#: Size of a buyer summary as a power of two; its estimates have a standard error of 0.4 percent.
SUMMARY_BITS = 16
CUBE_KEYS = ["day", "category", "province"]


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def buyer_retention(orders: DataFrame) -> DataFrame:
    """(first_day, days_since, buyers, share): how many buyers won on a day order again so many days later.

    A buyer counts once a day, so the work for one buyer grows with the number
    of days and not with their orders.
    """
    days = orders.select("user", utc_day(F.col("timestamp")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user"))
    counts = (days.withColumn("first_day", first).groupBy("first_day", F.date_diff("day", "first_day").alias("days_since"))
              .agg(F.count(F.lit(1)).alias("buyers")))
    everyone = F.max("buyers").over(Window.partitionBy("first_day"))  # all of them order on day 0
    return counts.withColumn("share", F.col("buyers") / everyone)


def silences(orders: DataFrame, until: Column, hours: int = SILENT_HOURS, regular: int = REGULAR_ORDERS) -> DataFrame:
    """(user, last_order_at, alert_at, orders): every time a regular buyer stayed away for longer than ``hours``.

    ``until`` is the present; a silence that lasts until then counts too.
    ``orders`` are the buyer's orders up to the last one before the silence.
    Orders within one hour are added up first, as no silence lies between them.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    busy = orders.groupBy("user", hour.alias("hour")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
    in_time = Window.partitionBy("user").orderBy("hour")
    back = F.coalesce(F.lead("first").over(in_time), until)
    seen = busy.withColumns({"back": back, "orders": F.sum("n").over(in_time)})
    alert = F.timestamp_micros(F.unix_micros("last") + hours * 3_600_000_000)
    return seen.where((F.col("back") > alert) & (F.col("orders") >= regular)).select("user", F.col("last").alias("last_order_at"), alert.alias("alert_at"), "orders")


def buyer_summaries(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """(day, category, province, summary): a mergeable summary of the buyers of each cell."""
    located = located_orders(orders.withColumn("day", utc_day(F.col("timestamp"))), rules)
    return located.groupBy(*CUBE_KEYS).agg(F.hll_sketch_agg("user", SUMMARY_BITS).alias("summary"))


def buyers_cube(summaries: DataFrame) -> DataFrame:
    """Estimated distinct buyers of every cell and every subtotal, from stored summaries alone; null stands for all."""
    return summaries.cube(*CUBE_KEYS).agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("buyers"))


# ---------------------------------------------------------------- runs over tables

def run_buyer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyer_retention(valid_orders(read_table(spark, base_dir, "order_messages"), dedupe=False))  # copies change nothing here


def run_buyers_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = valid_orders(read_table(spark, base_dir, "order_messages"), dedupe=False)
    return buyers_cube(stored(buyer_summaries(orders, checked_rules(read_table(spark, base_dir, "ip_rules"))), "buyer-summaries"))
