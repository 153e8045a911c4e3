"""Order messages from a topic: validation, revenue, leaderboards, buyer sets and audits.

A message value is ``user ip category product amount`` separated by single
spaces.  It is valid when it has at least five fields and field 4, without
surrounding whitespace, is a finite decimal number; extra fields are ignored.
A message delivered again (same topic, partition and offset) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.geomean import geometric_mean
from kestrel.functions.numbers import double_value, strip_whitespace
from kestrel.operators import sets
from kestrel.operators.ranking import ordinal, top_n_per_group
from kestrel.operators.scans import previous_max
from kestrel.operators.stored import stored
from kestrel.plans.common import Parsed, field, split_fields
from kestrel.plans.ip_location import checked_rules, locate
from kestrel.session import run_folder
from kestrel.sources.files import read_table
from kestrel.functions.network import ipv4_to_number

MESSAGE_KEY = ["topic", "partition", "offset"]
TOTAL_KEY = "TOTAL_INCOME"  # key of the all-time revenue total

# Category names used by the buyer-set reports: phones, computers, home
# appliances, clothing and food.
PHONES, COMPUTERS, APPLIANCES, CLOTHING, FOOD = "手机", "电脑", "家电", "服装", "食品"


def order_amount(value: Column) -> Column:
    """The amount that the value of a message holds, null unless it is a valid order."""
    return double_value(strip_whitespace(field(split_fields(value, " "), 4)))


def is_order(value: Column) -> Column:
    """True for the value of a valid order message, never null."""
    return order_amount(value).isNotNull()


def _with_fields(messages: DataFrame) -> DataFrame:
    f = split_fields(F.col("value"), " ")
    amount = double_value(strip_whitespace(field(f, 4)))
    return messages.select(
        *MESSAGE_KEY, "timestamp", "value",
        field(f, 0).alias("user"), field(f, 1).alias("ip"), field(f, 2).alias("category"),
        field(f, 3).alias("product"), amount.alias("amount"), is_order(F.col("value")).alias("_ok"))


def parse_order_messages(messages: DataFrame, dedupe: bool = True) -> Parsed:
    """Typed orders (one per message key) and the rejected records."""
    parsed = _with_fields(messages)
    valid = parsed.where("_ok").drop("_ok", "value")
    if dedupe:
        valid = valid.dropDuplicates(MESSAGE_KEY)
    rejected = parsed.where(~F.col("_ok")).select(*MESSAGE_KEY, "value")
    return Parsed(valid, rejected)


def valid_orders(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    return parse_order_messages(messages, dedupe).valid


def located_orders(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Orders with the buyer's ``province`` (unknown for unlocatable addresses)."""
    return locate(orders.withColumn("ip_num", ipv4_to_number(F.col("ip"))), rules)


# ---------------------------------------------------------------- revenue

def revenue_total(orders: DataFrame) -> DataFrame:
    """One row: summed amount and number of orders (0 and 0 for no orders)."""
    return orders.agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
                      F.count(F.lit(1)).alias("orders"))


def revenue_by(orders: DataFrame, *keys: str) -> DataFrame:
    return orders.groupBy(*keys).agg(F.sum("amount").alias("amount"),
                                     F.count(F.lit(1)).alias("orders"))


def amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 amount per category (rank error <= 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def geometric_mean_by_category(orders: DataFrame) -> DataFrame:
    return orders.groupBy("category").agg(geometric_mean(F.col("amount")).alias("gm"))


# ---------------------------------------------------------------- leaderboards

def spend_scores(orders: DataFrame) -> DataFrame:
    """Total spend per (category, user)."""
    return orders.groupBy("category", "user").agg(F.sum("amount").alias("score"))


def leaderboard(orders: DataFrame) -> DataFrame:
    """Zero-based ranks in both directions inside each category.

    rank_asc orders by score then user ascending; rank_desc is its exact mirror
    (score then user descending), so rank_desc = members - 1 - rank_asc.
    """
    scores = spend_scores(orders)
    ranked = ordinal(scores, ["score", "user"], group=["category"], name="_pos")
    sizes = ranked.groupBy("category").agg(F.max("_pos").alias("_members"))
    out = ranked.join(sizes, "category")
    rank_asc = (F.col("_pos") - 1).cast("int")
    return out.select("category", "user", "score", rank_asc.alias("rank_asc"),
                      (F.col("_members") - F.col("_pos")).cast("int").alias("rank_desc"))


def leaderboard_slice(orders: DataFrame, first: int = 0, last: int = 9) -> DataFrame:
    """Members whose descending rank lies in ``first..last``, best first."""
    top = top_n_per_group(spend_scores(orders), ["category"],
                          [F.col("score").desc(), F.col("user").desc()], last + 1, "_rk")
    return top.where(F.col("_rk") - 1 >= first).select(
        "category", "user", "score", (F.col("_rk") - 1).cast("int").alias("rank_desc"))


def split_by_score(scores: DataFrame, low: float, high: float) -> tuple[DataFrame, DataFrame]:
    """(selected, remaining): members whose score lies in ``low..high``, placed within their category, and all others."""
    selected = F.col("score").between(low, high)
    placed = stored(ordinal(scores.where(selected), [F.col("score").desc(), F.col("user").desc()], group=["category"]), "selected-members")
    sizes = placed.groupBy("category").agg(F.count(F.lit(1)).alias("in_band"))
    return placed.join(sizes, "category").withColumn("position", F.col("position").cast("int")), scores.where(~selected)


def buyer_profiles(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per buyer: orders, amount, first and last order, commonest category and province (ties: the smallest)."""
    kinds = stored(located_orders(orders, rules).groupBy("user", "category", "province")
                   .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"),
                        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")), "orders-by-kind")
    profiles = kinds.groupBy("user").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"),
                                         F.min("first").alias("first_order_at"), F.max("last").alias("last_order_at"))
    for kind in ("category", "province"):
        counted = kinds.groupBy("user", kind).agg((-F.sum("orders")).alias("n"))
        profiles = profiles.join(counted.groupBy("user").agg(F.min(F.struct("n", kind))[kind].alias(f"top_{kind}")), "user")
    return profiles


# ---------------------------------------------------------------- audits

def late_orders(messages: DataFrame, max_lag_seconds: int = 60) -> DataFrame:
    """Messages more than ``max_lag_seconds`` behind an earlier message of their partition."""
    distinct = messages.select(*MESSAGE_KEY, "timestamp").dropDuplicates(MESSAGE_KEY)
    scanned = previous_max(distinct, ["topic", "partition"], "offset", "timestamp", "_m")
    lag = (F.unix_micros("_m") - F.unix_micros("timestamp")) / 1_000_000.0
    return (scanned.withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > max_lag_seconds)
            .select(*MESSAGE_KEY, "timestamp", "lag_seconds"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Keys delivered more than once, with their copy count and whether all copies agree."""
    repeated = messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    payload = F.struct("timestamp", "key", "value")
    grouped = messages.join(repeated, MESSAGE_KEY).groupBy(*MESSAGE_KEY, "copies").agg(
        F.min(payload).alias("_lo"), F.max(payload).alias("_hi"))
    return grouped.select(
        *MESSAGE_KEY, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_payload"))


# ---------------------------------------------------------------- runs over tables

def _orders(spark: SparkSession, base_dir: str, dedupe: bool = True) -> DataFrame:
    return valid_orders(read_table(spark, base_dir, "order_messages"), dedupe)


def run_parse_order_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parse_order_messages(read_table(spark, base_dir, "order_messages"))
    parsed.quarantine(run_folder(spark, "order_messages_rejected"))
    return parsed.valid.select(*MESSAGE_KEY, "user", "ip", "category", "product", "amount")


def run_order_revenue_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_total(_orders(spark, base_dir))


def run_order_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by(_orders(spark, base_dir), "category")


def run_order_revenue_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = checked_rules(read_table(spark, base_dir, "ip_rules"))
    return revenue_by(located_orders(_orders(spark, base_dir), rules), "province")


def run_revenue_by_province_and_category(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = checked_rules(read_table(spark, base_dir, "ip_rules"))
    return revenue_by(located_orders(_orders(spark, base_dir), rules), "province", "category")


def run_approx_order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return amount_quantiles(_orders(spark, base_dir))


def run_geometric_mean_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return geometric_mean_by_category(_orders(spark, base_dir))


def run_category_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return leaderboard(_orders(spark, base_dir))


def run_leaderboard_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return leaderboard_slice(_orders(spark, base_dir), 0, 9)


def run_leaderboard_score_band(spark: SparkSession, base_dir: str, low: float = 1000.0, high: float = 5000.0) -> DataFrame:
    """Buyers in the band; the leaderboard without them is written to the run folder."""
    scores = spend_scores(_orders(spark, base_dir)).withColumn("score", F.round("score", 2))
    selected, remaining = split_by_score(stored(scores, "leaderboard"), low, high)
    remaining.write.parquet(run_folder(spark, "remaining_leaderboard"))
    return selected.select("category", "user", "score", "position", "in_band")


def run_buyer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyer_profiles(_orders(spark, base_dir), checked_rules(read_table(spark, base_dir, "ip_rules")))


def _buyer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    # Set membership ignores repeats, so no de-duplication by message key is needed.
    return _orders(spark, base_dir, dedupe=False).select("category", "user")


def run_members_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return sets.members_union(_buyer_pairs(spark, base_dir), "category", "user", [PHONES, COMPUTERS])


def run_members_intersect(spark: SparkSession, base_dir: str) -> DataFrame:
    return sets.members_intersect(_buyer_pairs(spark, base_dir), "category", "user",
                                  [PHONES, CLOTHING, FOOD])


def run_members_except(spark: SparkSession, base_dir: str) -> DataFrame:
    return sets.members_except(_buyer_pairs(spark, base_dir), "category", "user", PHONES,
                               [COMPUTERS, APPLIANCES])


def run_set_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    return sets.membership(_buyer_pairs(spark, base_dir), "category", "user", PHONES, COMPUTERS)


def run_set_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return sets.set_sizes(_buyer_pairs(spark, base_dir), "category", "user")


def run_late_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_orders(read_table(spark, base_dir, "order_messages"))


def run_duplicate_message_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_messages(read_table(spark, base_dir, "order_messages"))
