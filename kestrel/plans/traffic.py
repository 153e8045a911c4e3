"""How clients use the site: hits per provider and status, sessions and page flow, traffic against sales.

A client is one address number.  Its lines are first reduced within short spans
of time, so the work that follows for one client grows with the length of the
log and not with its traffic: a crawler with a third of all lines is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.network import ipv4_to_number
from kestrel.operators.stored import stored
from kestrel.plans.common import field, split_fields
from kestrel.plans.ip_location import checked_rules, locate, parse_access_log
from kestrel.plans.orders import valid_orders
from kestrel.sources.files import read_table

#: A client that stays away for longer than this begins a new session.
PAUSE_SECONDS = 30 * 60


def hits_by_isp(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Hits per internet provider; unlocatable and malformed addresses count as unknown."""
    points = parse_access_log(access_lines).where("kept").select("ip_num")
    located = locate(points, checked_rules(rule_lines, "isp"), "isp")
    return located.groupBy("isp").agg(F.count(F.lit(1)).alias("counts"))


def status_histogram(access_lines: DataFrame) -> DataFrame:
    """Lines per hour and HTTP status; lines without a valid time or a status field are left out."""
    status = field(split_fields(F.col("line"), r"\|"), 6)
    timed = parse_access_log(access_lines, status.alias("status")).where("event_time IS NOT NULL AND status IS NOT NULL")
    return (timed.groupBy(F.window("event_time", "1 hour").start.alias("hour_start"), "status")
            .agg(F.count(F.lit(1)).alias("counts")))


def span_of(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / seconds)


def session_spans(spans: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Adds ``session_start`` to (ip_num, span, first, last), one row for each span of a client that has lines.

    Lines of one client within one span as long as the pause are always of one
    session, so sessions are told apart between spans only.
    """
    in_time = Window.partitionBy("ip_num").orderBy("span")
    away = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    opens = F.coalesce(away > pause_seconds * 1_000_000, F.lit(True))
    return (spans.withColumn("opened", F.when(opens, F.col("first")))
            .withColumn("session_start", F.last("opened", ignorenulls=True).over(in_time)).drop("opened"))


def session_counts(lines: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per session: ip_num, session_start, session_end, visits."""
    spans = (parse_access_log(lines).where("ip_num IS NOT NULL AND event_time IS NOT NULL")
             .groupBy("ip_num", span_of(F.col("event_time"), pause_seconds).alias("span"))
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n")))
    return (session_spans(spans, pause_seconds).groupBy("ip_num", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("visits")))


def page_flow(lines: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Steps from each page to the page that the same client opened next, within the pause.

    A page is the host and the path without its query.  A line repeated verbatim
    counts once; lines of one client and time run in the order of their text.
    Lines are chained within each minute, then each minute's last with the next
    minute's first.
    """
    f = split_fields(F.col("line"), r"\|")
    page = F.concat(field(f, 2), F.substring_index(field(f, 3), "?", 1))
    views = (parse_access_log(lines.select("line").distinct(), "line", page.alias("page"))
             .where("ip_num IS NOT NULL AND event_time IS NOT NULL AND page IS NOT NULL")
             .select("ip_num", span_of(F.col("event_time"), 60).alias("minute"), F.struct("event_time", "line", "page").alias("view")))
    views = stored(views, "page-views")
    inside = (views.withColumn("next", F.lead("view").over(Window.partitionBy("ip_num", "minute").orderBy("view")))
              .select("view", "next"))
    minutes = views.groupBy("ip_num", "minute").agg(F.min("view").alias("first"), F.max("view").alias("view"))
    across = (minutes.withColumn("next", F.lead("first").over(Window.partitionBy("ip_num").orderBy("minute")))
              .select("view", "next"))
    apart = F.unix_micros("next.event_time") - F.unix_micros("view.event_time")
    return (inside.union(across).where(apart <= pause_seconds * 1_000_000)
            .groupBy(F.col("view.page").alias("from_page"), F.col("next.page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("steps")))


def daily_traffic_and_sales(access_lines: DataFrame, messages: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Hits, orders and revenue per UTC day and province; 0 where there are none."""
    day = lambda time: F.date_from_unix_date(span_of(time, 86_400).cast("int")).alias("day")
    zero = F.lit(0).cast("long")
    hits = (parse_access_log(access_lines).where("kept AND event_time IS NOT NULL").groupBy(day(F.col("event_time")), "ip_num")
            .agg(F.count(F.lit(1)).alias("hits"), zero.alias("orders"), F.lit(0.0).alias("amount")))
    sales = (valid_orders(messages).groupBy(day(F.col("timestamp")), ipv4_to_number(F.col("ip")).alias("ip_num"))
             .agg(zero.alias("hits"), F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))
    located = locate(hits.union(sales), checked_rules(rule_lines))
    return located.groupBy("day", "province").agg(*[F.sum(c).alias(c) for c in ("hits", "orders", "amount")])


# ---------------------------------------------------------------- runs over tables

def whole_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_lines").select("line").union(read_table(spark, base_dir, "client_lines").select("line"))


def run_hits_by_isp(spark: SparkSession, base_dir: str) -> DataFrame:
    return hits_by_isp(read_table(spark, base_dir, "access_lines"), read_table(spark, base_dir, "ip_rules"))


def run_status_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_histogram(read_table(spark, base_dir, "access_lines"))


def run_session_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_counts(whole_log(spark, base_dir))


def run_page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_flow(whole_log(spark, base_dir))


def run_daily_traffic_and_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_traffic_and_sales(*[read_table(spark, base_dir, t) for t in ("access_lines", "order_messages", "ip_rules")])
