"""What clients go through on the site: paths to an order, abandoned carts, outages and peak load.

A client is one address number; a session ends at a pause of more than half an
hour.  No step puts all lines of one client into one task: they are reduced to
distinct times first, and scans run over stretches of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.operators.range_join import overlap_join
from kestrel.operators.scans import previous_max
from kestrel.operators.stored import stored
from kestrel.plans.common import field, split_fields
from kestrel.plans.ip_location import parse_access_log
from kestrel.plans.traffic import PAUSE_SECONDS, session_counts, session_spans, span_of, whole_log

#: Pages on the way to an order, in the order in which clients reach them.
STEPS = ("/item/list", "/item/detail", "/cart/add", "/order/submit")
CART, ORDER = 3, 4  # numbers of the last two steps
#: Search and promotion pages, the last one named "topic/spring".
TOUCH_PAGES = ("/search", "/promo/spring", "/专题/春季")
#: An order belongs to a cart that was filled at most this long before.
CART_SECONDS = 30 * 60
STEP_SCHEMA = "ip_num bigint, at timestamp, step int"


def page_views(lines: DataFrame) -> DataFrame:
    """(ip_num, at, page) of every line with a valid time and address; page is null on lines without one."""
    page = F.substring_index(field(split_fields(F.col("line"), r"\|"), 3), "?", 1)
    return (parse_access_log(lines, page.alias("page")).where("ip_num IS NOT NULL AND event_time IS NOT NULL")
            .select("ip_num", F.col("event_time").alias("at"), "page"))


# ---------------------------------------------------------------- paths to an order

def merge_steps(steps: DataFrame) -> DataFrame:
    """Reduces (ip_num, at, step) to what sessions and paths depend on; merging parts first gives the same.

    Each time of a numbered step stays; of all lines, which count as step 0, the
    first and last of each half hour do.
    """
    ends = steps.groupBy("ip_num", span_of(F.col("at"), PAUSE_SECONDS)).agg(F.array(F.min("at"), F.max("at")).alias("ends"))
    return (steps.where("step > 0").select("ip_num", "at", "step").distinct()
            .union(ends.select("ip_num", F.explode(F.array_distinct("ends")), F.lit(0))))


def client_steps(lines: DataFrame) -> DataFrame:
    """(ip_num, at, step) of access lines, reduced by `merge_steps`."""
    number = F.coalesce(F.array_position(F.lit(list(STEPS)), F.col("page")), F.lit(0)).cast("int")
    return merge_steps(page_views(lines).select("ip_num", "at", number.alias("step")))


def purchase_funnel(steps: DataFrame) -> DataFrame:
    """Sessions per UTC day on which they start, and how many of them reach each step in order."""
    steps = stored(steps.withColumn("span", span_of(F.col("at"), PAUSE_SECONDS)), "client-steps")
    spans = steps.groupBy("ip_num", "span").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    spans = stored(session_spans(spans).select("ip_num", "span", "session_start"), "session-spans")
    numbered = stored(steps.where("step > 0").join(spans, ["ip_num", "span"]).select("ip_num", "session_start", "step", "at"), "session-steps")
    session = ["ip_num", "session_start"]
    reached = spans.select(*session).distinct().withColumn("since", F.col("session_start"))
    levels = reached.select("session_start", F.lit(0).alias("level"))
    for step in range(1, len(STEPS) + 1):
        reached = (numbered.where(F.col("step") == step).join(reached, session).where("at >= since")
                   .groupBy(*session).agg(F.min("at").alias("since")))  # the earliest moment leaves most room for the next step
        levels = levels.union(reached.select("session_start", F.lit(step)))
    day = F.date_from_unix_date(span_of(F.col("session_start"), 86_400).cast("int"))
    return levels.groupBy(day.alias("day")).agg(
        *[F.count_if(F.col("level") == i).alias(name) for i, name in enumerate(("sessions", "listed", "viewed", "carted", "ordered"))])


def cart_outcomes(steps: DataFrame, seen_until: Column | None = None) -> DataFrame:
    """(ip_num, added_at, ordered_at) for every cart addition; ordered_at is null for an abandoned cart.

    An addition belongs to the client's first order within the half hour that
    begins with it.  With ``seen_until``, additions whose half hour had not
    passed by then are left out unless an order came: they are still open.
    """
    half_hour = span_of(F.col("at"), CART_SECONDS)
    moments = (steps.where(F.col("step").isin(CART, ORDER)).groupBy("ip_num", half_hour.alias("span"), "at")
               .agg(F.max(F.col("step") == CART).alias("added"), F.max(F.when(F.col("step") == ORDER, F.col("at"))).alias("order_at")))
    moments = stored(moments, "cart-moments")
    onward = Window.partitionBy("ip_num", "span").orderBy("at").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    following = moments.groupBy("ip_num", (F.col("span") - 1).alias("span")).agg(F.min("order_at").alias("following"))
    nearest = F.coalesce("inside", "following")
    soon = F.unix_micros(nearest) - F.unix_micros("at") <= CART_SECONDS * 1_000_000
    found = (moments.withColumn("inside", F.min("order_at").over(onward)).where("added").join(following, ["ip_num", "span"], "left")
             .select("ip_num", F.col("at").alias("added_at"), F.when(soon, nearest).alias("ordered_at")))
    if seen_until is None:
        return found
    return found.where(F.col("ordered_at").isNotNull() | (F.unix_micros("added_at") + CART_SECONDS * 1_000_000 < F.unix_micros(seen_until)))


def order_attribution(lines: DataFrame) -> DataFrame:
    """Every order with the client's last search or promotion page strictly before it, null if there is none.

    A scan carries the latest touch of each client onward within stretches of
    time and from one stretch to the next.
    """
    touch = F.when(F.col("page").isin(*TOUCH_PAGES), F.col("page"))
    moments = (page_views(lines).where(F.col("page").isin(*TOUCH_PAGES, STEPS[-1])).groupBy("ip_num", "at")
               .agg(F.min(touch).alias("page"), F.max(F.col("page") == STEPS[-1]).alias("ordered")))
    events = stored(moments.select("ip_num", F.unix_micros("at").alias("moment"), "at", "ordered",
                                   F.when(F.col("page").isNotNull(), F.struct("at", "page")).alias("touch")), "client-moments")
    carried = previous_max(events, ["ip_num"], "moment", "touch", "last_touch", chunk_bits=37)  # stretches of about 38 hours
    return carried.where("ordered").select("ip_num", F.col("at").alias("ordered_at"), F.col("last_touch.at").alias("touched_at"),
                                           F.col("last_touch.page").alias("touch_page"))


# ---------------------------------------------------------------- load and outages

def peak_sessions(lines: DataFrame) -> DataFrame:
    """(hour_start, peak, peak_at): the most sessions open at one moment of each hour, and the first such moment.

    Every session opens at its first line and closes right after its last.  The
    changes are added up per moment, then within each hour, on top of what is
    still open from earlier hours.
    """
    hour_micros = 3_600_000_000
    moments = F.inline(F.array(F.struct(F.unix_micros("session_start").alias("moment"), F.lit(1).alias("change")),
                               F.struct((F.unix_micros("session_end") + 1).alias("moment"), F.lit(-1).alias("change"))))
    changes = session_counts(lines).select(moments).groupBy("moment").agg(F.sum("change").alias("change"))
    changes = stored(changes.withColumn("hour", F.floor(F.col("moment") / hour_micros)), "session-changes")
    in_time = Window.orderBy("hour")  # one row for each hour
    hours = changes.groupBy("hour").agg(F.sum("change").alias("net"))
    hours = hours.select("hour", F.sum("net").over(in_time).alias("after"), F.lead("hour").over(in_time).alias("next"))
    hours = stored(hours.withColumn("carried", F.coalesce(F.lag("after").over(in_time), F.lit(0))), "open-sessions")
    inside = Window.partitionBy("hour").orderBy("moment")
    running = (changes.withColumn("open", F.sum("change").over(inside)).join(hours, "hour")
               .select("hour", "moment", (F.col("open") + F.col("carried")).alias("open")))
    begun = hours.select("hour", (F.col("hour") * hour_micros).alias("moment"), F.col("carried").alias("open"))
    quiet = (hours.where("next > hour + 1").select(F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), "after")
             .select("hour", F.col("hour") * hour_micros, "after"))
    best = F.max(F.struct("open", (-F.col("moment")).alias("earlier")))
    return (running.union(begun).union(quiet).where("open > 0").groupBy("hour").agg(best.alias("best"))
            .select(F.timestamp_micros(F.col("hour") * hour_micros).alias("hour_start"), F.col("best.open").alias("peak"),
                    F.timestamp_micros(-F.col("best.earlier")).alias("peak_at")))


def outages(lines: DataFrame) -> DataFrame:
    """(outage_start, outage_end, errors): longest runs of minutes in which at least a fifth of the lines are server errors."""
    status = field(split_fields(F.col("line"), r"\|"), 6)
    timed = parse_access_log(lines, status.alias("status")).where("event_time IS NOT NULL AND status IS NOT NULL")
    failed = F.count_if(F.col("status").rlike(r"^5[0-9]{2}\z"))
    minutes = (timed.groupBy(span_of(F.col("event_time"), 60).alias("minute")).agg(failed.alias("errors"), F.count(F.lit(1)).alias("all"))
               .where("5 * errors >= all"))
    run = F.col("minute") - F.row_number().over(Window.orderBy("minute"))  # one row for each failing minute
    return (minutes.withColumn("run", run).groupBy("run")
            .agg(F.timestamp_seconds(F.min("minute") * 60).alias("outage_start"), F.timestamp_seconds((F.max("minute") + 1) * 60).alias("outage_end"),
                 F.sum("errors").alias("errors")).drop("run"))


def outage_impact(lines: DataFrame) -> DataFrame:
    """Every outage with the client sessions that overlap it and those whose last line lies in it."""
    found = stored(outages(lines), "outages")
    ranges = found.select("outage_start", F.unix_micros("outage_start").alias("o_first"), (F.unix_micros("outage_end") - 1).alias("o_last"))
    sessions = session_counts(lines).select(F.unix_micros("session_start").alias("s_first"), F.unix_micros("session_end").alias("s_last"))
    hit = (overlap_join(sessions, ("s_first", "s_last"), ranges, ("o_first", "o_last"), 3_600_000_000)
           .groupBy("outage_start").agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("s_last") <= F.col("o_last")).alias("ended")))
    none = F.lit(0).cast("bigint")
    return (found.join(hit, "outage_start", "left")
            .select("outage_start", "outage_end", "errors", F.coalesce("sessions", none).alias("sessions"), F.coalesce("ended", none).alias("ended")))


# ---------------------------------------------------------------- runs over tables

def run_order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_attribution(whole_log(spark, base_dir))


def run_peak_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_sessions(whole_log(spark, base_dir))


def run_outage_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_impact(whole_log(spark, base_dir))
