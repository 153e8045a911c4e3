"""Where do hits come from?  Address-range rules, access logs and province counts.

Rule lines are ``|``-separated; zero-based fields 2 and 3 are the inclusive
numeric bounds of an address range and field 6 its province.  Access lines are
``|``-separated with the time in field 0 and the client address in field 1.
Addresses are located with the bucketed range join of
:mod:`kestrel.operators.range_join`, never with a nested loop.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.network import MAX_IPV4, ipv4_to_number
from kestrel.functions.numbers import DIGITS
from kestrel.operators.range_join import (BUCKET_BITS, assert_no_overlaps, expand_ranges, find_overlaps, range_join,
                                         range_lookup)
from kestrel.operators.scans import previous_max
from kestrel.operators.stored import stored
from kestrel.plans.common import Parsed, field, split_fields
from kestrel.session import UNKNOWN_PROVINCE, run_folder
from kestrel.sources.files import read_table

log = logging.getLogger("kestrel")


# ---------------------------------------------------------------- rules

#: Field of a rule line that holds each label.
RULE_LABELS = {"province": 6, "isp": 9}


def _rule_fields(lines: DataFrame, label: str = "province") -> DataFrame:
    f = split_fields(F.col("line"), r"\|")
    start_txt, end_txt = field(f, 2), field(f, 3)
    start = start_txt.try_cast("decimal(38,0)")
    end = end_txt.try_cast("decimal(38,0)")
    well_formed = ((F.size(f) > RULE_LABELS[label]) & start_txt.rlike(DIGITS) & end_txt.rlike(DIGITS)
                   & start.isNotNull() & end.isNotNull() & (start <= end))
    return lines.select("line", start.alias("_start"), end.alias("_end"),
                        field(f, RULE_LABELS[label]).alias(label),
                        F.coalesce(well_formed, F.lit(False)).alias("_ok"))


def parse_ip_rules(lines: DataFrame) -> Parsed:
    """Typed rules ``(start_num, end_num, province)`` and the rejected lines.

    Valid: at least 7 fields, fields 2 and 3 non-empty ASCII digit runs with
    start <= end < 2^32.  Other fields are ignored, so a trailing carriage
    return does not matter; province is kept exactly, possibly ''.
    """
    parsed = _rule_fields(lines)
    ok = F.col("_ok") & (F.col("_end") <= F.lit(MAX_IPV4))
    valid = parsed.where(ok).select(F.col("_start").cast("bigint").alias("start_num"),
                                    F.col("_end").cast("bigint").alias("end_num"), "province")
    rejected = parsed.where(~ok).select("line")
    return Parsed(valid, rejected)


def lookup_rules(lines: DataFrame, label: str = "province") -> DataFrame:
    """Rules usable for address lookup: the well-formed ones, bounds clamped to IPv4.

    A rule whose range reaches past 255.255.255.255 is cut there, and one that
    starts past it can hold no address; neither changes any lookup.  A line
    repeated verbatim is one rule; different lines are different rules.
    """
    parsed = _rule_fields(lines.dropDuplicates(["line"]), label).where(F.col("_ok") & (F.col("_start") <= F.lit(MAX_IPV4)))
    return parsed.select(F.col("_start").cast("bigint").alias("start_num"),
                         F.least(F.col("_end"), F.lit(MAX_IPV4)).cast("bigint").alias("end_num"),
                         label)


def rule_overlaps(lines: DataFrame) -> DataFrame:
    """Every pair of distinct well-formed rule lines whose inclusive ranges share an address.

    A line repeated verbatim is one rule.  Bounds above 2^32 are bucketed
    together, so the bucket expansion stays bounded even for malformed wide
    ranges.
    """
    parsed = _rule_fields(lines.dropDuplicates(["line"])).where("_ok")
    ranges = parsed.select(F.col("_start").try_cast("bigint").alias("start_num"),
                           F.col("_end").try_cast("bigint").alias("end_num"))
    ranges = ranges.where(F.col("start_num").isNotNull() & F.col("end_num").isNotNull())
    return find_overlaps(ranges, "start_num", "end_num", max_value=MAX_IPV4)


# ---------------------------------------------------------------- access lines

def parse_access_log(lines: DataFrame, *others: str | Column) -> DataFrame:
    """One row per line: ``ip`` (field 1, untrimmed) and its number ``ip_num``.

    Lines with fewer than two fields give a null ``ip``; ``kept`` marks the
    others and ``event_time`` carries field 0 when it is a valid UTC time
    ``yyyyMMddHHmmssSSS``.  ``others`` are further columns to take from the lines.
    """
    # substring_index cuts fields without building an array or running a
    # regular expression, which matters on the largest table.
    line = F.col("line")
    kept = F.instr(line, "|") > 0
    fields = lines.select(
        F.when(kept, F.substring_index(F.substring_index(line, "|", 2), "|", -1)).alias("ip"),
        kept.alias("kept"), F.substring_index(line, "|", 1).alias("_t"), *others)
    t = F.col("_t")
    # The pattern needs a separator before the milliseconds to parse them.
    stamped = F.concat(F.substr(t, F.lit(1), F.lit(14)), F.lit("."), F.substr(t, F.lit(15), F.lit(3)), F.lit("+0000"))
    event_time = F.when(t.rlike(r"^[0-9]{17}\z"),
                        F.try_to_timestamp(stamped, F.lit("yyyyMMddHHmmss.SSSZ")))
    return fields.select("ip", ipv4_to_number(F.col("ip")).alias("ip_num"), "kept",
                         event_time.alias("event_time"), *fields.columns[3:])


def checked_rules(rule_lines: DataFrame, label: str = "province") -> DataFrame:
    """Lookup rules, after stopping the job if any two of them overlap."""
    rules = lookup_rules(rule_lines, label)
    assert_no_overlaps(rules, max_value=MAX_IPV4)
    return rules


def locate(points: DataFrame, rules: DataFrame, label: str = "province") -> DataFrame:
    """Add ``label``: that of the rule containing ``ip_num``, else the unknown label."""
    return range_lookup(points, "ip_num", rules, "start_num", "end_num", label,
                        UNKNOWN_PROVINCE, max_value=MAX_IPV4)


def access_located(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Every kept access line with ``ip``, ``ip_num`` and ``province``."""
    rules = checked_rules(rule_lines)
    kept = parse_access_log(access_lines).where("kept").select("ip", "ip_num")
    return locate(kept, rules)


def hits_by_province(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Hits per province; unlocatable and malformed addresses count as unknown.

    Lines are labelled with a broadcast (size-checked) lookup and counted with a
    partial aggregation, so only one row per province and task is shuffled.
    """
    located = access_located(access_lines, rule_lines)
    return located.groupBy("province").agg(F.count(F.lit(1)).alias("counts"))


def hits_by_province_join(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Hits per province through an inner range join: misses drop out and a hit
    counts once for each rule containing it."""
    rules = lookup_rules(rule_lines)
    # No null filter: a null address has no bucket, so the inner join drops it.
    points = parse_access_log(access_lines).select("ip_num")
    joined = range_join(points, "ip_num", rules, "start_num", "end_num", "inner",
                        max_value=MAX_IPV4)
    return joined.groupBy("province").agg(F.count(F.lit(1)).alias("counts"))


def hourly_hits_by_province(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Hits per (hour, province); lines without a valid time are dropped."""
    rules = checked_rules(rule_lines)
    parsed = parse_access_log(access_lines).where(F.col("kept") & F.col("event_time").isNotNull())
    points = parsed.select(F.window("event_time", "1 hour").start.alias("hour_start"), "ip_num")
    located = locate(points, rules)
    return located.groupBy("hour_start", "province").agg(F.count(F.lit(1)).alias("counts"))


def approx_distinct_ips_by_province(access_lines: DataFrame, rule_lines: DataFrame,
                                    rsd: float = 0.01) -> DataFrame:
    """Estimated distinct valid addresses per province (HyperLogLog++ sketches,
    merged map-side, so distinct addresses are never shuffled)."""
    rules = checked_rules(rule_lines)
    points = parse_access_log(access_lines).where(F.col("ip_num").isNotNull()).select("ip_num")
    located = locate(points, rules)
    return located.groupBy("province").agg(
        F.approx_count_distinct("ip_num", rsd).alias("est_ips"))


def register_ip_to_province(spark: SparkSession, rules: DataFrame,
                            name: str = "ip_to_province") -> None:
    """Register a SQL function ``name(bigint) -> string`` over the given rules.

    Unmatched addresses give the unknown label and null gives null.  The rules
    are stored by bucket; Spark plans each call as an outer join on the bucket,
    so any number of rules will do.  A bucket's rules don't overlap, so it has at
    most one for each of its addresses.
    """
    ranges = F.collect_list(F.struct("start_num", "end_num", "province"))
    buckets = expand_ranges(rules, "start_num", "end_num", max_value=MAX_IPV4).groupBy("_bucket").agg(ranges.alias("ranges"))
    stored(buckets, "rules-by-bucket").createOrReplaceTempView(f"{name}_rules")
    # A subquery may not stand inside filter(), so a function of its own does the filtering.
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_among(
            ranges ARRAY<STRUCT<start_num: BIGINT, end_num: BIGINT, province: STRING>>, n BIGINT) RETURNS STRING RETURN
        get(filter(ranges, r -> n BETWEEN r.start_num AND r.end_num), 0).province""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(n BIGINT) RETURNS STRING RETURN
        CASE WHEN n IS NOT NULL THEN coalesce(
            {name}_among((SELECT first(ranges) FROM {name}_rules WHERE _bucket = shiftright(n, {BUCKET_BITS})), n),
            '{UNKNOWN_PROVINCE}') END""")


def ip_provinces_sql(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Each distinct valid address with its province, through the SQL function."""
    spark = access_lines.sparkSession
    register_ip_to_province(spark, checked_rules(rule_lines))
    parsed = parse_access_log(access_lines).where(F.col("ip_num").isNotNull())
    parsed.select("ip_num").distinct().createOrReplaceTempView("located_addresses")
    return spark.sql("SELECT ip_num, ip_to_province(ip_num) AS province FROM located_addresses")


def unlocated_ranges(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """The longest address ranges that no rule covers, with their hits and distinct clients.

    Rules may overlap.  A gap lies before each rule that begins past the end of
    all rules before it; a last rule stands for the end of the address space.
    """
    rules = parse_ip_rules(rule_lines).valid.groupBy("start_num").agg(F.max("end_num").alias("end_num"))
    beyond = rule_lines.sparkSession.range(1).select(F.lit(MAX_IPV4 + 1).alias("start_num"), F.lit(MAX_IPV4 + 1).alias("end_num"))
    covered = previous_max(stored(rules.union(beyond), "rule-ends"), [], "start_num", "end_num", "covered", chunk_bits=24)
    gaps = covered.select((F.coalesce("covered", F.lit(-1)) + 1).alias("range_start"), (F.col("start_num") - 1).alias("range_end"))
    gaps = stored(gaps.where("range_start <= range_end"), "address-gaps")
    clients = parse_access_log(access_lines).where("ip_num IS NOT NULL").groupBy("ip_num").agg(F.count(F.lit(1)).alias("n"))
    lost = (range_join(clients, "ip_num", gaps, "range_start", "range_end", max_value=MAX_IPV4).groupBy("range_start")
            .agg(F.sum("n").alias("hits"), F.count(F.lit(1)).alias("clients")))
    none = F.lit(0).cast("bigint")
    return gaps.join(lost, "range_start", "left").select("range_start", "range_end", F.coalesce("hits", none).alias("hits"),
                                                         F.coalesce("clients", none).alias("clients"))


# ---------------------------------------------------------------- runs over tables

def run_parse_ip_rules(spark: SparkSession, base_dir: str, on_error: str = "quarantine") -> DataFrame:
    parsed = parse_ip_rules(read_table(spark, base_dir, "ip_rules"))
    if on_error == "fail":
        return parsed.valid_or_fail("rule lines")
    parsed.quarantine(run_folder(spark, "ip_rules_rejected"))
    return parsed.valid


def run_ip_rules_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return rule_overlaps(read_table(spark, base_dir, "ip_rules"))


def run_parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parse_access_log(read_table(spark, base_dir, "access_lines"))
    bad = parsed.where(F.col("ip_num").isNull()).count()
    log.info("access lines without a valid address: %d", bad)
    return parsed.select("ip", "ip_num")


def run_access_located(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "access_lines")
    short = parse_access_log(lines).where(~F.col("kept")).count()
    log.info("access lines set aside (fewer than two fields): %d", short)
    return access_located(lines, read_table(spark, base_dir, "ip_rules"))


def run_hits_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per province; unusable rule lines and short access lines are set aside in the run folder."""
    lines, rules = read_table(spark, base_dir, "access_lines"), read_table(spark, base_dir, "ip_rules")
    parse_ip_rules(rules).quarantine(run_folder(spark, "ip_rules_rejected"))
    lines.where(F.instr("line", "|") == 0).write.parquet(run_folder(spark, "access_lines_set_aside"))
    return hits_by_province(lines, rules)


def run_hits_by_province_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return hits_by_province_join(read_table(spark, base_dir, "access_lines"),
                                 read_table(spark, base_dir, "ip_rules"))


def run_hourly_hits_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_hits_by_province(read_table(spark, base_dir, "access_lines"),
                                   read_table(spark, base_dir, "ip_rules"))


def run_approx_distinct_ips_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_ips_by_province(read_table(spark, base_dir, "access_lines"),
                                           read_table(spark, base_dir, "ip_rules"))


def run_ip_to_province_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    return ip_provinces_sql(read_table(spark, base_dir, "access_lines"),
                            read_table(spark, base_dir, "ip_rules"))


def run_unlocated_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return unlocated_ranges(read_table(spark, base_dir, "access_lines"), read_table(spark, base_dir, "ip_rules"))


def province_hits_to_jdbc(access_lines: DataFrame, rule_lines: DataFrame, url: str,
                          properties: dict, table: str = "access_log") -> DataFrame:
    """Append ``(province, counts int)`` rows to a JDBC table and return them."""
    from kestrel.sources.jdbc import append_jdbc

    hits = hits_by_province(access_lines, rule_lines).select(
        "province", F.col("counts").cast("int").alias("counts"))
    hits = stored(hits, "province-hits")
    append_jdbc(hits, url, table, properties)
    return hits
