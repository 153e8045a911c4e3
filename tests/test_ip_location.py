import uuid

import pytest
from pyspark.sql import functions as F

from kestrel.functions.network import ipv4_to_number
from kestrel.operators.range_join import find_overlaps, range_join, range_lookup
from kestrel.plans import ip_location as ipl
from kestrel.plans import ip_location_sql as sql
from tests.oracle import assert_matches_sql


def test_ipv4_edge_cases(spark):
    df = spark.createDataFrame(
        [("0.0.0.0",), ("255.255.255.255",), ("01.002.003.004",), ("1.2.300",),
         ("256.10.1.1",), ("::1",), (" 10.4.5.6",), ("",), (None,), ("1.2.3.4.5",)], "ip string")
    got = [r[0] for r in df.select(ipv4_to_number(F.col("ip"))).collect()]
    assert got == [0, 4294967295, 16909060, None, None, None, None, None, None, None]


def test_range_lookup_bounds_gaps_and_spanning(spark):
    # a rule spanning several 16-bit buckets, an adjacent rule, and a gap
    rules = spark.createDataFrame([(10, 200000, "A"), (200001, 200010, "B"), (300000, 300005, "C")],
                                  "start_num long, end_num long, province string")
    pts = spark.createDataFrame([(10,), (200000,), (150000,), (200001,), (250000,), (None,), (300005,)],
                                "ip_num long")
    got = {(r.ip_num, r.province) for r in
           range_lookup(pts, "ip_num", rules, "start_num", "end_num", "province", "?").collect()}
    assert got == {(10, "A"), (200000, "A"), (150000, "A"), (200001, "B"), (250000, "?"),
                   (None, "?"), (300005, "C")}
    inner = range_join(pts, "ip_num", rules, "start_num", "end_num", "inner")
    assert inner.count() == 5


def test_overlaps_found_once(spark):
    rules = spark.createDataFrame([(0, 100), (50, 60), (101, 200), (150, 400000), (150, 151), (500000, 500001)],
                                  "start_num long, end_num long")
    got = sorted(tuple(r) for r in find_overlaps(rules).collect())
    assert got == [(0, 100, 50, 60), (150, 151, 150, 400000), (101, 200, 150, 151),
                   (101, 200, 150, 400000)] or sorted(got) == sorted(
        [(0, 100, 50, 60), (150, 151, 150, 400000), (101, 200, 150, 151), (101, 200, 150, 400000)])


def test_overlapping_rules_refuse_lookup(spark):
    lines = spark.createDataFrame([("a|b|0|100|x|y|P1",), ("a|b|50|60|x|y|P2",)], "line string")
    access = spark.createDataFrame([("t|0.0.0.55",)], "line string")
    with pytest.raises(ValueError):
        ipl.access_located(access, lines).collect()


def test_rule_parsing_quarantine(spark):
    # made-up rule lines for the test, including malformed ones
    lines = spark.createDataFrame(
        [("s|e|1|5|a|b|P|x|y\r",), ("header",), ("",), ("s|e|1.0.0.0|5|a|b|P",), ("s|e|1|2|a",),
         ("s|e|9|3|a|b|P",), ("s|e|7|4294967296|a|b|P",), ("s|e|6|8|a|b|",)], "line string")
    parsed = ipl.parse_ip_rules(lines)
    assert sorted(tuple(r) for r in parsed.valid.collect()) == [(1, 5, "P"), (6, 8, "")]
    assert parsed.rejected.count() == 6
    with pytest.raises(ValueError):
        parsed.valid_or_fail("rules")


@pytest.mark.parametrize("run,query", [
    (ipl.run_hits_by_province, sql.HITS_BY_PROVINCE_SQL),
    (ipl.run_hits_by_province_join, sql.HITS_BY_PROVINCE_JOIN_SQL),
    (ipl.run_access_located, sql.LOCATED_ACCESS_SQL),
    (ipl.run_parse_ip_rules, sql.PARSED_IP_RULES_SQL),
    (ipl.run_ip_rules_overlaps, sql.RULE_OVERLAP_PAIRS_SQL),
    (ipl.run_parse_access_log, sql.ACCESS_ADDRESS_NUMBERS_SQL),
    (ipl.run_hourly_hits_by_province, sql.HOURLY_HITS_BY_PROVINCE_SQL),
    (ipl.run_ip_to_province_sql, sql.DISTINCT_ADDRESS_PROVINCES_SQL),
])
def test_matches_reference_sql(spark, mid_dir, run, query):
    assert_matches_sql(run(spark, mid_dir), query, mid_dir)


def test_hits_sum_to_kept_lines(spark, small_dir):
    from kestrel.sources.files import read_table
    hits = ipl.run_hits_by_province(spark, small_dir)
    kept = ipl.parse_access_log(read_table(spark, small_dir, "access_lines")).where("kept").count()
    assert hits.agg(F.sum("counts")).first()[0] == kept


def test_approx_distinct_within_five_percent(spark, mid_dir):
    from tests.oracle import duck
    est = {r.province: r.est_ips for r in ipl.run_approx_distinct_ips_by_province(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir).execute(
        f"WITH {sql.VALID_RULES_CTE}, {sql.ACCESS_ADDRESSES_CTE} "
        "SELECT coalesce(r.province, '未知'), count(DISTINCT a.ip_num) FROM access a "
        "LEFT JOIN rules r ON a.ip_num BETWEEN r.start_num AND r.end_num "
        "WHERE a.ip_num IS NOT NULL GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [ipl.run_hits_by_province, ipl.run_hits_by_province_join,
                                 ipl.run_access_located, ipl.run_hourly_hits_by_province])
def test_range_joins_never_plan_a_nested_loop(spark, small_dir, run):
    plan = _plan(run(spark, small_dir))
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_n_limits_before_the_shuffle(spark, small_dir):
    from kestrel.plans.visits import run_top_k_for_subjects
    df = run_top_k_for_subjects(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_lines_that_differ_are_different_rules(spark):
    # Rule lines made up for the test: one repeated verbatim, one with the same range but another city.
    line = "1.0.0.0|1.0.0.9|16777216|16777225|asia|x|north|{}|d|isp"
    rules = spark.createDataFrame([(line.format("a"),), (line.format("a"),), (line.format("b"),)], "line string")
    lines = spark.createDataFrame([("20240301000000000|1.0.0.5|h",)], "line string")
    assert ipl.hits_by_province_join(lines, rules).collect() == [("north", 2)]
    with pytest.raises(ValueError, match="overlapping"):
        ipl.hits_by_province(lines, rules)


def test_trailing_line_break_is_no_address_and_no_number(spark):

    from kestrel.functions.numbers import double_value, int_value
    rows = spark.createDataFrame([("1.2.3.4\r", "7\r"), ("1.2.3.4\n", "7\n")], "ip string, n string")
    got = rows.select(ipv4_to_number(F.col("ip")), int_value(F.col("n")), double_value(F.col("n"))).collect()
    assert got == [(None, None, None)] * 2


def test_province_hits_are_appended_to_a_database_table(spark, small_dir):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    lines, rules = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("access_lines", "ip_rules"))
    hits = sorted(tuple(r) for r in ipl.province_hits_to_jdbc(lines, rules, url, props).collect())
    ipl.province_hits_to_jdbc(lines, rules, url, props)
    assert hits and sorted(tuple(r) for r in spark.read.jdbc(url, "access_log", properties=props).collect()) == sorted(hits * 2)
