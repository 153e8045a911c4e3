import pytest

from kestrel.plans import traffic
from kestrel.plans import traffic_sql as sql
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("run,query", [
    (traffic.run_hits_by_isp, sql.HITS_BY_ISP_SQL),
    (traffic.run_status_histogram, sql.STATUS_HISTOGRAM_SQL),
    (traffic.run_session_counts, sql.SESSION_COUNTS_SQL),
    (traffic.run_page_flow, sql.PAGE_FLOW_SQL),
    (traffic.run_daily_traffic_and_sales, sql.DAILY_TRAFFIC_AND_SALES_SQL),
])
def test_matches_reference_sql(spark, mid_dir, run, query):
    assert_matches_sql(run(spark, mid_dir), query, mid_dir)


def test_a_pause_of_exactly_half_an_hour_stays_in_the_session(spark):
    # made-up access lines of one client, whose address is written in two ways
    times = ["20240301101500000", "20240301104500000", "20240301111500001"]
    lines = spark.createDataFrame([(f"{t}|{ip}|host|/|agent|-|200|1",) for t, ip in zip(times, ["1.2.3.4", "001.2.3.4", "1.2.3.4"])], "line string")
    assert sorted(r.visits for r in traffic.session_counts(lines).collect()) == [1, 2]


def test_times_are_utc_in_any_session_zone(spark):
    line = spark.createDataFrame([("20240301101500000|1.2.3.4|h|/|a|-|200|1",)], "line string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        start = traffic.status_histogram(line).selectExpr("unix_seconds(hour_start)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert start == 1709287200
