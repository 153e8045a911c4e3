import uuid

import pytest
from pyspark.sql import functions as F

from kestrel.functions.geomean import SQL_ARGUMENTS, geometric_mean, register_geometric_mean
from kestrel.plans import sales as s
from kestrel.plans import sales_sql as sql
from tests.oracle import assert_matches_sql


def test_detail_line_rules(spark):
    # made-up detail lines: spaces around numbers, five fields, trailing empty field, bad number
    lines = spark.createDataFrame([("a, 1 ,b, 2 ,3.5, 7",), ("a,1,b,2,3.5",), ("a,1,b,2,3.5,",),
                                   ("a,1,b,x,3.5,7",), ("a,1,b,2,NaN,7",), ("a,1,b,2,1e2,-7",)], "line string")
    parsed = s.parse_details(lines)
    assert [tuple(r) for r in parsed.valid.collect()] == [("a", 1, "b", 2, 3.5, 7.0), ("a", 1, "b", 2, 100.0, -7.0)]
    assert parsed.rejected.count() == 4


@pytest.mark.parametrize("values,expected", [
    ([0.0, 5.0], 0.0), ([-2.0, -8.0], 4.0), ([-2.0, 8.0], "nan"), ([-3.0], -3.0), ([4.0, None], 4.0),
    ([], None), ([float(i) for i in range(1, 172)], 64.204572)])
def test_geometric_mean_rules(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(geometric_mean(F.col("x"))).first()[0]
    if expected is None:
        assert got is None
    elif expected == "nan":
        assert got != got
    else:
        assert abs(got - expected) < 1e-6
    register_geometric_mean(spark, "gm")
    df.createOrReplaceTempView("gm_input")
    via_sql = spark.sql(f"SELECT gm({SQL_ARGUMENTS.format(x='x')}) FROM gm_input").first()[0]
    if expected is None:
        assert via_sql is None
    elif expected == "nan":
        assert via_sql != via_sql
    else:
        assert abs(via_sql - expected) < 1e-6


@pytest.mark.parametrize("run,query", [
    (s.run_load_stock_tables, sql.TYPED_DETAILS_SQL),
    (s.run_sales_lines, sql.SALES_LINES_SQL),
    (s.run_yearly_sales, sql.YEARLY_SALES_SQL),
    (s.run_yearly_max_order, sql.YEARLY_MAX_ORDER_SQL),
    (s.run_monthly_sales, sql.MONTHLY_SALES_SQL),
    (s.run_quarterly_sales_by_location, sql.QUARTERLY_SALES_BY_LOCATION_SQL),
    (s.run_yearly_sales_by_location, sql.YEARLY_SALES_BY_LOCATION_SQL),
    (s.run_sales_by_weekday, sql.SALES_BY_WEEKDAY_SQL),
    (s.run_top_items_per_year, sql.TOP_ITEMS_PER_YEAR_SQL),
    (s.run_bought_together, sql.BOUGHT_TOGETHER_SQL),
    (s.run_left_enrich, sql.LEFT_ENRICHED_HEADERS_SQL),
    (s.run_inner_enrich, sql.INNER_ENRICHED_HEADERS_SQL),
    (s.run_sales_reconciliation, sql.SALES_RECONCILIATION_SQL),
    (s.run_geometric_mean, sql.PRICE_GEOMETRIC_MEAN_SQL),
    (s.run_geometric_mean_sql, sql.YEARLY_AMOUNT_GEOMETRIC_MEAN_SQL),
])
def test_matches_reference_sql(spark, mid_dir, run, query):
    assert_matches_sql(run(spark, mid_dir), query, mid_dir)


def test_yearly_sales_ordered(spark, small_dir):
    years = [r.theyear for r in s.run_yearly_sales(spark, small_dir).collect()]
    assert years == sorted(years)


def test_orders_in_buckets_join_without_a_shuffle(spark, small_dir, scratch):
    tables = s._tables(spark, small_dir)
    kept = tables.in_buckets(f"orders_{uuid.uuid4().hex}", scratch, buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if both tables were too large to broadcast
    try:
        plans = [t.order_totals()._jdf.queryExecution().executedPlan().toString() for t in (tables, kept)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ["hashpartitioning" in p for p in plans] == [True, False]
    assert sorted(kept.lines().select(*s.SALES_LINE_COLUMNS).collect()) == sorted(tables.lines().select(*s.SALES_LINE_COLUMNS).collect())
