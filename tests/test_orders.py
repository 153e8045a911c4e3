import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import orders as o
from kestrel.plans import orders_sql as sql
from tests.oracle import assert_matches_sql, duck

MSG = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def _messages(spark, values):
    import datetime as dt
    t0 = dt.datetime(2024, 3, 1)
    rows = [("t", 0, i, t0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG)


def test_validation_rules(spark):
    # made-up order records: four fields, bad amounts, a sixth field, doubled spaces
    values = ["u 1.1.1.1 phone p", "u 1.1.1.1 phone p abc", "u 1.1.1.1 phone p NaN",
              "u 1.1.1.1 phone p Infinity", "u 1.1.1.1 phone p 12.5 extra", "u  1.1.1.1 phone p 3",
              "heartbeat", "", None, "u 1.1.1.1 phone p -4\n", "u 1.1.1.1 phone p 1e400"]
    got = o.valid_orders(_messages(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.amount) for r in got] == [(4, 12.5), (9, -4.0)]


def test_replayed_records_count_once(spark):
    df = _messages(spark, ["u 1.1.1.1 phone p 10"])
    twice = df.unionAll(df)
    assert o.revenue_total(o.valid_orders(twice)).first().amount == 10.0
    empty = o.revenue_total(o.valid_orders(_messages(spark, ["junk"]))).first()
    assert (empty.amount, empty.orders) == (0.0, 0)


@pytest.mark.parametrize("run,query", [
    (o.run_parse_order_messages, sql.VALID_ORDERS_SQL),
    (o.run_order_revenue_total, sql.REVENUE_TOTAL_SQL),
    (o.run_order_revenue_by_category, sql.REVENUE_BY_CATEGORY_SQL),
    (o.run_order_revenue_by_province, sql.REVENUE_BY_PROVINCE_SQL),
    (o.run_revenue_by_province_and_category, sql.REVENUE_BY_PROVINCE_AND_CATEGORY_SQL),
    (o.run_geometric_mean_by_category, sql.GEOMETRIC_MEAN_BY_CATEGORY_SQL),
    (o.run_category_leaderboard, sql.CATEGORY_LEADERBOARD_SQL),
    (o.run_leaderboard_slice, sql.LEADERBOARD_TOP_TEN_SQL),
    (o.run_leaderboard_score_band, sql.BUYERS_IN_SCORE_BAND_SQL),
    (o.run_buyer_profiles, sql.BUYER_PROFILES_SQL),
    (o.run_members_union, sql.PHONE_OR_COMPUTER_BUYERS_SQL),
    (o.run_members_intersect, sql.PHONE_CLOTHING_FOOD_BUYERS_SQL),
    (o.run_members_except, sql.PHONE_ONLY_BUYERS_SQL),
    (o.run_set_membership, sql.PHONE_BUYERS_IN_COMPUTER_SET_SQL),
    (o.run_set_sizes, sql.BUYERS_PER_CATEGORY_SQL),
    (o.run_late_order_audit, sql.LATE_ORDERS_SQL),
    (o.run_duplicate_message_audit, sql.DUPLICATE_MESSAGES_SQL),
])
def test_matches_reference_sql(spark, mid_dir, run, query):
    assert_matches_sql(run(spark, mid_dir), query, mid_dir)


def test_quantiles_rank_error(spark, mid_dir):
    got = {r.category: r for r in o.run_approx_order_amount_quantiles(spark, mid_dir).collect()}
    con = duck(mid_dir)
    amounts = {}
    for cat, amt in con.execute(f"WITH {sql.VALID_ORDERS_CTE} SELECT category, amount FROM orders").fetchall():
        amounts.setdefault(cat, []).append(amt)
    assert got.keys() == amounts.keys()
    for cat, vals in amounts.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_duplicate_payload_compare_with_nulls(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 1)
    rows = [("t", 0, 1, t, None, None), ("t", 0, 1, t, None, None),
            ("t", 0, 2, t, None, "a"), ("t", 0, 2, t, "k", "a"), ("t", 0, 3, t, None, "x")]
    got = {r.offset: (r.copies, r.same_payload) for r in
           o.duplicate_messages(spark.createDataFrame(rows, MSG)).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_leaderboard_ranks_mirror(spark, small_dir):
    board = o.run_category_leaderboard(spark, small_dir)
    sizes = board.groupBy("category").count()
    bad = board.join(sizes, "category").where(F.col("rank_asc") + F.col("rank_desc") + 1 != F.col("count"))
    assert bad.count() == 0
