import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.plans import buyers, ip_location, ip_location_sql, sales, sales_sql
from kestrel.plans import buyers_sql as sql
from kestrel.sources.files import read_folder_stream
from kestrel.streaming import buyer_streams
from kestrel.streaming.runner import finish
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("run,query", [
    (buyers.run_buyer_retention, sql.BUYER_RETENTION_SQL),
    (buyer_streams.run_silent_buyers_stream, sql.SILENT_BUYERS_SQL),
    (buyer_streams.run_restated_revenue_stream, sql.RESTATED_REVENUE_SQL),
    (ip_location.run_unlocated_ranges, ip_location_sql.UNLOCATED_RANGES_SQL),
    (sales.run_item_revenue_classes, sales_sql.ITEM_REVENUE_CLASSES_SQL),
])
def test_matches_reference_sql(spark, mid_dir, run, query):
    assert_matches_sql(run(spark, mid_dir), query, mid_dir)


def test_the_cube_estimates_within_two_percent(spark, mid_dir):
    exact = {tuple(r[:3]): r[3] for r in duck(mid_dir).execute(sql.EXACT_BUYERS_CUBE_SQL).fetchall()}
    found = {tuple(r)[:3]: r.buyers for r in buyers.run_buyers_cube(spark, mid_dir).collect()}
    assert found.keys() == exact.keys() and (None, None, None) in exact
    assert all(abs(found[k] - n) <= 0.02 * n for k, n in exact.items())


@pytest.mark.parametrize("stream,read,query", [
    (buyer_streams.restated_revenue_stream, buyer_streams.restated_revenue, sql.RESTATED_REVENUE_SQL),
    (buyer_streams.order_arrivals_stream, buyer_streams.silent_buyers, sql.SILENT_BUYERS_SQL),
])
def test_reports_survive_restarts_and_repeated_messages(spark, mid_dir, scratch, stream, read, query):
    messages = spark.read.parquet(f"{mid_dir}/order_messages.parquet")
    parts = messages.withColumn("part", F.ntile(3).over(Window.orderBy("offset"))).persist()
    for part in ([1], [1, 2], [2, 3]):  # the last part of each round is delivered again
        for p in part:
            parts.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        finish(stream(read_folder_stream(spark, f"{scratch}/inbox", messages.schema, 1), f"{scratch}/out", f"{scratch}/ckpt"))
    assert_matches_sql(read(spark, f"{scratch}/out"), query, mid_dir)


def test_a_late_order_takes_an_alert_back(spark, scratch):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    order = lambda offset, hours, user="ann": ("t", 0, offset, start + dt.timedelta(hours=hours), None, f"{user} 1.2.3.4 c p 1")  # made-up orders
    schema = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
    alerts = []
    for part in ([order(i, i) for i in range(5)], [order(5, 60, "bob")], [order(6, 50)]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        finish(buyer_streams.order_arrivals_stream(read_folder_stream(spark, f"{scratch}/inbox", schema, 1), f"{scratch}/out", f"{scratch}/ckpt"))
        alerts.append([(r.user, r.orders) for r in buyer_streams.silent_buyers(spark, f"{scratch}/out").collect()])
    assert alerts == [[], [("ann", 5)], []]


def test_classes_follow_the_revenue_of_earlier_items(spark):
    items = spark.createDataFrame([("a", 80.0), ("b", 15.0), ("c", 3.0), ("d", 1.0), ("d", 1.0)], "itemid string, amount double")
    assert {r.itemid: r["class"] for r in sales.item_revenue_classes(items).collect()} == {"a": "A", "b": "B", "c": "C", "d": "C"}
