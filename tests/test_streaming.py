"""Streams must end where the batch computation ends, for any batch split and
across a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.sources.topics import MESSAGE_COLUMNS, as_messages
from kestrel.streaming import order_streams as os_
from kestrel.streaming import streams_sql as sql
from kestrel.streaming import text_streams as ts
from kestrel.streaming.runner import DRAIN, finish, read_batches, write_batch
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("run,query", [
    (ts.run_socket_word_count_stream, sql.FIVE_SECOND_WORD_COUNTS_SQL),
    (ts.run_sliding_word_counts, sql.SLIDING_WORD_COUNTS_SQL),
    (ts.run_running_word_counts, sql.RUNNING_WORD_COUNTS_SQL),
    (os_.run_order_topic_landing, sql.LANDED_MESSAGES_SQL),
    (os_.run_order_dashboard_stream, sql.ORDER_DASHBOARD_SQL),
    (os_.run_running_revenue_total, sql.RUNNING_REVENUE_TOTAL_SQL),
    (os_.run_running_revenue_by_category, sql.RUNNING_REVENUE_BY_CATEGORY_SQL),
    (os_.run_running_revenue_by_province, sql.RUNNING_REVENUE_BY_PROVINCE_SQL),
    (os_.run_windowed_category_revenue, sql.HOURLY_CATEGORY_REVENUE_SQL),
    (os_.run_message_relay_stream, sql.RELAYED_MESSAGES_SQL),
    (os_.run_order_dead_letter_stream, sql.ROUTED_ORDERS_SQL),
    (os_.run_hourly_order_revenue_by_province, sql.HOURLY_PROVINCE_REVENUE_SQL),
])
def test_stream_matches_batch(spark, mid_dir, run, query):
    assert_matches_sql(run(spark, mid_dir), query, mid_dir)


def _split(spark, src, name, parts, order_col):
    """Write a table as several files, in arrival order, into its own folder."""
    root = tempfile.mkdtemp(prefix="stream-in-")
    df = spark.read.parquet(f"{src}/{name}.parquet")
    staged = os.path.join(root, "staged")
    df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col))) \
        .write.partitionBy("_part").parquet(staged)
    return root, staged


def _feed(spark, staged, inbox, part):
    df = spark.read.parquet(f"{staged}/_part={part}")
    df.coalesce(1).write.mode("append").parquet(inbox)


def test_order_totals_survive_restart_and_replays(spark, mid_dir):
    from kestrel.sources.files import read_folder_stream
    root, staged = _split(spark, mid_dir, "order_messages", 4, "offset")
    inbox = os.path.join(root, "inbox")
    schema = spark.read.parquet(f"{mid_dir}/order_messages.parquet").schema
    rules = spark.read.parquet(f"{mid_dir}/ip_rules.parquet")
    ledger, totals, ckpt = (os.path.join(root, n) for n in ("ledger", "totals", "ckpt"))
    for part in (1, 2):
        _feed(spark, staged, inbox, part)
    finish(os_.order_totals_stream(read_folder_stream(spark, inbox, schema, 1), rules, ledger, totals, ckpt, trigger=DRAIN))
    # restart with the same checkpoint; part 2 is delivered again (a replay), then the rest
    for part in (2, 3, 4):
        _feed(spark, staged, inbox, part)
    finish(os_.order_totals_stream(read_folder_stream(spark, inbox, schema, 1), rules, ledger, totals, ckpt, trigger=DRAIN))
    got = os_.read_totals(spark, totals)
    assert_matches_sql(got, sql.ORDER_DASHBOARD_SQL, mid_dir)


def test_running_word_counts_survive_restart(spark, mid_dir):
    from kestrel.sources.files import read_folder_stream
    root, staged = _split(spark, mid_dir, "text_lines", 3, "line_id")
    inbox = os.path.join(root, "inbox")
    schema = spark.read.parquet(f"{mid_dir}/text_lines.parquet").schema
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _feed(spark, staged, inbox, 1)
    finish(ts.running_word_counts_stream(read_folder_stream(spark, inbox, schema, 1), out, ckpt))
    _feed(spark, staged, inbox, 2)
    _feed(spark, staged, inbox, 3)
    finish(ts.running_word_counts_stream(read_folder_stream(spark, inbox, schema, 1), out, ckpt))
    assert_matches_sql(ts.current_counts(spark, out), sql.RUNNING_WORD_COUNTS_SQL, mid_dir)


def test_sliding_windows_of_one_word(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 3, 1, 0, 0, 0)
    lines = spark.createDataFrame([(1, t0 + dt.timedelta(seconds=1), "w"), (2, t0 + dt.timedelta(seconds=7), "w")],
                                  "line_id long, arrived_at timestamp, line string")
    counts = {(r.window_start - t0).total_seconds(): r.counts
              for r in ts._windowed_counts(lines, "12 seconds", "6 seconds").collect()}
    assert counts == {-6.0: 1, 0.0: 2, 6.0: 1}


def test_relay_null_value(spark):
    df = spark.createDataFrame([("t", None), ("t", "a b\n")], "topic string, value string")
    got = [tuple(r) for r in os_.relay(df).collect()]
    assert got == [(None, ">>>>:null"), (None, ">>>>:a b\n")]


def test_landing_restarts_after_a_crash_during_its_first_write(spark, small_dir):
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    os.makedirs(f"{ledger}/batch_id=0/_temporary/0")  # all that a write which died leaves behind
    messages = spark.read.parquet(f"{small_dir}/order_messages.parquet")
    new = os_.land_new(messages, 0, ledger)
    expected = messages.select("topic", "partition", "offset").distinct().count()
    assert new.count() == expected
    assert os_.land_new(messages, 1, ledger).count() == 0
    assert os_.landed(spark, ledger).count() == expected


def test_watermark_carries_its_time_zone():
    from types import SimpleNamespace

    from kestrel.streaming.runner import final_watermark
    query = SimpleNamespace(lastProgress={"eventTime": {"watermark": "2024-03-01T10:00:00.000Z"}})
    assert final_watermark(query).utcoffset().total_seconds() == 0


def test_totals_are_the_same_before_and_after_merging(spark, scratch):
    for batch in range(5):
        rows = spark.createDataFrame([("category", "a", 1.0 + batch), ("total", "all", 2.0)], os_.TOTALS_SCHEMA)
        write_batch(rows, f"{scratch}/often", batch, os_.TOTALS_SCHEMA, os_._sums, merge_every=2)
        write_batch(rows, f"{scratch}/never", batch, os_.TOTALS_SCHEMA, os_._sums)
    often, never = (sorted(map(tuple, os_.read_totals(spark, f"{scratch}/{d}").collect())) for d in ("often", "never"))
    assert often == never == [("category", "a", 15.0), ("total", "all", 10.0)]
    assert read_batches(spark, f"{scratch}/often", os_.TOTALS_SCHEMA).count() == 4  # merged up to batch 3, and batch 4


def test_long_streams_leave_few_folders_and_right_totals(spark, scratch):
    totals = f"{scratch}/totals"
    for batch in range(9):
        rows = spark.createDataFrame([("total", "all", 1.0 + batch)], os_.TOTALS_SCHEMA)
        write_batch(rows, totals, batch, os_.TOTALS_SCHEMA, os_._sums, merge_every=2)
        if batch in (3, 6):  # a crash before the batch was committed: it runs again
            write_batch(rows, totals, batch, os_.TOTALS_SCHEMA, os_._sums, merge_every=2)
        assert [tuple(r) for r in os_.read_totals(spark, totals).collect()] == [("total", "all", sum(range(1, batch + 2)))]
    assert len(os.listdir(totals)) <= 4 and len([d for d in os.listdir(f"{totals}-merged") if d.startswith("batch_id=")]) <= 2


def test_folders_of_earlier_runs_are_never_removed(spark, scratch):
    rows = spark.createDataFrame([("total", "all", 1.0)], os_.TOTALS_SCHEMA)
    rows.write.parquet(f"{scratch}/totals/batch_id=0")
    for batch in range(6):
        write_batch(rows, f"{scratch}/totals", batch, os_.TOTALS_SCHEMA, os_._sums, merge_every=2)
    assert "batch_id=0" in os.listdir(f"{scratch}/totals") and "batch_id=1" not in os.listdir(f"{scratch}/totals")
    assert os_.read_totals(spark, f"{scratch}/totals").first().amount == 6.0


def test_merged_ledger_still_knows_every_message(spark, scratch):
    ledger = f"{scratch}/ledger"
    message = lambda offset: ("t", offset % 2, offset, f"v{offset}")
    batches = [[message(3 * b + i) for i in range(3)] + [message(0), message(b)] for b in range(9)]  # old messages come again
    for batch, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
        assert os_.land_new(df, batch, ledger, merge_every=2).count() == 3
        if batch == 5:  # a crash before the batch was committed: it runs again, and lands the same rows
            assert os_.land_new(df, batch, ledger, merge_every=2).count() == 3
    assert sorted(tuple(r) for r in os_.landed(spark, ledger).collect()) == sorted(message(o) for o in range(27))
    assert len(os.listdir(ledger)) <= 5


def test_topic_records_become_messages(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 1)
    records = spark.createDataFrame([(bytearray(b"k"), bytearray("é 1".encode()), "t", 0, 5, t, 0), (None, None, "t", 1, 6, t, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    messages = as_messages(records)
    assert messages.columns == MESSAGE_COLUMNS
    assert [tuple(r) for r in messages.collect()] == [("t", 0, 5, t, "k", "é 1"), ("t", 1, 6, t, None, None)]


def test_a_message_needs_a_topic(spark, small_dir, scratch):
    from pyspark.errors import StreamingQueryException
    with pytest.raises(StreamingQueryException):
        finish(os_.publish(os_.route_orders(os_._messages(spark, small_dir)), None, f"{scratch}/checkpoint", folder=f"{scratch}/topics"))
