
import pytest
from pyspark.sql import functions as F

from kestrel.operators.range_join import overlap_join
from kestrel.plans import clients, traffic
from kestrel.plans import clients_sql as sql
from kestrel.sources.files import read_folder_stream
from kestrel.streaming import client_streams
from kestrel.streaming.runner import finish
from tests.oracle import assert_matches_sql

QUERIES = [
    (clients.run_order_attribution, sql.ORDER_ATTRIBUTION_SQL),
    (clients.run_peak_sessions, sql.PEAK_SESSIONS_SQL),
    (clients.run_outage_impact, sql.OUTAGE_IMPACT_SQL),
    (client_streams.run_purchase_funnel_stream, sql.PURCHASE_FUNNEL_SQL),
    (client_streams.run_cart_outcomes_stream, sql.CART_OUTCOMES_SQL),
]


@pytest.mark.parametrize("run,query", QUERIES)
def test_matches_reference_sql(spark, mid_dir, run, query):
    assert_matches_sql(run(spark, mid_dir), query, mid_dir)


def _line(time, page, status=200, ip="1.2.3.4"):  # made-up access lines
    return (f"20240301{time}000|{ip}|host|{page}|agent|-|{status}|1",)


def _at(text):
    return F.unix_seconds(F.to_timestamp(F.lit(f"2024-03-01 {text}")))


def test_a_late_line_joins_sessions_and_disproves_an_abandoned_cart(spark, scratch):
    parts = [[_line("100000", "/item/list"), _line("100500", "/item/detail?x=1"), _line("110000", "/cart/add")],
             [_line("113001", "/order/submit"), _line("150000", "/")],
             [_line("103000", "/"), _line("112959", "/order/submit"), _line("110000", "/cart/add")]]
    carts, funnels = [], []
    for i, part in enumerate(parts):  # each part arrives after a restart
        spark.createDataFrame(part, "line string").coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        finish(client_streams.client_steps_stream(read_folder_stream(spark, f"{scratch}/inbox", "line string", 1), f"{scratch}/out", f"{scratch}/ckpt"))
        carts.append([r.ordered_at and r.ordered_at.minute for r in client_streams.live_cart_outcomes(spark, f"{scratch}/out").collect()])
        funnels.append(sorted(tuple(r)[1:] for r in clients.purchase_funnel(client_streams.read_steps(spark, f"{scratch}/out")).collect()))
    assert carts == [[], [None], [29]]  # open, abandoned, ordered after all
    assert funnels == [[(2, 1, 1, 0, 0)], [(4, 1, 1, 0, 0)], [(2, 1, 1, 1, 1)]]


def test_peak_counts_sessions_that_began_in_earlier_hours(spark):
    lines = [_line(t, "/", ip=ip) for ip in ("1.1.1.1", "1.1.1.2") for t in ("095000", "101500", "104000", "110500", "112000")] + [_line("112000", "/"), _line("140000", "/")]
    peaks = clients.peak_sessions(spark.createDataFrame(lines, "line string")).select(F.hour("hour_start"), "peak", F.date_format("peak_at", "HHmmss"))
    assert sorted(map(tuple, peaks.collect())) == [(9, 2, "095000"), (10, 2, "100000"), (11, 3, "112000"), (14, 1, "140000")]


def test_overlap_join_equals_all_pairs(spark):
    a = [(i * 7 % 50, i * 7 % 50 + i % 23) for i in range(60)]
    b = [(i * 11 % 60, i * 11 % 60 + i % 9) for i in range(40)]
    joined = overlap_join(spark.createDataFrame(a, "s long, e long"), ("s", "e"), spark.createDataFrame(b, "x long, y long"), ("x", "y"), 5)
    assert sorted(map(tuple, joined.collect())) == sorted((*p, *q) for p in a for q in b if p[0] <= q[1] and q[0] <= p[1])
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()


def test_a_time_with_a_line_break_is_no_time(spark):
    line = spark.createDataFrame([("20240301101500000\n|1.2.3.4|h|/|a|-|200|1",), _line("101500", "/")], "line string")
    assert traffic.session_counts(line).select("visits").collect()[0][0] == 1
