"""Ranks and positions must run without repeats or gaps however large the input is."""

from pyspark.sql import functions as F

from kestrel.operators.ranking import ordinal
from kestrel.plans.orders import leaderboard

ROWS = 400_000  # more than Spark's range sort samples completely


def _shuffled(spark):
    return spark.range(ROWS).select(F.pmod(F.xxhash64("id"), F.lit(5000)).alias("score"), "id", F.repeat(F.lit("x"), 20).alias("note"))


def test_positions_follow_the_order_without_gaps(spark):
    ranked = ordinal(_shuffled(spark), ["score", "id"]).toPandas()
    assert list(ranked.columns) == ["score", "id", "note", "position"]
    ranked = ranked.sort_values("position")
    assert ranked["position"].tolist() == list(range(1, ROWS + 1))
    order = list(zip(ranked["score"], ranked["id"]))
    assert order == sorted(order)


def test_leaderboard_ranks_are_complete_in_both_directions(spark):
    orders = _shuffled(spark).select((F.col("id") % 3).cast("string").alias("category"), F.col("id").cast("string").alias("user"),
                                     F.col("score").cast("double").alias("amount"))
    board = leaderboard(orders).toPandas()
    for _, rows in board.groupby("category"):
        for rank, ascending in (("rank_asc", True), ("rank_desc", False)):
            rows = rows.sort_values(rank)
            assert rows[rank].tolist() == list(range(len(rows)))
            order = list(zip(rows["score"], rows["user"]))
            assert order == sorted(order, reverse=not ascending)
