"""Ranking and per-group top-N.

* :func:`top_n_per_group` filters ``row_number() <= n`` directly, which Spark
  plans as a partial ``WindowGroupLimit`` before the shuffle: each map task keeps
  at most ``n`` rows per group, so a hot group never travels whole.
* :func:`ordinal` numbers every row of a (possibly huge) group without a
  single-task window: rows are range-sorted across all tasks, numbered locally
  and shifted by the row counts of the earlier chunks of the same group.
* :func:`competition_rank` gives SQL ``rank()`` (ties share, gaps remain) over
  all rows from a histogram of the ranked value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.operators.sizing import bounded_broadcast
from kestrel.operators.stored import stored


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                    n: int, name: str = "rk") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order`` (no shared numbers).

    ``order`` must be a total order inside a group, so the cut is deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*_as_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def ordinal(df: DataFrame, order: Sequence[str | Column], group: Sequence[str] = (),
            name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within each ``group`` (globally when empty).

    ``order`` must be total within a group.  The plan: a global range sort on
    (group, order) spreads even a single hot group over many tasks; each row
    gets a consecutive id inside its task.  These rows are stored once, because
    a second range sort would sample anew and cut elsewhere.  A small table of
    (task, group) chunk sizes - at most tasks + groups rows - then yields each
    chunk's offset, which is added back with a join.  Nothing is collected to
    the driver and no task sees a whole group.
    """
    gcols = list(group)
    keys = [F.col(g).asc_nulls_first() for g in gcols] + _as_cols(order)
    sorted_df = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("_pid", F.spark_partition_id())
                       .withColumn("_mid", F.monotonically_increasing_id()), "sorted-rows")
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(gcols)]
    chunks = (sorted_df.select("_pid", "_mid", *renamed)
              .groupBy("_pid", *[f"_g{i}" for i in range(len(gcols))])
              .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    earlier = Window.partitionBy(*[f"_g{i}" for i in range(len(gcols))]).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    chunks = chunks.drop("_rows").withColumnRenamed("_pid", "_cpid")
    cond = F.col("_pid") == F.col("_cpid")
    for i, g in enumerate(gcols):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = sorted_df.join(chunks, cond)
    position = F.col("_offset") + F.col("_mid") - F.col("_first") + 1
    return joined.select(*df.columns, position.alias(name))


def group_sizes(df: DataFrame, group: Sequence[str], name: str = "members") -> DataFrame:
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias(name))


def competition_rank(df: DataFrame, value: str, name: str = "g_rk",
                     descending: bool = True) -> DataFrame:
    """SQL ``rank()`` over all rows: 1 + the number of rows with a strictly better value.

    Computed from the histogram of ``value``: its distinct values number at
    most sqrt(2 * total) when the values are counts summing to ``total``, so the
    running sum over the histogram is small and is broadcast back (after a size
    check).
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    direction = F.col(value).desc() if descending else F.col(value).asc()
    better = Window.orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn(name, (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int"))
    return df.join(bounded_broadcast(hist.select(value, name)), value)
