"""Live reports on what clients do: the purchase funnel and abandoned carts.

Each batch of access lines is reduced to the moments that sessions and paths
depend on and stored under its batch id.  Reports are made from all moments
stored so far, so a line that arrives late joins or splits sessions and changes
outcomes like any other, and a batch that runs again after a crash replaces its
own moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans.clients import STEP_SCHEMA, cart_outcomes, client_steps, merge_steps, purchase_funnel
from kestrel.session import run_folder
from kestrel.sources.files import read_table_stream
from kestrel.streaming.runner import finish, read_batches, start, write_batch

#: Lines may be this much older than lines before them.
LINE_DISORDER_SECONDS = 20 * 60


def client_steps_stream(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stores the steps of arriving access lines."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(client_steps(batch), out, batch_id, STEP_SCHEMA, merge_steps)

    return start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def read_steps(spark: SparkSession, out: str) -> DataFrame:
    """All steps stored so far."""
    return merge_steps(read_batches(spark, out, STEP_SCHEMA))


def live_cart_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Outcomes known by now: a cart counts as abandoned once no order for it can arrive any more, save for late lines."""
    steps = read_steps(spark, out)
    latest = steps.agg(F.max("at")).first()[0]
    return cart_outcomes(steps, F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {LINE_DISORDER_SECONDS} SECONDS"))


def _drained_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "client_steps")
    log = read_table_stream(spark, base_dir, "access_lines").select("line").union(read_table_stream(spark, base_dir, "client_lines").select("line"))
    finish(client_steps_stream(log, f"{folder}/steps", f"{folder}/checkpoint"))
    return read_steps(spark, f"{folder}/steps")


def run_purchase_funnel_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_funnel(_drained_steps(spark, base_dir))


def run_cart_outcomes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of every cart addition of a log that has ended."""
    return cart_outcomes(_drained_steps(spark, base_dir))
