"""Session construction and the shared work folder used for outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UNKNOWN_PROVINCE = "未知"  # label for addresses that no rule covers ("unknown")


def build_session(app_name: str = "kestrel", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions; the session time zone is pinned to UTC because
    all stored times are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, stream checkpoints and lineage cuts.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster this must name shared storage, so an unset value is an error
    there; only a local-mode session gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="kestrel-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/kestrel-runs/{name}-{uuid.uuid4().hex[:12]}"
