"""Which teachers are visited most, overall and per subject?

Visit lines are URLs ``http://<subject>.<domain>/<teacher>``; parsing rules are
in :func:`kestrel.functions.urls.parse_visit`.  Per-subject top-N filters on
``row_number`` directly, which Spark evaluates as a partial limit before the
shuffle, so a hot subject never travels whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.urls import parse_visit
from kestrel.operators.ranking import competition_rank, ordinal, top_n_per_group
from kestrel.operators.stored import stored
from kestrel.session import run_folder
from kestrel.sources.files import read_table

log = logging.getLogger("kestrel")

def _top_order():
    """Most visited first, ties by teacher name."""
    return [F.col("counts").desc(), F.col("teacher").asc()]


def parse_visits(lines: DataFrame) -> DataFrame:
    """(subject, teacher, kept) for every line; ``kept`` is false for non-URLs."""
    kept, subject, teacher = parse_visit(F.col("line"))
    return lines.select(subject.alias("subject"), teacher.alias("teacher"), kept.alias("kept"))


def visits(lines: DataFrame) -> DataFrame:
    return parse_visits(lines).where("kept").select("subject", "teacher")


def pair_counts(lines: DataFrame) -> DataFrame:
    return visits(lines).groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("counts"))


def teacher_popularity(lines: DataFrame) -> DataFrame:
    counts = visits(lines).groupBy("teacher").agg(F.count(F.lit(1)).alias("counts"))
    ranked = ordinal(counts, _top_order(), name="position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def top_teachers_per_subject(lines: DataFrame, n: int = 2) -> DataFrame:
    """Top ``n`` per subject (sub_rk), then numbered across all survivors (g_rk)."""
    top = top_n_per_group(pair_counts(lines), ["subject"], _top_order(), n, "sub_rk")
    ranked = ordinal(top, [F.col("counts").desc(), F.col("subject").asc(), F.col("teacher").asc()],
                     name="g_rk")
    return ranked.select("subject", "teacher", "counts", F.col("sub_rk").cast("int").alias("sub_rk"),
                         F.col("g_rk").cast("int").alias("g_rk"))


def top_teachers_global_rank(lines: DataFrame, n: int = 2) -> DataFrame:
    """Top ``n`` per subject carrying SQL ``rank()`` over all pairs before the cut."""
    ranked = competition_rank(pair_counts(lines), "counts", "g_rk")
    top = top_n_per_group(ranked, ["subject"], _top_order(), n, "sub_rk")
    return top.select("subject", "teacher", "counts", F.col("sub_rk").cast("int").alias("sub_rk"),
                      "g_rk")


def top_teacher_lists(lines: DataFrame, n: int = 3) -> DataFrame:
    """One row per subject with its ordered top-``n`` list of (sub_rk, teacher, counts)."""
    top = top_n_per_group(pair_counts(lines), ["subject"], _top_order(), n, "sub_rk")
    entry = F.struct(F.col("sub_rk").cast("int").alias("sub_rk"), "teacher", "counts")
    return top.groupBy("subject").agg(F.sort_array(F.collect_list(entry)).alias("top"))


def top_k_for_subjects(lines: DataFrame, subjects: list[str], k: int = 2) -> DataFrame:
    """Top ``k`` teachers of each listed subject; the filter runs before counting."""
    counts = visits(lines).where(F.col("subject").isin(subjects)) \
        .groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("counts"))
    top = top_n_per_group(counts, ["subject"], _top_order(), k, "rank")
    return top.select("subject", "teacher", "counts", F.col("rank").cast("int").alias("rank"))


def write_clustered_by_subject(counts: DataFrame, path: str) -> None:
    """One folder per subject, rows ordered by counts descending, teacher ascending.

    A global range sort spreads large subjects over several tasks; inside a
    subject folder the part files follow the sort order.
    """
    (counts.orderBy("subject", *_top_order())
     .write.mode("overwrite").partitionBy("subject").parquet(path))


def distinct_subjects(lines: DataFrame) -> DataFrame:
    return visits(lines).select("subject").distinct()


#: Teachers a sketch tracks: enough to keep its error far below 0.1% of the visits.
TRACKED_TEACHERS = 20_000


def heavy_hitters(lines: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Teachers holding at least ``report_share`` of all kept visits, with estimated counts.

    One pass with a frequent-items sketch of fixed size per task, so neither
    memory nor the shuffle grows with the number of teachers.  The share sits
    between the 0.5% floor and the 1% guarantee of the report.
    """
    most = int(1 / report_share) + 1
    sketch = visits(lines).agg(F.expr(f"approx_top_k(teacher, {most}, {TRACKED_TEACHERS})").alias("top"),
                               F.count(F.lit(1)).alias("total"))
    return (sketch.select("total", F.inline("top")).where(F.col("count") >= report_share * F.col("total"))
            .select(F.col("item").alias("teacher"), F.col("count").alias("est_counts")))


SUBJECTS_OF_INTEREST = ["bigdata", "javaee", "php"]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visit_urls")


def run_parse_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parse_visits(_lines(spark, base_dir))
    skipped = parsed.where(~F.col("kept")).count()
    log.info("visit lines skipped (empty or not a URL): %d", skipped)
    return parsed.where("kept").select("subject", "teacher")


def run_teacher_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return teacher_popularity(_lines(spark, base_dir))


def run_subject_teacher_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_counts(_lines(spark, base_dir))


def run_top_teachers_per_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranked rows, stored in the run folder."""
    return stored(top_teachers_per_subject(_lines(spark, base_dir), 2), "top_teachers")


def run_top_teachers_global_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_teachers_global_rank(_lines(spark, base_dir), 2)


def run_top_teacher_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_teacher_lists(_lines(spark, base_dir), 3)


def run_top_k_for_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_k_for_subjects(_lines(spark, base_dir), SUBJECTS_OF_INTEREST, 2)


def run_subject_clustered_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts as stored; a folder name can't tell an empty subject from a null one."""
    counts = stored(pair_counts(_lines(spark, base_dir)), "pair_counts")
    write_clustered_by_subject(counts, run_folder(spark, "subject_clustered_visits"))
    return counts


def run_distinct_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_subjects(_lines(spark, base_dir))


def run_approx_top_teachers(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitters(_lines(spark, base_dir))
