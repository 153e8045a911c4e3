"""File readers for batch and streaming jobs.

Every input table is a folder of parquet files or a single ``<name>.parquet``
file inside a base folder.  Text inputs arrive as one ``line`` column, exactly as
Spark's text reader returns them, so :func:`read_lines` and the parquet tables
feed the same parsers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as parquet under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files, one row per line, in a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``base_dir``.

    ``name`` may be a folder of parquet files (each new file is new input) or a
    single ``<name>.parquet`` file, which is then one batch of input.
    """
    schema = read_table(spark, base_dir, name).schema
    path = table_path(base_dir, name)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    # A single file: stream its parent folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def read_folder_stream(spark: SparkSession, path: str, schema,
                       max_files_per_trigger: int | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Stream every file that lands in ``path`` (a queue of batches)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
