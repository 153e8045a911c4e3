"""Message topics.

``read_topic`` subscribes to Kafka (the connector jar must be on the class
path) and returns the usual ``topic, partition, offset, timestamp, key, value``
columns with key and value as strings.  A table with those columns, streamed
from files, is a drop-in stand-in for tests and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def as_messages(records: DataFrame) -> DataFrame:
    """Kafka records as messages: key and value decoded from UTF-8, other columns such as headers dropped."""
    return records.select(*[F.col(c).cast("string").alias(c) if c in ("key", "value") else c for c in MESSAGE_COLUMNS])


def read_topic(spark: SparkSession, brokers: str, topics: str,
               starting_offsets: str = "earliest", **options) -> DataFrame:
    """Stream the messages of one or more topics, separated by commas."""
    return as_messages(spark.readStream.format("kafka")
                       .option("kafka.bootstrap.servers", brokers)
                       .option("subscribe", topics)
                       .option("startingOffsets", starting_offsets)
                       .options(**options).load())


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """UTF-8 text lines from a socket, in a ``line`` column (cannot replay)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .withColumnRenamed("value", "line"))
