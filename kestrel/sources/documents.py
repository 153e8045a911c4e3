"""Document collections: a document-store connector or an exported JSON copy.

An exported collection holds one JSON document per line (or per row of a
``doc`` column).  Documents are parsed on the executors into the VARIANT type,
which keeps the exact JSON value types, so callers can tell a number from a
string that looks like one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_collection(spark: SparkSession, fmt: str = "mongodb", **options) -> DataFrame:
    """Load a collection through a document-store connector (its jar must be present)."""
    return spark.read.format(fmt).options(**options).load()


def parse_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add a ``v`` VARIANT column parsed from the JSON text in ``doc_col``."""
    return docs.withColumn("v", F.try_parse_json(F.col(doc_col)))


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported collection (JSON lines) with a schema inferred from all documents."""
    return spark.read.option("samplingRatio", 1.0).json(path)


def numeric_field(v: Column, path: str) -> Column:
    """A JSON number at ``path`` as double; also ``{"$numberInt": "digits"}``.

    Strings, booleans, nulls and missing fields give null.
    """
    value = F.variant_get(v, path, "variant")
    kind = F.schema_of_variant(value)
    is_number = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    wrapped = F.try_variant_get(v, f"{path}['$numberInt']", "string")
    return (F.when(is_number, F.variant_get(v, path, "double"))
            .when(wrapped.rlike(r"^-?[0-9]+\z"), wrapped.cast("double")))
