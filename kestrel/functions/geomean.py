"""Geometric mean as a mergeable aggregate.

The product of many doubles overflows (1..171 already exceeds the double
range), so the mean is computed in log space from four partial sums that Spark
combines map-side: the value count, the zero count, the negative count and
the sum of ``ln|x|``.  Rules: nulls are skipped; no values gives null; any zero
gives 0; a single value gives itself; otherwise an odd number of negatives
gives NaN and an even number the positive root of the absolute product.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def geometric_mean(x: Column) -> Column:
    """Aggregate expression usable in ``agg``; partial aggregation applies."""
    n = F.count(x)
    zeros = F.count_if(x == 0)
    negatives = F.count_if(x < 0)
    log_sum = F.sum(F.when(x != 0, F.ln(F.abs(x))))
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(zeros > 0, F.lit(0.0))
            .when(n == 1, F.max(x).cast("double"))
            .when(negatives % 2 == 1, F.lit(float("nan")))
            .otherwise(F.exp(log_sum / n)))


#: What the SQL function takes, for values x: Spark computes these partly before the shuffle.
SQL_ARGUMENTS = "count({x}), count_if({x} = 0), count_if({x} < 0), sum(ln(abs({x}))), max({x})"


def register_geometric_mean(spark: SparkSession, name: str = "gm") -> None:
    """Register the geometric mean for SQL text as ``name``.

    SQL text calls it on built-in aggregates, as in ``gm(count(x), count_if(x = 0),
    count_if(x < 0), sum(ln(abs(x))), max(x))``, so no task sees a whole group;
    ``SQL_ARGUMENTS.format(x="amount")`` writes them out.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            n BIGINT, zeros BIGINT, negatives BIGINT, log_sum DOUBLE, largest DOUBLE) RETURNS DOUBLE RETURN
        CASE WHEN n = 0 THEN NULL WHEN zeros > 0 THEN 0D WHEN n = 1 THEN largest
             WHEN negatives % 2 = 1 THEN double('NaN') ELSE exp(log_sum / n) END""")
