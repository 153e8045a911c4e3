"""Connected components of a link table, as repeated joins on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.stored import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component_id) for every id that has a link; component_id is the smallest id reachable.

    Each pass gives an id the smallest label among its own, its neighbours' and
    its label's label, so long chains shorten quickly; it ends when no label
    changes.  Labels are aggregated before the shuffle and the joins read stored
    tables, so adaptive execution can split an id that holds a large share of
    the links.  No links give an empty table.
    """
    forth = links.select(F.col(a).alias("id"), F.col(b).alias("near"))
    both = stored(forth.union(forth.select("near", "id")), "links")
    labels = stored(both.groupBy("id").agg(F.min("near").alias("m"))
                    .select("id", F.least("id", "m").alias("component_id")), "labels")
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component_id").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        target = labels.select(F.col("id").alias("near"), F.col("component_id").alias("label"))
        nearby = both.join(target, "near").select("id", F.col("label").alias("component_id"))
        jumped = (labels.withColumnRenamed("component_id", "near").join(target, "near")
                  .select("id", F.col("label").alias("component_id")))
        labels = stored(labels.union(nearby).union(jumped).groupBy("id")
                        .agg(F.min("component_id").alias("component_id")), "labels")
