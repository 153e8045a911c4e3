"""Looking up counts of the whole corpus, however many keys it has.

The most frequent keys, bounded in number, go to every task as one sorted table
and answer nearly all lookups there.  The rest is joined: each row carries the
keys that its task could not look up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys at most in the table that every task gets.
TABLE_KEYS = 1_000_000


@dataclass
class FrequentKeys:
    """Keys in ascending order with one array of values for each other column."""

    keys: np.ndarray
    values: dict[str, np.ndarray]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, known) for each key; the position counts only where the key is known."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


def split_by_frequency(counts: DataFrame, max_keys: int = TABLE_KEYS) -> tuple[FrequentKeys, DataFrame]:
    """(frequent, rest) of a stored table (key bigint, n bigint, ...); every key is in exactly one of them.

    The frequent ones are those whose count reaches a power of two, the lowest
    that leaves at most ``max_keys`` of them.
    """
    size = F.length(F.bin("n"))  # counts of one size share their number of binary digits
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()  # at most 64 rows
    total, least = 0, 64
    for row in sizes:
        total += row["count"]
        if total > max_keys:
            break
        least = row["size"]
    table = counts.where(size >= least).toArrow().sort_by("key")  # as rows it would take many times the memory
    values = {c: table[c].to_numpy() for c in counts.columns if c != "key"}
    return FrequentKeys(table["key"].to_numpy(), values), counts.where(size < least)


def add_rest(rows: DataFrame, rest: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """``rows`` with the sums over the keys that their tasks could not look up added to the columns of these names.

    ``rows`` is a stored table with a unique ``row_id`` and ``rest_keys``, an
    array of structs with a ``key``, which go; the sums are over the structs'
    other fields and the columns of ``rest``.  Keys that ``rest`` lacks add nothing.
    """
    lookups = rows.select("row_id", F.inline("rest_keys"))
    found = lookups.join(rest, "key").groupBy("row_id").agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    added = {name: F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0)) for name in sums}
    return rows.drop("rest_keys").join(found, "row_id", "left").withColumns(added).drop("row_id", *[f"_{name}" for name in sums])
