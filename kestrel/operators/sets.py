"""Set algebra over keyed members: each key (say a category) names a set of members.

All operations run as one aggregation per member over the (key, member) pairs
of the keys involved, so a member's memberships meet in one place without
joining sets against each other, and a huge set never has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _flags(pairs: DataFrame, key: str, member: str, keys: Sequence[str]) -> DataFrame:
    wanted = pairs.where(F.col(key).isin(list(keys)))
    aggs = [F.max(F.when(F.col(key) == k, 1).otherwise(0)).alias(f"_in{i}") for i, k in enumerate(keys)]
    return wanted.groupBy(member).agg(*aggs)


def members_union(pairs: DataFrame, key: str, member: str, keys: Sequence[str]) -> DataFrame:
    """Members of any of ``keys``, once each."""
    return pairs.where(F.col(key).isin(list(keys))).select(member).distinct()


def members_intersect(pairs: DataFrame, key: str, member: str, keys: Sequence[str]) -> DataFrame:
    """Members of every one of ``keys``."""
    flags = _flags(pairs, key, member, keys)
    cond = F.lit(True)
    for i in range(len(keys)):
        cond = cond & (F.col(f"_in{i}") == 1)
    return flags.where(cond).select(member)


def members_except(pairs: DataFrame, key: str, member: str, first: str,
                   others: Sequence[str]) -> DataFrame:
    """Members of ``first`` and of none of ``others``."""
    flags = _flags(pairs, key, member, [first, *others])
    cond = F.col("_in0") == 1
    for i in range(1, len(others) + 1):
        cond = cond & (F.col(f"_in{i}") == 0)
    return flags.where(cond).select(member)


def membership(pairs: DataFrame, key: str, member: str, probe_key: str,
               set_key: str, name: str = "in_set") -> DataFrame:
    """For each member of ``probe_key``: whether it also belongs to ``set_key``."""
    flags = _flags(pairs, key, member, [probe_key, set_key])
    return flags.where(F.col("_in0") == 1).select(member, (F.col("_in1") == 1).alias(name))


def set_sizes(pairs: DataFrame, key: str, member: str, name: str = "members") -> DataFrame:
    """Distinct members per key (the distinct pairs are pre-aggregated map-side)."""
    return pairs.select(key, member).distinct().groupBy(key).agg(F.count(F.lit(1)).alias(name))
