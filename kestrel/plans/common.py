"""Shared helpers for the batch jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("kestrel")


@dataclass
class Parsed:
    """Rows that parsed (``valid``) and the raw lines that did not (``rejected``)."""

    valid: DataFrame
    rejected: DataFrame

    def valid_or_fail(self, what: str) -> DataFrame:
        """Raise when any line was rejected; otherwise the valid rows."""
        bad = self.rejected.limit(3).collect()
        if bad:
            raise ValueError(f"malformed {what}: {[tuple(r) for r in bad]}")
        return self.valid

    def quarantine(self, path: str) -> int:
        """Write the rejected lines to ``path`` and return how many there were."""
        self.rejected.write.mode("overwrite").parquet(path)
        n = self.rejected.sparkSession.read.parquet(path).count()
        log.info("quarantined %d lines to %s", n, path)
        return n


def split_fields(text, sep_regex: str):
    """Split keeping trailing empty fields (Spark's limit -1)."""
    return F.split(text, sep_regex, -1)


def field(fields, i: int):
    """Zero-based field ``i`` or null when the line is shorter."""
    return F.get(fields, i)
