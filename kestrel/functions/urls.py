"""Visit URL parsing: ``http://<subject>.<domain>/<teacher>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_visit(line: Column) -> tuple[Column, Column, Column]:
    """(kept, subject, teacher) for one visit line.

    The line is trimmed of surrounding spaces; it is kept when it is non-empty
    and contains '://'.  The host runs from after the first '://' to the next
    '/' (or the end) without any ':port'; subject is the host up to its first
    '.', or the whole host.  teacher is the text after the last '/' of the
    trimmed line, so a trailing '/' gives '' and query strings stay.  Case and
    percent-escapes are kept.
    """
    trimmed = F.trim(line)
    kept = (trimmed != "") & (F.instr(trimmed, "://") > 0)
    after_scheme = F.substr(trimmed, F.instr(trimmed, "://") + F.lit(3))
    host = F.substring_index(F.substring_index(after_scheme, "/", 1), ":", 1)
    subject = F.substring_index(host, ".", 1)
    teacher = F.substring_index(trimmed, "/", -1)
    return kept, subject, teacher
