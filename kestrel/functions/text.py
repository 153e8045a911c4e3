"""Text functions: space tokenizing, missing-value markers, cleaning, export encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored strings that mean "no value"; matched exactly, without trimming or case folding.
MISSING_MARKERS = ["", "null", "NULL", "[]", "<null>", "<NULL>"]

# Characters kept by clean_text: ASCII letters and digits, the CJK range
# U+4E00..U+9FA5, and the seven punctuation marks . ， , 。 ？ “ ”
CLEAN_TEXT_DROP = "[^A-Za-z0-9一-龥.，,。？“”]"


def space_tokens(line: Column) -> Column:
    """Split on the single space U+0020 the way Java's ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty
    line gives one empty token and a line made only of spaces gives none.
    Tabs, ideographic spaces, case and punctuation stay inside tokens.
    """
    trimmed = F.rtrim(line)  # rtrim removes U+0020 only
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def is_missing(value: Column) -> Column:
    return value.isNull() | value.isin(MISSING_MARKERS)


def normalize_missing(value: Column) -> Column:
    """Null for missing-like strings, the value unchanged otherwise."""
    return F.when(~is_missing(value), value)


def clean_text(value: Column) -> Column:
    """Keep only the allowed characters; missing-like input becomes ''."""
    return F.when(is_missing(value), F.lit("")).otherwise(
        F.regexp_replace(value, CLEAN_TEXT_DROP, ""))


def floor_text(amount: Column) -> Column:
    """Round toward negative infinity and print as plain digits ('-1' for -0.5)."""
    return F.floor(amount).cast("bigint").cast("string")


def form_encode(value: Column) -> Column:
    """application/x-www-form-urlencoded form of the UTF-8 bytes of ``value``."""
    return F.url_encode(value)
