"""Validation of numeric text.

``try_cast`` alone is too lenient for these checks: it trims spaces and accepts
``NaN``, ``Infinity`` and ``inf``.  Each check therefore pairs a strict pattern
with a cast that proves the value fits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"
VALIDATORS = ("int", "float", "double")


def int_value(text: Column) -> Column:
    """The int written in ``text`` (optional sign, ASCII digits, 32-bit range), else null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def double_value(text: Column) -> Column:
    """The finite double written in ``text`` (plain or exponent form), else null."""
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def float_value(text: Column) -> Column:
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("float"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parses_as(text: Column, type_name: str) -> Column:
    """True when ``text`` is well-formed for ``type_name`` (int, float or double)."""
    if type_name == "int":
        value = int_value(text)
    elif type_name == "float":
        value = float_value(text)
    elif type_name == "double":
        value = double_value(text)
    else:
        raise ValueError(f"unsupported type {type_name!r}; expected one of {VALIDATORS}")
    return value.isNotNull()


def strip_whitespace(text: Column) -> Column:
    """Remove surrounding whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
