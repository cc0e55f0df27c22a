"""Numeric conversions of member text to column types.

Text counts as a number when it is a plain decimal literal, optionally signed,
with an optional fraction and exponent, and optional surrounding whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_number_text(text: Column) -> Column:
    return text.rlike(NUMBER_TEXT)


def as_decimal(text: Column, precision: int = 38, scale: int = 18) -> Column:
    """The exact number as a decimal; NULL when not a number or out of range.

    Spark's text-to-decimal cast accepts exactly the plain decimal literals of
    ``NUMBER_TEXT`` (after trimming), so no separate pattern check is needed.
    """
    return F.trim(text).try_cast(f"decimal({precision},{scale})")


def as_int_rounded(text: Column) -> Column:
    """A number rounded half away from zero into ``int``; NULL if it does not fit."""
    return F.round(as_decimal(text), 0).try_cast("int")


def as_int_truncated(text: Column) -> Column:
    """A number truncated toward zero into ``int``; NULL if it does not fit."""
    return as_decimal(text).try_cast("int")


def as_double(text: Column) -> Column:
    return F.when(is_number_text(text), F.trim(text).try_cast("double"))
