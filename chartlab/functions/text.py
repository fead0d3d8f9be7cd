"""Small parsing expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_DIGITS = r"\A[0-9]+\z"


def ascii_int(c: Column, type_name: str = "int") -> Column:
    """The value of text made only of ASCII digits, if it fits ``type_name``; else NULL."""
    return F.when(c.rlike(ASCII_DIGITS), c.try_cast(type_name))


def decade(year: Column) -> Column:
    """Decade of a year, rounding toward minus infinity: 1994 -> 1990, -5 -> -10."""
    return (F.floor(year / F.lit(10)) * 10).cast("int")


def percent_label(share: Column) -> Column:
    """A share as text with one decimal and '%', halves rounded to the even digit."""
    return F.format_string("%.1f%%", F.bround(share, 1))
