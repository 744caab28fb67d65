"""Strict parsing and rounding of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, rint, when

NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional exponent, or `NaN`."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse text as a double, or return null. A plain cast would also accept ` 7`, `7d` and `Infinity`."""
    return when(is_number(text), text.try_cast("double"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None).cast("double"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to the given number of decimal places, with ties to even (banker's rounding)."""
    return rint(value * 10.0**decimals) / 10.0**decimals
