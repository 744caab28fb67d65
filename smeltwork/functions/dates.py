"""Strict date parsing and date arithmetic independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, pmod, unix_micros, when

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if it is malformed or invalid."""
    return when(
        text.rlike(ISO_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )
