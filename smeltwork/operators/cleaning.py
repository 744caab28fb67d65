"""Row filters and encodings that turn raw records into numeric tables. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    month,
    raise_error,
    when,
    year,
)

from smeltwork.functions.dates import parse_iso_date
from smeltwork.functions.numbers import nan_to_null

INGESTION_TIME = "ingestion_ts"


def add_ingestion_time(
    df: DataFrame, now: datetime | None = None, as_text: bool = False
) -> DataFrame:
    """Add the same ingestion time to all rows, as a timestamp or as a UTC ISO 8601 string without an offset."""
    timestamp = (now or datetime.now(UTC)).astimezone(UTC)
    iso_string = timestamp.replace(tzinfo=None).isoformat(timespec="microseconds")
    return df.withColumn(INGESTION_TIME, lit(iso_string if as_text else timestamp))


def as_optimization_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so that downstream filters do not recompute it."""
    return explode(array(expr))


def any_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return whether any of `columns` (default: all) is null or NaN. Empty strings do not count as missing."""
    dtypes = dict(df.dtypes)
    predicates = [
        (
            f"`{name}` IS NULL OR isnan(`{name}`)"
            if dtypes[name] in ("float", "double")
            else f"`{name}` IS NULL"
        )
        for name in columns or dtypes
    ]
    return F.expr(" OR ".join(predicates))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows containing null or NaN. Unlike `dropna`, the null checks are pushed down to the file scan."""
    return df.filter(~any_missing(df, columns))


def nans_to_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in the given columns."""
    return df.withColumns({name: nan_to_null(name) for name in columns})


def filter_by_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep the rows whose value lies between the bounds, both inclusive."""
    return df.filter(col(column).between(low, high))


def flag_name(column: str, category: str) -> str:
    """Return the indicator column name for a category, such as `edu_msc`."""
    return f"{column}_{category}".lower()


def one_hot_encode(df: DataFrame, column: str, categories: Sequence[str]) -> DataFrame:
    """Replace a column with a 0/1 indicator per category. Values with no exact match encode as all zeros."""
    indicators = {
        flag_name(column, category): (col(column) == category).cast("int")
        for category in categories
    }
    return df.withColumns(indicators).drop(column)


def binary_encode(df: DataFrame, column: str, positive: str) -> DataFrame:
    """Replace a column with a single indicator that is 1 where the value equals `positive`."""
    return one_hot_encode(df, column, [positive])


def extract_date_parts(
    df: DataFrame, column: str, month_col: str, year_col: str, strict: bool = False
) -> DataFrame:
    """Replace a `yyyy-MM-dd` column with its month and year. Malformed dates become null, or raise if `strict`."""
    raw_date = col(column).cast("string")
    date = parse_iso_date(raw_date)
    if strict:
        parse_error = raise_error(
            concat(lit(f"Malformed date in {column}: "), raw_date)
        )
        date = when(raw_date.isNotNull(), coalesce(date, parse_error))
    return (
        df.withColumn(column, date)
        .withColumns({month_col: month(column), year_col: year(column)})
        .drop(column)
    )


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*columns)


def cast_double(
    df: DataFrame, exclude: Collection[str] = (), strict: bool = True
) -> DataFrame:
    """Cast all columns except `exclude` to double. Unless `strict`, non-numeric values become null."""
    cast_fn = "cast" if strict else "try_cast"
    return df.selectExpr(
        *(
            f"`{c}`" if c in exclude else f"{cast_fn}(`{c}` AS double) AS `{c}`"
            for c in df.columns
        )
    )
