"""Data quality checks: drop reasons during cleaning, and record validation against the documented domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_diff,
    explode,
    lit,
    nullif,
    str_to_map,
    when,
)

from smeltwork.functions.dates import parse_iso_date
from smeltwork.operators.cleaning import any_missing, as_optimization_barrier
from smeltwork.plans.tabular import records
from smeltwork.plans.tabular.records import DEFAULT_HEIGHT_BOUNDS, HeightBounds
from smeltwork.sources.store import Store, Table

QUARANTINE = Table(
    "quarantined_records",
    "Records with missing or nonsensical values, and their faults",
    "bronze",
)
ACCEPTED = Table(
    "accepted_records",
    "Records whose every field lies in its documented domain",
    "silver",
)
UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


def count_rows_by_drop_reason(
    bronze: DataFrame, heights: HeightBounds = DEFAULT_HEIGHT_BOUNDS
) -> DataFrame:
    """Count each dataset's rows by the first silver cleaning rule they fail, or as `kept` if they pass."""
    outcome = (
        when(any_missing(bronze, [records.TARGET]), "missing_target")
        .when(any_missing(bronze, records.MEASURES), "missing_number")
        .when(any_missing(bronze, records.TEXT_COLUMNS), "missing_text")
        .when(col("height") < heights.low, "too_short")
        .when(col("height") > heights.high, "too_tall")
        .otherwise("kept")
    )
    counts = bronze.groupBy("t", outcome.alias("outcome")).agg(
        count("*").alias("n_rows")
    )
    return counts.withColumn(
        "pct", col("n_rows") * 100 / F.sum("n_rows").over(Window.partitionBy("t"))
    )


def _domain_checks() -> dict[str, Column]:
    """Map each field to an expression giving the failure reason for a non-missing value, or null if it is valid."""
    money = col("total_money")
    person_id = col("person_id")
    in_period = col("_day_of_period").between(0, records.PERIOD_DAYS - 1)
    return {
        **{
            name: when(~col(name).between(*bounds), "out_of_range")
            for name, bounds in records.VALID_RANGES.items()
        },
        "total_money": when(
            (money < 0) | (money >= records.MONEY_LIMIT), "out_of_range"
        ),
        "edu": when(~col("edu").isin(*records.EDU_LEVELS), "unknown_level"),
        "sex": when(~col("sex").isin(*records.SEX_LEVELS), "unknown_level"),
        "person_id": when(
            ~person_id.rlike(UUID_PATTERN) | (person_id == records.UNKNOWN_PERSON_ID),
            "bad_id",
        ),
        "rec_date": when(in_period, None)
        .when(in_period.isNull(), "bad_date")
        .otherwise("outside_period"),
        records.TARGET: lit(None),
    }


def with_validation_errors(bronze: DataFrame) -> DataFrame:
    """Add `faults`, a map from each invalid field to its failure reason. It is null for valid records."""
    domain_errors = _domain_checks()

    def validate_field(name: str) -> Column:
        is_missing = (
            coalesce(name, lit("")) == ""
            if name in records.TEXT_COLUMNS
            else any_missing(bronze, [name])
        )
        return concat(
            lit(f"{name}:"), when(is_missing, "missing").otherwise(domain_errors[name])
        )

    day_of_period = (
        date_diff(parse_iso_date(col("rec_date")), lit(records.START_DATE))
        - records.period_start_offset()
    )
    return (
        bronze.withColumn("_day_of_period", day_of_period)
        .withColumn(
            "faults",
            as_optimization_barrier(
                concat_ws(",", *map(validate_field, records.FIELDS))
            ),
        )
        .select(*bronze.columns, str_to_map(nullif("faults", lit(""))).alias("faults"))
    )


def quarantine_records(store: Store, bronze: DataFrame) -> DataFrame:
    """Write valid records to the accepted table, quarantine the rest, and return one row per validation error."""
    validated = with_validation_errors(bronze)
    is_valid = col("faults").isNull()
    store.write(ACCEPTED, validated.filter(is_valid).drop("faults"))
    quarantined = store.write(QUARANTINE, validated.filter(~is_valid))
    errors = quarantined.select(
        "record_id", "t", explode("faults").alias("field_name", "reason")
    )
    return errors.select("record_id", "field_name", "t", "reason")
