"""Measurement record schema and the cleaning and encoding transformations from bronze to gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from smeltwork.operators import cleaning
from smeltwork.sources.csv_files import CsvField, CsvLayout

LAYOUT = CsvLayout(
    (
        CsvField("Age", "age", numeric=True),
        CsvField("Height", "height", numeric=True),
        CsvField("Weight", "weight", numeric=True),
        CsvField("TotalMoney", "total_money", numeric=True),
        CsvField("Edu", "edu", numeric=False),
        CsvField("Sex", "sex", numeric=False),
        CsvField("Avgbpm", "avgbpm", numeric=True),
        CsvField("Person_ID", "person_id", numeric=False),
        CsvField("date", "rec_date", numeric=False),
        CsvField("Y", "y", numeric=True),
    )
)
EXPORTED_LAYOUT = CsvLayout(LAYOUT.fields, exports=True)
FIELDS = tuple(field.column for field in LAYOUT.fields)
TEXT_COLUMNS = tuple(field.column for field in LAYOUT.fields if not field.numeric)

TARGET = "y"
DATASET = "dataset"
MEASURES = ("age", "height", "weight", "total_money", "avgbpm")
NUMERIC_COLUMNS = (*MEASURES, TARGET)
EDU_LEVELS = ("MSc", "Ba", "PhD")
SEX_LEVELS = ("M", "F")
EDU_FLAGS = ("edu_msc", "edu_ba", "edu_phd")
FLAGS = (*EDU_FLAGS, "sex_m")
FEATURES = (*MEASURES, *FLAGS)
# The education flags are collinear with the intercept. Using PhD as the baseline makes the coefficients identifiable.
IDENTIFIED_FEATURES = tuple(name for name in FEATURES if name != "edu_phd")
GOLD_COLUMNS = (*NUMERIC_COLUMNS, *FLAGS)
# Identifier and date/time columns that carry no information about the target.
METADATA = (
    *("record_id", "file_path", DATASET, "person_id"),
    *("rec_month", "rec_year", "arrived_at", cleaning.INGESTION_TIME),
)

UNKNOWN_PERSON_ID = "00000000-0000-0000-0000-000000000000"
# Inclusive valid ranges for the integer measures. `total_money` must be in [0, MONEY_LIMIT).
VALID_RANGES = {
    "age": (18, 69),
    "height": (50, 209),
    "weight": (40, 129),
    "avgbpm": (50, 109),
}
MONEY_LIMIT = 100_000
# Dataset t covers the t-th period of 30 days.
START_DATE = date(2023, 1, 1)
PERIOD_DAYS = 30

# Ground-truth linear model for the target. The noise variance equals the dataset number.
TRUE_COEFFICIENTS = {
    "intercept": 10.0,
    "age": 0.15,
    "height": -0.3,
    "weight": 0.2,
    "total_money": 0.0005,
    "avgbpm": -0.1,
    "edu_msc": 2.8,
    "edu_ba": 1.5,
    "edu_phd": 0.0,
    "sex_m": 3.0,
}


class HeightBounds(NamedTuple):
    """Inclusive height bounds for the silver layer. The defaults filter out most valid rows."""

    low: int = 10
    high: int = 90

    def admit(self) -> Column:
        """Return whether the row's height is within the bounds."""
        return col("height").between(self.low, self.high)


DEFAULT_HEIGHT_BOUNDS = HeightBounds()


def period_start_offset() -> Column:
    """Return the number of days from `START_DATE` to the start of the row's period."""
    return (col("t").cast("long") - 1) * PERIOD_DAYS


def is_known_person() -> Column:
    """Return whether `person_id` is neither null nor the unknown-person placeholder."""
    return col("person_id").isNotNull() & (col("person_id") != UNKNOWN_PERSON_ID)


def clean(
    bronze: DataFrame, heights: HeightBounds = DEFAULT_HEIGHT_BOUNDS
) -> DataFrame:
    """Drop rows with missing values or an out-of-range height."""
    return cleaning.filter_by_range(cleaning.drop_missing(bronze), "height", *heights)


def encode_categories(records: DataFrame) -> DataFrame:
    """Replace education with one-hot columns and sex with a binary indicator."""
    return cleaning.binary_encode(
        cleaning.one_hot_encode(records, "edu", EDU_LEVELS), "sex", "M"
    )


def to_silver(
    bronze: DataFrame, heights: HeightBounds = DEFAULT_HEIGHT_BOUNDS
) -> DataFrame:
    """Clean and encode raw rows. Rows with a malformed date are kept with a null month and year."""
    return cleaning.extract_date_parts(
        encode_categories(clean(bronze, heights)), "rec_date", "rec_month", "rec_year"
    )


def to_gold(silver: DataFrame, keep: Sequence[str] = ("t",)) -> DataFrame:
    """Drop metadata columns and cast the rest to double. Columns in `keep` pass through unchanged."""
    return cleaning.cast_double(
        cleaning.drop_columns(silver, set(METADATA) - set(keep)), exclude=keep
    )


def bronze_to_gold(
    bronze: DataFrame, keep: Sequence[str] = ("record_id", "t")
) -> DataFrame:
    """Transform raw rows to gold using the default height bounds, preserving the columns in `keep`."""
    return to_gold(to_silver(bronze), keep)
