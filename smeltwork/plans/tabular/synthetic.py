"""Reproducible synthetic datasets of any size, with a known linear relationship and injected nulls and outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, least, lit, sequence, sqrt

from smeltwork.functions.draws import DEFAULT_SEED, RandomStreams
from smeltwork.operators.cleaning import flag_name
from smeltwork.operators.corruption import inject_nulls, inject_outliers
from smeltwork.operators.partitioning import materialize
from smeltwork.operators.regression import INTERCEPT
from smeltwork.plans.tabular import records
from smeltwork.session import ROWS_PER_TASK

PERIODS = 20
ROWS_PER_PERIOD = (500, 1000)
ROW_KEY = ("t", "row_no")
ROWS_PER_BLOCK = 10_000
# Heights injected as outliers: values below 220 that fall outside the default bounds.
OUTLIER_HEIGHTS = (*range(10), *range(91, 220))


def generate_dataset_sizes(
    spark: SparkSession,
    periods: int = PERIODS,
    size_range: tuple[int, int] = ROWS_PER_PERIOD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per dataset `t` from 1 to `periods`, with `n_rows` sampled from `size_range` (inclusive)."""
    datasets = spark.range(1, periods + 1).select(col("id").cast("int").alias("t"))
    return datasets.withColumn(
        "n_rows", RandomStreams(["t"], seed).integer("size", *size_range)
    )


def _generate_row_numbers(sizes: DataFrame) -> DataFrame:
    """Generate `row_no` from 1 to `n_rows` for each dataset. Large datasets are generated in parallel blocks."""
    spark = sizes.sparkSession
    sizes = materialize(sizes.filter(col("n_rows") > 0))
    total_rows = sizes.agg(F.sum("n_rows")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_rows // ROWS_PER_TASK.of(spark)
    )
    last_in_block = least(col("first_no") + ROWS_PER_BLOCK - 1, col("n_rows"))
    return (
        sizes.withColumn(
            "first_no",
            explode(sequence(lit(1).cast("long"), "n_rows", lit(ROWS_PER_BLOCK))),
        )
        .repartition(n_partitions, "t", "first_no")
        .select("t", explode(sequence("first_no", last_in_block)).alias("row_no"))
    )


def generate_features(sizes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate `n_rows` person records per `t`, with uniformly sampled features and a date within the period."""
    draws = RandomStreams(ROW_KEY, seed)
    day_offset = records.period_start_offset() + draws.integer(
        "rec_date", 0, records.PERIOD_DAYS - 1
    )
    columns = {
        **{
            name: draws.integer(name, *bounds).cast("double")
            for name, bounds in records.VALID_RANGES.items()
        },
        "total_money": draws.uniform("total_money") * records.MONEY_LIMIT,
        "edu": draws.choice("edu", records.EDU_LEVELS),
        "sex": draws.choice("sex", records.SEX_LEVELS),
        "person_id": draws.uuid("person_id"),
        "rec_date": date_add(lit(records.START_DATE), day_offset.cast("int")),
    }
    feature_columns = (
        columns[name].alias(name) for name in records.FIELDS if name != records.TARGET
    )
    return _generate_row_numbers(sizes).select(*ROW_KEY, *feature_columns)


def generate_target(
    features: DataFrame,
    draws: RandomStreams,
    coefficients: Mapping[str, float] = records.TRUE_COEFFICIENTS,
) -> DataFrame:
    """Set `y` to a linear function of the numeric and categorical features, plus Gaussian noise of variance `t`."""
    terms = {
        INTERCEPT: lit(1.0),
        **{name: col(name) for name in records.MEASURES},
        **{
            flag_name("edu", level): (col("edu") == level).cast("double")
            for level in records.EDU_LEVELS
        },
        "sex_m": (col("sex") == "M").cast("double"),
    }
    signal = sum(
        terms[name] * coefficient for name, coefficient in coefficients.items()
    )
    return features.withColumn(
        records.TARGET, signal + sqrt("t") * draws.normal("noise")
    )


def generate_clean_datasets(sizes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate synthetic records that follow the known linear relationship and have no missing values."""
    return generate_target(generate_features(sizes, seed), RandomStreams(ROW_KEY, seed))


def blank_cells(measurements: DataFrame, draws: RandomStreams) -> DataFrame:
    """Set 3% of the values in numeric columns, including the target, to null."""
    return inject_nulls(measurements, draws, records.NUMERIC_COLUMNS)


def spoil_heights(measurements: DataFrame, draws: RandomStreams) -> DataFrame:
    """Inject height outliers into exactly 1% of each dataset's rows."""
    return inject_outliers(measurements, draws, "height", OUTLIER_HEIGHTS, ["t"])


def generate_dirty_datasets(sizes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate synthetic records with nulls and outliers, which are injected after the target is computed."""
    draws = RandomStreams(ROW_KEY, seed)
    return spoil_heights(
        blank_cells(generate_clean_datasets(sizes, seed), draws), draws
    ).select(*ROW_KEY, *records.FIELDS)
