"""Inject reproducible data quality errors into any keyed table, for testing cleaning jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    when,
)

from smeltwork.functions.draws import RandomStreams
from smeltwork.operators.partitioning import lookup_join
from smeltwork.operators.quantiles import ranked_values, value_at


def inject_nulls(
    df: DataFrame, rng: RandomStreams, columns: Sequence[str], rate: float = 0.03
) -> DataFrame:
    """Set each value in `columns` to null with probability `rate`, listing each row's selected columns in `blanked`."""
    masks = {name: rng.uniform(f"blank:{name}") < rate for name in columns}
    nulled_cols = array_remove(
        array(*(when(mask, name).otherwise("") for name, mask in masks.items())), ""
    )
    return df.withColumns(
        {name: when(~mask, col(name)) for name, mask in masks.items()}
        | {"blanked": nulled_cols}
    )


def inject_outliers(
    df: DataFrame,
    rng: RandomStreams,
    column: str,
    outlier_values: Sequence[float],
    by: Sequence[str],
    one_in: int = 100,
) -> DataFrame:
    """Set `column` to an outlier in exactly one in `one_in` rows per group (at least one), flagged as `injected`.

    Each row gets a random sampling key, and the rows with the lowest keys are selected. Only each
    group's cutoff key is computed, so the rows themselves are neither sorted nor shuffled.
    """
    sampling_key = rng.bits("outlier ticket")
    n_outliers = greatest(expr(f"n_values DIV {one_in}"), lit(1))
    cutoffs = (
        ranked_values(
            df.select(*by, sampling_key.alias("ticket")), by, ["ticket"], [1 / one_in]
        )
        .groupBy(*by)
        .agg(value_at(n_outliers - 1).alias("_cutoff"))
    )
    outlier = rng.choice("outlier value", outlier_values).cast(
        df.schema[column].dataType
    )
    return (
        lookup_join(df, cutoffs, by, "left")
        .withColumn("injected", coalesce(sampling_key <= col("_cutoff"), lit(False)))
        .withColumn(column, when(col("injected"), outlier).otherwise(col(column)))
        .select(*df.columns, "injected")
    )
