"""Feature engineering for model inputs: standardization and median imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    stddev_pop,
    struct,
    when,
)

from smeltwork.operators.cleaning import drop_missing, nans_to_nulls
from smeltwork.operators.partitioning import lookup_join
from smeltwork.operators.quantiles import exact_quantiles
from smeltwork.operators.regression import assemble_features
from smeltwork.plans.tabular.records import (
    FEATURES,
    GOLD_COLUMNS,
    TARGET,
    DEFAULT_HEIGHT_BOUNDS,
    encode_categories,
)

IMPUTED_COLUMNS = ("age", "weight", "total_money", "avgbpm")


def standardize_features(gold: DataFrame) -> DataFrame:
    """Return each row's `features` array and a `scaled` array with zero mean and unit variance per dataset.

    A feature that is constant within a dataset scales to 0.
    """
    # Merging partial aggregates can give a constant column a tiny nonzero stddev, so compare min and max instead.
    stddevs = (when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES)
    means = map(avg, FEATURES)
    feature_stats = gold.groupBy("t").agg(
        array(*means).alias("means"), array(*stddevs).alias("deviations")
    )
    scaled = (
        expr(f"coalesce((features[{j}] - means[{j}]) / deviations[{j}], 0D)")
        for j in range(len(FEATURES))
    )
    assembled = assemble_features(
        gold.select("record_id", "t", TARGET, *FEATURES),
        TARGET,
        keep=["record_id", "t"],
    )
    return lookup_join(assembled, feature_stats, ["t"]).select(
        *assembled.columns, array(*scaled).alias("scaled")
    )


def impute_medians(bronze: DataFrame) -> DataFrame:
    """Build gold, filling missing `IMPUTED_COLUMNS` values with exact per-dataset medians instead of dropping rows."""
    valid_rows = drop_missing(bronze, [TARGET, "edu", "sex"]).filter(
        DEFAULT_HEIGHT_BOUNDS.admit()
    )
    encoded = nans_to_nulls(
        encode_categories(valid_rows).select("record_id", "t", *GOLD_COLUMNS),
        IMPUTED_COLUMNS,
    )
    medians = (
        exact_quantiles(encoded, ["t"], IMPUTED_COLUMNS, {"median": 0.5})
        .groupBy("t")
        .pivot("column_name", list(IMPUTED_COLUMNS))
        .agg(F.max("median"))
        .select("t", struct(*IMPUTED_COLUMNS).alias("medians"))
    )
    n_filled = sum(
        (col(name).isNull() & col("medians")[name].isNotNull()).cast("int")
        for name in IMPUTED_COLUMNS
    )
    return (
        lookup_join(encoded, medians, ["t"], "left")
        .withColumns(
            {name: coalesce(name, col("medians")[name]) for name in IMPUTED_COLUMNS}
            | {"n_filled": n_filled}
        )
        .select(
            "record_id",
            "t",
            *(col(name).cast("double") for name in GOLD_COLUMNS),
            "n_filled",
        )
    )
