"""Per-dataset statistics: row counts after cleaning, regression error and noise variance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from smeltwork.operators.regression import (
    grouped_ols,
    add_residual_variance,
    add_training_mse,
)
from smeltwork.operators.reports import layer_counts, ordered_report, add_retention_pct
from smeltwork.plans.tabular.layers import BRONZE, GOLD, INTAKE, SILVER, summary_store
from smeltwork.plans.tabular.records import FEATURES, TARGET, bronze_to_gold
from smeltwork.sources.store import Store, Table

STATS = Table(
    "stats", "Row counts, regression error and noise variance of each dataset", "gold"
)
STATS_COLUMNS = (
    "t",
    "n_bronze",
    "n_silver",
    "n_gold",
    "pct_silver",
    "mse",
    "var_estimate",
    "true_variance",
)


def summarize_fits(fits: DataFrame, n_features: int = len(FEATURES)) -> DataFrame:
    """Compute statistics from each dataset's layer counts and fitted model (null if it has no model)."""
    metrics = add_residual_variance(
        add_training_mse(add_retention_pct(fits)), n_features
    )
    return metrics.withColumn("true_variance", col("t").cast("double")).select(
        *STATS_COLUMNS
    )


def with_layer_counts(fits: DataFrame) -> DataFrame:
    """Add `n_silver` and `n_gold` for layers that were never stored. Both equal the number of fitted rows."""
    return fits.withColumns(
        dict.fromkeys(["n_silver", "n_gold"], coalesce("n", lit(0)))
    )


def summarize_records(bronze: DataFrame) -> DataFrame:
    """Compute statistics directly from bronze rows."""
    models = grouped_ols(bronze_to_gold(bronze), ["t"], TARGET, FEATURES)
    return summarize_fits(
        with_layer_counts(layer_counts({"bronze": bronze}).join(models, "t", "left"))
    )


def summarize_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame, intake: DataFrame
) -> DataFrame:
    """Compute statistics for the three layers, using all gold columns except `t` and the target as features.

    A dataset whose accepted files have no rows is reported with zero counts.
    """
    features = [name for name in gold.columns if name not in ("t", TARGET)]
    counts = layer_counts(
        {"bronze": bronze, "silver": silver, "gold": gold},
        keys=intake.filter("accepted"),
    )
    return summarize_fits(
        counts.join(grouped_ols(gold, ["t"], TARGET, features), "t", "left"),
        len(features),
    )


def write_stats(store: Store, stats: DataFrame) -> DataFrame:
    """Overwrite the statistics table in the summary namespace and show the first 20 datasets."""
    stored = summary_store(store).write(STATS, stats)
    ordered_report(stored).show()
    return stored


def build_stats(store: Store) -> DataFrame:
    """Compute and write statistics for the stored layers. Fails if a layer is missing."""
    gold = store.read(GOLD)
    return write_stats(
        store,
        summarize_layers(
            store.read(BRONZE), store.read(SILVER), gold, store.read(INTAKE)
        ),
    )
