"""Regression diagnostics: sensitivity of each dataset's fit to rows, inputs, height bounds and sampling noise."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    getbit,
    inline,
    lit,
    posexplode,
    try_divide,
    when,
)

from smeltwork.functions.draws import DEFAULT_SEED, RandomStreams
from smeltwork.operators import factors, regression
from smeltwork.operators.cleaning import drop_missing
from smeltwork.operators.partitioning import lookup_join, materialize
from smeltwork.operators.reports import layer_counts
from smeltwork.operators.resampling import bootstrap_mse
from smeltwork.plans.regression.estimates import EXACT_FIT_SSE
from smeltwork.plans.tabular.records import (
    EDU_FLAGS,
    FEATURES,
    MEASURES,
    TARGET,
    DEFAULT_HEIGHT_BOUNDS,
    HeightBounds,
    encode_categories,
)

# The default bounds, the valid height range, and the full observed range.
HEIGHT_BOUNDS_GRID = (
    DEFAULT_HEIGHT_BOUNDS,
    HeightBounds(50, 209),
    HeightBounds(0, 219),
)
# Maps each input variable to the features derived from it.
INPUT_FEATURES = {
    **{name: (name,) for name in MEASURES},
    "edu": EDU_FLAGS,
    "sex": ("sex_m",),
}
# Above this leverage, a row fully determines its own fitted value.
MAX_LEVERAGE = 0.999999
MIN_BOOTSTRAP_ROWS = 31
MIN_NOISE_TEST_ROWS = 21
MIN_NOISE_VARIANCE = 1e-6
# Below this excess kurtosis, all residuals have the same magnitude, so the Koenker statistic is undefined.
DEGENERATE_KURTOSIS_THRESHOLD = -1.999999


def compute_influence(gold: DataFrame) -> DataFrame:
    """Compute each row's fitted value, residual, leverage and Cook's distance under its dataset's model."""
    models = regression.grouped_ols(gold, ["t"], TARGET, FEATURES)
    leverage = col("leverage")
    is_inexact_fit = (leverage <= MAX_LEVERAGE) & (col("sse") >= EXACT_FIT_SSE)
    variance = try_divide("sse", col("n") - col("rank"))
    cooks_d = try_divide(
        col("residual") ** 2 * leverage, col("rank") * variance * (1 - leverage) ** 2
    )
    return (
        lookup_join(
            gold,
            models.select("t", "n", "rank", "sse", "coefficients", "whitener"),
            ["t"],
        )
        .withColumns(
            {
                "fitted": regression.prediction(FEATURES),
                "leverage": regression.leverage(FEATURES),
            }
        )
        .withColumn(
            "residual", when(is_inexact_fit, col(TARGET) - col("fitted")).otherwise(0.0)
        )
        .select(
            "record_id",
            "t",
            "fitted",
            "residual",
            "leverage",
            when(is_inexact_fit, cooks_d).alias("cooks_distance"),
        )
    )


def compute_residual_diagnostics(gold: DataFrame) -> DataFrame:
    """Compute residual skewness, excess kurtosis, and the Jarque-Bera and Koenker statistics per dataset.

    A large Jarque-Bera statistic indicates non-normal noise; a large Koenker statistic indicates heteroscedasticity.
    All four values are null for a small dataset or an exact fit.
    """
    models = regression.grouped_ols(gold, ["t"], TARGET, FEATURES).select(
        "t", "coefficients"
    )
    residual = col(TARGET) - regression.prediction(FEATURES)
    residuals_df = lookup_join(gold, models, ["t"]).withColumns(
        {"residual": residual, "square": residual * residual}
    )

    def compute_statistics(factor: np.ndarray) -> tuple:
        n = round(factor[0, 0] ** 2)
        residuals = factor[:, -2]
        squares = factor[:, -1]
        variance = residuals @ residuals / n
        if n < MIN_NOISE_TEST_ROWS or variance < MIN_NOISE_VARIANCE:
            return (None,) * 4
        skewness = residuals @ squares / n / variance**1.5
        excess_kurtosis = squares @ squares / n / variance**2 - 3
        koenker_stat = None
        if excess_kurtosis >= DEGENERATE_KURTOSIS_THRESHOLD:
            auxiliary_sse = factors.least_squares(factor, range(len(FEATURES) + 1)).sse
            koenker_stat = n * (
                1 - auxiliary_sse / factors.centred_norms(factor)[-1] ** 2
            )
        return (
            skewness,
            excess_kurtosis,
            n * (skewness**2 / 6 + excess_kurtosis**2 / 24),
            koenker_stat,
        )

    schema = "skewness double, excess_kurtosis double, normality_stat double, spread_stat double"
    factors_df = regression.factorize(
        residuals_df, ["t"], [*FEATURES, "residual"], "square"
    )
    return regression.with_factor_columns(
        factors_df, compute_statistics, schema
    ).withColumnRenamed("n", "n_gold")


def ablate_inputs(gold: DataFrame) -> DataFrame:
    """Compute each dataset's MSE with all inputs and with each input excluded in turn. All fits share one pass."""
    retained_indices = {
        name: [
            0,
            *(
                j
                for j, feature in enumerate(FEATURES, start=1)
                if feature not in excluded_features
            ),
        ]
        for name, excluded_features in INPUT_FEATURES.items()
    }

    def fit_ablations(factor: np.ndarray) -> tuple:
        full_sse = factors.least_squares(factor).sse
        return full_sse, [
            (name, max(factors.least_squares(factor, indices).sse, full_sse))
            for name, indices in retained_indices.items()
        ]

    schema = (
        "sse_full double, refits array<struct<left_out: string, sse_without: double>>"
    )
    mse_cols = (
        regression.rounded_mse(f"sse_{suffix}").alias(f"mse_{suffix}")
        for suffix in ("full", "without")
    )
    return (
        regression.with_factor_columns(
            regression.factorize(gold, ["t"], FEATURES, TARGET), fit_ablations, schema
        )
        .select("t", "n", "sse_full", inline("refits"))
        .select("t", "left_out", *mse_cols)
    )


def sweep_height_bounds(
    bronze: DataFrame, candidates: Sequence[HeightBounds] = HEIGHT_BOUNDS_GRID
) -> DataFrame:
    """Compute each dataset's row retention and MSE for each pair of height bounds.

    Rows are factorised once, grouped by a bitmask of the bounds they satisfy. The factors are then merged per pair.
    """
    keys = ["t", "min_height", "max_height"]
    bounds_array = array(
        *(
            expr(f"struct({low} AS min_height, {high} AS max_height)")
            for low, high in candidates
        )
    )
    bounds_mask = sum(
        when(bounds.admit(), 1 << bit).otherwise(0)
        for bit, bounds in enumerate(candidates)
    )
    encoded = encode_categories(drop_missing(bronze)).withColumn(
        "admitted_by", bounds_mask
    )
    partial_factors = (
        regression.factorize(encoded, ["t", "admitted_by"], FEATURES, TARGET)
        .select("*", posexplode(bounds_array).alias("bit", "bounds"))
        .filter(getbit("admitted_by", "bit") == 1)
        .select("t", "bounds.*", "n", "summary")
    )
    models = regression.add_training_mse(
        regression.fit_models(regression.merge_factors(partial_factors, keys), FEATURES)
    )
    n_kept = coalesce("n", lit(0))
    return (
        layer_counts({"bronze": bronze})
        .select("*", inline(bounds_array))
        .join(models, keys, "left")
        .select(
            *keys,
            n_kept.alias("n_kept"),
            (n_kept * 100 / col("n_bronze")).alias("pct_kept"),
            "mse",
        )
    )


def bootstrap_error_intervals(gold: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compute each dataset's MSE with a nonparametric 95% bootstrap confidence interval."""
    models = regression.grouped_ols(gold, ["t"], TARGET, FEATURES).filter(
        col("n") >= MIN_BOOTSTRAP_ROWS
    )
    models = materialize(regression.add_training_mse(models))
    intervals = bootstrap_mse(
        gold, models, ["t"], FEATURES, TARGET, RandomStreams(["record_id"], seed)
    )
    # Round because the last digits of a floating-point sum depend on task completion order.
    bounds = (F.round(name, 8).alias(name) for name in ("mse_low", "mse_high"))
    return models.join(intervals, "t").select(
        "t", col("n").alias("n_gold"), "mse", *bounds
    )
