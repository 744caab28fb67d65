"""Linear regression coefficient estimates, per dataset and pooled across datasets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    inline,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    when,
)

from smeltwork.operators import factors
from smeltwork.operators.cleaning import drop_missing
from smeltwork.operators.regression import (
    INTERCEPT,
    factorize,
    grouped_ols,
    explode_terms,
    with_factor_columns,
)
from smeltwork.operators.reweighting import estimate_noise_variances
from smeltwork.operators.robust_regression import grouped_huber
from smeltwork.plans.tabular.records import (
    FEATURES,
    IDENTIFIED_FEATURES,
    TRUE_COEFFICIENTS,
    TARGET,
    encode_categories,
)

# A fit with an SSE below this threshold is treated as exact and cannot be used to estimate the noise.
EXACT_FIT_SSE = 1e-6
# Half-width of a 95% confidence interval, in standard errors.
CONFIDENCE_Z_SCORE = 1.96
# Huber threshold, in noise standard deviations, that gives 95% efficiency under normal noise.
HUBER_EPSILON = 1.345
MIN_HUBER_ROWS = 21
MIN_REWEIGHTED_ROWS = 11
LASSO_PENALTY_EXPONENTS = (-3, 1, 3)


def fit_dataset_coefficients(gold: DataFrame) -> DataFrame:
    """Fit OLS coefficients per dataset and term. Features collinear with earlier ones get a null coefficient."""
    terms = explode_terms(FEATURES, coefficient="coefficients")
    models = grouped_ols(gold, ["t"], TARGET, FEATURES)
    return models.select(
        "t", terms, col("n").alias("n_gold"), col("rank").alias("n_terms")
    )


def compute_correlations(gold: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the gold columns per dataset; null if either column is constant."""
    columns = sorted(
        (name, index) for index, name in enumerate([*FEATURES, TARGET], start=1)
    )

    def correlate(factor: np.ndarray) -> tuple:
        cross_products = factor[1:].T @ factor[1:]
        norms = factors.centred_norms(factor)
        pairs = [
            (
                a,
                b,
                (
                    cross_products[i, j] / (norms[i] * norms[j])
                    if norms[i] and norms[j]
                    else None
                ),
            )
            for (a, i), (b, j) in combinations(columns, 2)
        ]
        return (pairs,)

    schema = (
        "pairs array<struct<column_a: string, column_b: string, correlation: double>>"
    )
    return (
        with_factor_columns(factorize(gold, ["t"], FEATURES, TARGET), correlate, schema)
        .select("t", col("n").alias("n_gold"), inline("pairs"))
        .select(
            "t",
            "column_a",
            "column_b",
            "n_gold",
            F.round("correlation", 6).alias("correlation"),
        )
    )


def fit_pooled_coefficients(gold: DataFrame) -> DataFrame:
    """Fit one weighted least-squares model across datasets, weighting each by the inverse of its known noise variance.

    Coefficients and standard errors are null unless the solution is unique.
    """
    model = grouped_ols(
        gold.filter(col("t") > 0), [], TARGET, IDENTIFIED_FEATURES, weight=1 / col("t")
    )
    agg_exprs = (
        first(when(col("is_unique"), col(name))).alias(name)
        for name in ("coefficients", "unit_errors")
    )
    # A global aggregation returns one row even when the input is empty.
    return model.agg(*agg_exprs, coalesce(F.sum("n"), lit(0)).alias("n_gold")).select(
        explode_terms(
            IDENTIFIED_FEATURES, coefficient="coefficients", std_error="unit_errors"
        ),
        "n_gold",
    )


def check_coefficient_recovery(gold: DataFrame) -> DataFrame:
    """Check per dataset whether each true coefficient lies within the 95% confidence interval of its estimate."""
    true_coefs = map_from_arrays(
        lit(list(TRUE_COEFFICIENTS)), lit(list(TRUE_COEFFICIENTS.values()))
    )
    noise_std = sqrt(try_divide("sse", col("n") - col("rank"))).alias("noise")
    return (
        grouped_ols(gold, ["t"], TARGET, IDENTIFIED_FEATURES)
        .filter(col("is_unique") & (col("sse") >= EXACT_FIT_SSE))
        .select(
            "t",
            explode_terms(
                IDENTIFIED_FEATURES, estimate="coefficients", std_error="unit_errors"
            ),
            noise_std,
        )
        .withColumns(
            {
                "std_error": col("std_error") * col("noise"),
                "planted": true_coefs[col("term")],
            }
        )
        .withColumn(
            "covered",
            F.abs(col("estimate") - col("planted"))
            <= CONFIDENCE_Z_SCORE * col("std_error"),
        )
        .drop("noise")
    )


def fit_lasso_path(
    gold: DataFrame, exponents: Sequence[int] = LASSO_PENALTY_EXPONENTS
) -> DataFrame:
    """Fit lasso coefficients on all gold rows for each L1 penalty `2 ** exponent`, in a single pass."""
    terms = [INTERCEPT, *IDENTIFIED_FEATURES]

    def solve(factor: np.ndarray) -> tuple:
        return (
            [
                (exp, *term_coef)
                for exp in exponents
                for term_coef in zip(terms, factors.lasso(factor, 2.0**exp))
            ],
        )

    schema = "path array<struct<penalty_exp: int, term: string, coefficient: double>>"
    return with_factor_columns(
        factorize(gold, [], IDENTIFIED_FEATURES, TARGET), solve, schema
    ).select(inline("path"))


def fit_huber_models(bronze: DataFrame) -> DataFrame:
    """Fit a Huber model per dataset on all complete rows. Outliers are down-weighted, so no height filter is needed."""
    encoded = encode_categories(drop_missing(bronze).filter(col("t") > 0))
    models = grouped_huber(
        encoded, ["t"], FEATURES, TARGET, HUBER_EPSILON * sqrt("t"), MIN_HUBER_ROWS
    )
    return models.withColumnRenamed("n", "n_rows")


def estimate_period_variances(gold: DataFrame) -> DataFrame:
    """Estimate each dataset's noise variance under one shared model, without using the true variances."""
    factors_df = factorize(gold, ["t"], FEATURES, TARGET).filter(
        col("n") >= MIN_REWEIGHTED_ROWS
    )
    return estimate_noise_variances(factors_df).withColumnRenamed("n", "n_gold")
