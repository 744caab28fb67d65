"""Regression analysis over time. Multi-period fits merge per-period factors instead of combining their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    when,
)

from smeltwork.functions.numbers import round_half_even
from smeltwork.operators.partitioning import lookup_join, materialize
from smeltwork.operators.regression import (
    MSE_DECIMALS,
    factorize,
    fit_models,
    grouped_ols,
    merge_factors,
    prediction,
    add_training_mse,
)
from smeltwork.plans.regression.estimates import EXACT_FIT_SSE
from smeltwork.plans.tabular.periods import (
    merge_prior_period_factors,
    pair_adjacent_periods,
)
from smeltwork.plans.tabular.records import FEATURES, IDENTIFIED_FEATURES, TARGET


def fit_variance_trend(gold: DataFrame) -> DataFrame:
    """Estimate each dataset's noise variance and its ratio to the true variance, and fit a linear trend over `t`."""
    degrees_of_freedom = col("n") - len(FEATURES)
    global_window = Window.partitionBy()
    slope = regr_slope("var_estimate", "t").over(global_window)
    return (
        grouped_ols(gold, ["t"], TARGET, FEATURES)
        .filter(degrees_of_freedom > 0)
        .select(
            "t",
            round_half_even(col("sse") / degrees_of_freedom, MSE_DECIMALS).alias(
                "var_estimate"
            ),
        )
        .select(
            "*",
            try_divide("var_estimate", "t").alias("ratio"),
            slope.alias("trend_slope"),
            (
                regr_intercept("var_estimate", "t").over(global_window)
                + slope * col("t")
            ).alias("trend_value"),
        )
    )


def fit_rolling_windows(
    gold: DataFrame, datasets: DataFrame, window_size: int = 3
) -> DataFrame:
    """For each `t` in `datasets`, fit a model on the gold rows from periods `t - window_size + 1` through `t`."""
    period = col("t").cast("long")
    window_ends = explode(sequence(period, period + window_size - 1))
    window_factors = factorize(gold, ["t"], FEATURES, TARGET).withColumn(
        "t", window_ends
    )
    models = add_training_mse(
        fit_models(merge_factors(window_factors, ["t"]), FEATURES)
    )
    return (
        datasets.select("t")
        .distinct()
        .join(models, "t", "left")
        .select(
            "t",
            coalesce("n", lit(0)).alias("n_window"),
            "mse",
            (1 - try_divide("sse", "sst")).alias("r2"),
        )
    )


def backtest(gold: DataFrame) -> DataFrame:
    """Evaluate each period with a model fitted on all earlier ones. Errors are null if that fit is not unique."""
    prior_factors = merge_prior_period_factors(
        factorize(gold, ["t"], IDENTIFIED_FEATURES, TARGET)
    )
    models = fit_models(prior_factors, IDENTIFIED_FEATURES).select(
        "t", "n", "is_unique", "coefficients"
    )
    return (
        lookup_join(gold, models, ["t"], "left")
        .withColumn(
            "error",
            when(col("is_unique"), prediction(IDENTIFIED_FEATURES) - col(TARGET)),
        )
        .groupBy("t", coalesce("n", lit(0)).alias("n_train"))
        .agg(
            count("*").alias("n_test"),
            sqrt(avg(col("error") ** 2)).alias("rmse"),
            avg(F.abs("error")).alias("mae"),
            avg("error").alias("bias"),
        )
    )


def run_chow_tests(gold: DataFrame) -> DataFrame:
    """Compute the Chow F-statistic for a structural break between each dataset and the previous one."""
    pair_keys = ["later_t", "prev_t"]
    paired_factors = materialize(
        pair_adjacent_periods(factorize(gold, ["t"], FEATURES, TARGET))
    )
    separate_fits = (
        fit_models(paired_factors, FEATURES)
        .groupBy(*pair_keys)
        .agg(
            F.sum("sse").alias("sse_apart"),
            F.sum("rank").cast("int").alias("rank_apart"),
        )
    )
    mean_square_between = try_divide(col("sse") - col("sse_apart"), "df_between")
    f_stat = try_divide(mean_square_between, try_divide("sse_apart", "df_within"))
    return (
        fit_models(merge_factors(paired_factors, pair_keys), FEATURES)
        .join(separate_fits, pair_keys)
        .withColumns(
            {
                "df_between": col("rank_apart") - col("rank"),
                "df_within": col("n") - col("rank_apart"),
            }
        )
        .withColumn("f_stat", when(col("sse_apart") >= EXACT_FIT_SSE, f_stat))
        .select(
            col("later_t").alias("t"), "prev_t", "df_between", "df_within", "f_stat"
        )
    )
