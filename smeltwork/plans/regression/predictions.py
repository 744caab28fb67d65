"""Out-of-sample prediction and model validation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    size,
    when,
)

from smeltwork.operators import factors
from smeltwork.operators.batches import Batch, to_matrix, with_batch_columns
from smeltwork.operators.cleaning import any_missing
from smeltwork.operators.folding import summarize_by_key
from smeltwork.operators.partitioning import broadcast_or_salted_join
from smeltwork.operators.regression import (
    design_matrix,
    factorize,
    grouped_ols,
    prediction,
)
from smeltwork.plans.tabular.records import (
    FEATURES,
    IDENTIFIED_FEATURES,
    TARGET,
    clean,
    encode_categories,
)
from smeltwork.sources.store import Store, Table

MODELS = Table(
    "dataset_models",
    "One linear model per dataset, with its coefficients by feature name",
    "gold",
)
FOLDS = 5
RIDGE_PENALTY_EXPONENTS = (-4, -3, -2, -1, 0)
MIN_VALIDATED_ROWS = 21


def _assign_fold() -> Column:
    return pmod("record_id", FOLDS)


def cross_validate_ridge(
    gold: DataFrame, exponents: Sequence[int] = RIDGE_PENALTY_EXPONENTS
) -> DataFrame:
    """Compute each dataset's five-fold cross-validation MSE per ridge penalty `10 ** exponent`, and flag the best.

    All folds are factorised in one pass. Training merges the other folds' factors, and evaluation needs only the
    held-out fold's factor.
    """

    def cross_validate(folds: np.ndarray) -> list[tuple[int, float]]:
        splits = [
            (
                factors.unflatten(factors.merge(np.delete(folds, test_idx, axis=0))),
                factors.unflatten(folds[test_idx]),
            )
            for test_idx in range(len(folds))
        ]
        return [
            (
                exp,
                sum(
                    factors.sum_squared_residuals(test, factors.ridge(train, 10.0**exp))
                    for train, test in splits
                ),
            )
            for exp in exponents
        ]

    fold_factors = (
        factorize(
            gold.withColumn("fold", _assign_fold()), ["t", "fold"], FEATURES, TARGET
        )
        .groupBy("t")
        .agg(F.sum("n").alias("n"), collect_list("summary").alias("folds"))
        .filter((col("n") >= MIN_VALIDATED_ROWS) & (size("folds") > 1))
    )
    cv_results = with_batch_columns(
        fold_factors,
        lambda batch: [
            [cross_validate(to_matrix(folds.values)) for folds in batch["folds"]]
        ],
        "errors array<struct<penalty_exp: int, sse: double>>",
        drop=["folds"],
    )
    rank = row_number().over(
        Window.partitionBy("t").orderBy("cv_mse", desc("penalty_exp"))
    )
    return (
        cv_results.select("t", "n", inline("errors"))
        .select("t", "penalty_exp", (col("sse") / col("n")).alias("cv_mse"))
        .withColumn("is_best", rank == 1)
    )


def train_models(store: Store, gold: DataFrame) -> DataFrame:
    """Fit and store one model per dataset."""
    models = grouped_ols(gold, ["t"], TARGET, IDENTIFIED_FEATURES)
    return store.write(
        MODELS,
        models.select("t", col("n").alias("n_train"), "is_unique", "coefficients"),
    )


def predict_missing(store: Store, bronze: DataFrame) -> DataFrame:
    """Apply the stored models to rows missing only the target. Predictions are null without a unique model."""
    unlabelled = encode_categories(
        clean(bronze.filter(any_missing(bronze, [TARGET])).drop(TARGET))
    )
    return broadcast_or_salted_join(
        unlabelled, store.read(MODELS), ["t"], "left"
    ).select(
        "record_id",
        "t",
        coalesce("n_train", lit(0)).alias("n_train"),
        when(col("is_unique"), prediction(IDENTIFIED_FEATURES)).alias("predicted_y"),
    )


def _add_quadratic_features(
    design: np.ndarray, train_min: np.ndarray, train_max: np.ndarray
) -> np.ndarray:
    """Append squared and interaction terms, clipping their inputs to the training range to limit extrapolation."""
    centred = np.clip(design[:, 1:], train_min, train_max) - (train_min + train_max) / 2
    left_idx, right_idx = np.triu_indices(len(train_min))
    return np.hstack([design, centred[:, left_idx] * centred[:, right_idx]])


def compare_with_quadratic(gold: DataFrame) -> DataFrame:
    """Predict a 20% holdout set with a linear model and with a quadratic model that includes interaction terms.

    The quadratic model uses a small ridge penalty. Both models and their reported errors come from one factorisation.
    """
    features = list(IDENTIFIED_FEATURES)
    split_df = gold.select(
        "record_id", (_assign_fold() == 0).alias("held_out"), *features, TARGET
    )
    test_df = split_df.filter("held_out").drop("held_out")
    range_exprs = (array(*map(agg_fn, features)) for agg_fn in (F.min, F.max))
    train_min, train_max = split_df.filter("NOT held_out").agg(*range_exprs).first()
    if train_min[0] is None:
        null_predictions = dict.fromkeys(
            ["linear_y", "nonlinear_y"], lit(None).cast("double")
        )
        return test_df.drop(*features).withColumns(null_predictions)

    def expand_features(batch: Batch) -> np.ndarray:
        return _add_quadratic_features(
            design_matrix(batch, features), np.array(train_min), np.array(train_max)
        )

    def build_augmented_matrix(batch: Batch) -> np.ndarray:
        return np.column_stack([expand_features(batch), batch[TARGET]])

    factors_df = summarize_by_key(
        split_df.drop("record_id"),
        ["held_out"],
        build_augmented_matrix,
        factors.compress,
        factors.merge,
    )
    splits = factors_df.toArrow().sort_by("held_out")
    (train, n_train), *test_splits = zip(
        map(factors.unflatten, to_matrix(splits["summary"])), splits["n"].to_pylist()
    )
    linear_fit = factors.least_squares(train, range(len(features) + 1))
    models = linear_fit.coefficients, factors.ridge(train, 1 / n_train)
    for test, n_test in test_splits:
        test_mses = (
            factors.sum_squared_residuals(test, model) / n_test for model in models
        )
        print(
            "Held-out mean squared error: linear {:.4f}, nonlinear {:.4f}.".format(
                *test_mses
            )
        )

    predictions = with_batch_columns(
        test_df,
        lambda batch: np.array(models) @ expand_features(batch).T,
        "linear_y double, nonlinear_y double",
        features,
    )
    return predictions.withColumn(
        "linear_y", when(lit(len(linear_fit.kept) > len(features)), col("linear_y"))
    )
