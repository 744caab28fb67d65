"""Iteratively reweighted least squares for a model shared by groups with different, unknown noise variances.

Each iteration fits the model with inverse-variance group weights, then updates each group's variance
to its mean squared residual, until convergence. All iterations use the groups' triangular factors,
so the source rows are scanned only once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from smeltwork.operators import factors
from smeltwork.operators.batches import Batch, to_matrix, with_batch_columns
from smeltwork.operators.folding import summarize_table
from smeltwork.operators.partitioning import fits_broadcast, materialize

MIN_VARIANCE = 1e-6
CONVERGENCE_TOLERANCE = 1e-6
MAX_ITERATIONS = 200


def _to_group_matrix(batch: Batch) -> np.ndarray:
    """Build a matrix with one row per group: its flattened factor followed by its row count."""
    return np.column_stack([to_matrix(batch["summary"]), batch["n"].to_numpy()])


def _estimate_group_variances(
    groups: np.ndarray, model: np.ndarray | None
) -> np.ndarray:
    """Return each group's mean squared residual under `model`, or 1 if there is no model yet."""
    if model is None:
        return np.ones(len(groups))
    residuals = (
        groups[:, :-1].reshape(len(groups), -1, len(model) + 1) @ np.r_[model, -1]
    )
    return np.maximum(np.square(residuals).sum(axis=1) / groups[:, -1], MIN_VARIANCE)


def _pool_factors(
    groups: np.ndarray, model: np.ndarray | None, prev_model: np.ndarray | None
) -> np.ndarray:
    """Pool factors with inverse-variance weights and append the maximum relative variance change from `prev_model`."""
    variances = _estimate_group_variances(groups, model)
    max_change = np.max(
        np.abs(variances / _estimate_group_variances(groups, prev_model) - 1)
    )
    return np.r_[
        factors.merge(groups[:, :-1] / np.sqrt(variances)[:, None]), max_change
    ]


def _merge_pooled_factors(pools: np.ndarray) -> np.ndarray:
    return np.r_[factors.merge(pools[:, :-1]), pools[:, -1].max()]


def estimate_noise_variances(factors_df: DataFrame) -> DataFrame:
    """Replace each group's `summary` with its `noise_variance` under the shared model.

    Iterates on the driver if the factors fit the broadcast threshold; otherwise each iteration runs a Spark job.
    """
    factors_df = materialize(factors_df)
    local_factors = factors_df.toArrow() if fits_broadcast(factors_df) else None
    if local_factors is not None and not len(local_factors):
        return factors_df.drop("summary").withColumn(
            "noise_variance", lit(None).cast("double")
        )

    def pool_groups(
        model: np.ndarray | None, prev_model: np.ndarray | None
    ) -> np.ndarray:
        if local_factors is not None:
            return _pool_factors(_to_group_matrix(local_factors), model, prev_model)
        return summarize_table(
            factors_df,
            _to_group_matrix,
            lambda groups: _pool_factors(groups, model, prev_model),
            _merge_pooled_factors,
        )

    model = prev_model = None
    for _ in range(MAX_ITERATIONS):
        pooled = pool_groups(model, prev_model)
        if model is not None and pooled[-1] <= CONVERGENCE_TOLERANCE:
            break
        model, prev_model = (
            factors.least_squares(factors.unflatten(pooled[:-1])).coefficients,
            model,
        )
    return with_batch_columns(
        factors_df,
        lambda batch: [_estimate_group_variances(_to_group_matrix(batch), model)],
        "noise_variance double",
        drop=["summary"],
    )
