"""Bootstrap confidence intervals for the MSE of grouped regressions, without duplicating rows.

In a Poisson bootstrap each row has a Poisson(1) weight in each resample. The weights are seeded by
the row's key, so a single pass accumulates all resamples, regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltwork.functions.draws import RandomStreams
from smeltwork.operators.batches import Batch, to_matrix, with_batch_columns
from smeltwork.operators.folding import add_up, summarize_by_key
from smeltwork.operators.partitioning import broadcast_or_salted_join
from smeltwork.operators.regression import design_matrix, prediction

# The increment and the shift-multiply steps of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# Singular values below this fraction of the largest are treated as zero, to handle collinearity in a resample.
_RANK_TOLERANCE = 1e-11


def _poisson_table() -> np.ndarray:
    """Build a lookup table mapping each of the 65,536 uint16 values to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate a row of `count` independent random 16-bit integers for each 64-bit seed."""
    state = seeds[:, None] + np.arange(
        1, math.ceil(count / 4) + 1, dtype=np.uint64
    ) * np.uint64(_SPLITMIX_INCREMENT)
    for shift, multiplier in _SPLITMIX_STEPS:
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return state.view(np.uint16)[:, :count]


def _compute_resample_mse(cross_products: np.ndarray, width: int) -> np.ndarray:
    """Compute the MSE of each non-empty resample from its summed cross products of `[1, features, target]`."""
    upper = np.triu_indices(width)
    gram = np.zeros((len(cross_products), width, width))
    gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = cross_products
    gram = gram[gram[:, 0, 0] > 0]
    norms = np.sqrt(np.einsum("rii->ri", gram)[:, :-1])
    scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    xtx_inv = np.linalg.pinv(
        gram[:, :-1, :-1] * scales[:, None] * scales[..., None],
        _RANK_TOLERANCE,
        hermitian=True,
    )
    xty = gram[:, :-1, -1] * scales
    explained_ss = np.einsum("ri,rij,rj->r", xty, xtx_inv, xty)
    return np.maximum(gram[:, -1, -1] - explained_ss, 0) / gram[:, 0, 0]


def bootstrap_mse(
    df: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    random_streams: RandomStreams,
    resamples: int = 200,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the MSE confidence interval (`mse_low`, `mse_high`) per group in `models`, refitting on each resample."""
    columns = [*features, target]
    width = len(columns) + 1
    upper = np.triu_indices(width)
    poisson_counts = _poisson_table()

    def build_matrix(batch: Batch) -> np.ndarray:
        return design_matrix(batch, [*columns, "_draw"])

    def sum_cross_products(rows: np.ndarray) -> np.ndarray:
        weights = poisson_counts[
            _random_uint16((rows[:, -1] * 2.0**53).astype(np.uint64), resamples)
        ]
        return (
            weights.T.astype(np.float64) @ (rows[:, upper[0]] * rows[:, upper[1]])
        ).ravel()

    def compute_intervals(batch: Batch) -> np.ndarray:
        group_mses = (
            _compute_resample_mse(summary.reshape(resamples, -1), width)
            for summary in to_matrix(batch["summary"])
        )
        return np.array(
            [
                np.quantile(mses, [(1 - confidence) / 2, (1 + confidence) / 2])
                for mses in group_mses
            ]
        ).T

    # Centred features and residuals give the same errors as the raw values and avoid catastrophic cancellation.
    centred_df = broadcast_or_salted_join(
        df, models.select(*by, "coefficients", "means"), by
    ).select(
        *by,
        *((col(name) - col("means")[name]).alias(name) for name in features),
        (col(target) - prediction(features)).alias(target),
        random_streams.uniform("resample").alias("_draw"),
    )
    summaries = summarize_by_key(
        centred_df, by, build_matrix, sum_cross_products, add_up
    )
    return with_batch_columns(
        summaries,
        compute_intervals,
        "mse_low double, mse_high double",
        drop=["n", "summary"],
    )
