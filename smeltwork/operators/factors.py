"""Linear models fitted from a triangular QR factor instead of from the raw rows.

The factor of rows `[1, features, target]` is the square R of their QR decomposition. Any
least-squares problem has the same solution on R as on the rows, and the factor of two sets of rows
is the factor of their stacked factors. Unlike the Gram matrix, R does not square the condition
number, so one deviating row among billions still distinguishes near from exact collinearity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A column is constant if centring leaves less than this fraction of its norm.
CONSTANT_TOLERANCE = 1e-12
# A column is collinear with earlier ones if its residual norm is below this fraction of its centred norm.
COLLINEAR_TOLERANCE = 1e-8
LASSO_TOLERANCE = 1e-14
MAX_LASSO_SWEEPS = 100_000


class LeastSquaresFit(NamedTuple):
    """A least-squares solution over the factor columns listed in `kept`; all other coefficients are 0.

    A row's leverage is the squared norm of its features multiplied by `whitener`.
    """

    kept: list[int]
    coefficients: np.ndarray
    whitener: np.ndarray
    sse: float


def triangular_factor(rows: np.ndarray) -> np.ndarray:
    """Return the R factor of `rows`, zero-padded to a square matrix if there are fewer rows than columns."""
    factor = np.zeros((rows.shape[1], rows.shape[1]))
    factor[: len(rows)] = np.linalg.qr(rows, mode="r")
    return factor


def compress(rows: np.ndarray) -> np.ndarray:
    """Return the R factor of `rows`, flattened to a summary vector."""
    return triangular_factor(rows).ravel()


def merge(summaries: np.ndarray) -> np.ndarray:
    """Merge stacked summaries into a single summary of all their underlying rows."""
    return compress(summaries.reshape(-1, math.isqrt(summaries.shape[1])))


def unflatten(summary: Sequence[float]) -> np.ndarray:
    """Reshape a summary vector into its square R factor."""
    return np.reshape(summary, (math.isqrt(len(summary)), -1))


def column_means(factor: np.ndarray) -> np.ndarray:
    """Return the mean of each column of the underlying data."""
    return factor[0] / factor[0, 0]


def centred_norms(factor: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each mean-centred column, or exactly 0 for a constant column."""
    norms = np.linalg.norm(factor[1:], axis=0)
    return np.where(norms > CONSTANT_TOLERANCE * np.abs(factor[0]), norms, 0)


def sum_squared_residuals(factor: np.ndarray, coefficients: np.ndarray) -> float:
    """Return the residual sum of squares of any linear model on the factor's underlying rows."""
    return float(np.sum(np.square(factor[:, :-1] @ coefficients - factor[:, -1])))


def least_squares(
    factor: np.ndarray, columns: Sequence[int] | None = None
) -> LeastSquaresFit:
    """Regress the last column on `columns` (default: all others), dropping any that are collinear with earlier ones."""
    n_coefs = factor.shape[1] - 1
    active_cols = list(range(n_coefs) if columns is None else columns)
    tolerances = COLLINEAR_TOLERANCE * np.linalg.norm(
        factor[1:], axis=0
    ) + CONSTANT_TOLERANCE * np.abs(factor[0])
    while True:
        reduced = triangular_factor(factor[:, [*active_cols, n_coefs]])
        collinear = np.flatnonzero(
            np.abs(reduced.diagonal()[:-1]) <= tolerances[active_cols]
        )
        if not collinear.size:
            break
        del active_cols[collinear[0]]
    inverse = np.linalg.inv(reduced[:-1, :-1])
    coefficients = np.zeros(n_coefs)
    whitener = np.zeros((n_coefs, n_coefs))
    coefficients[active_cols] = inverse @ reduced[:-1, -1]
    whitener[np.ix_(active_cols, active_cols)] = inverse
    return LeastSquaresFit(
        active_cols, coefficients, whitener, float(reduced[-1, -1] ** 2)
    )


def _standardize(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature correlation matrix, the feature-target dot products, and the unit-norm scaling factors."""
    norms = centred_norms(factor)[1:-1]
    scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    features = factor[1:, 1:-1] * scales
    return features.T @ features, features.T @ factor[1:, -1], scales


def _with_intercept(factor: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    means = column_means(factor)
    return np.r_[means[-1] - means[1:-1] @ slopes, slopes]


def ridge(factor: np.ndarray, penalty: float) -> np.ndarray:
    """Return the coefficients that minimise the mean squared error plus `penalty * sum((slope * sd) ** 2)`."""
    correlations, xty, scales = _standardize(factor)
    return _with_intercept(
        factor,
        np.linalg.solve(correlations + penalty * np.eye(len(scales)), xty) * scales,
    )


def lasso(factor: np.ndarray, penalty: float) -> np.ndarray:
    """Return the coefficients that minimise half the mean squared error plus `penalty * sum(abs(slope) * sd)`."""
    correlations, xty, scales = _standardize(factor)
    threshold = penalty * abs(factor[0, 0])
    slopes = np.zeros(len(scales))
    for _ in range(MAX_LASSO_SWEEPS):
        prev_slopes = slopes.copy()
        for j in np.flatnonzero(scales):
            unpenalized = slopes[j] + xty[j] - correlations[j] @ slopes
            slopes[j] = unpenalized - min(max(unpenalized, -threshold), threshold)
        if not np.abs(slopes - prev_slopes).max() > LASSO_TOLERANCE * np.abs(xty).max():
            return _with_intercept(factor, slopes * scales)
    raise RuntimeError(
        f"A lasso fit had not converged after {MAX_LASSO_SWEEPS} sweeps."
    )
