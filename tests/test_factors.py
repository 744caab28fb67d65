"""Test that fitting on triangular factors is equivalent to fitting on the original rows."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltwork.operators import factors


def random_rows(seed, n_rows, n_features=4):
    return np.column_stack(
        [
            np.ones(n_rows),
            np.random.default_rng(seed).normal(size=(n_rows, n_features + 1)),
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 1000), st.integers(1, 40), st.lists(st.integers(0, 40), max_size=4)
)
def test_fit_is_independent_of_partitioning(seed, n_rows, split_indices):
    rows = random_rows(seed, n_rows)
    partial_factors = np.array(
        [
            factors.compress(partition)
            for partition in np.split(rows, sorted(split_indices))
        ]
    )
    fit = factors.least_squares(factors.unflatten(factors.merge(partial_factors)))
    expected = np.linalg.lstsq(rows[:, :-1], rows[:, -1])[0]
    assert len(fit.kept) == min(n_rows, 5)
    assert fit.sse == pytest.approx(
        np.square(rows[:, :-1] @ expected - rows[:, -1]).sum(), abs=1e-9
    )


def test_fit_is_numerically_stable_with_large_offset():
    rows = random_rows(1, 1000)
    shifted = rows + np.r_[0, np.full(5, 1e8)]
    fit, expected = (
        factors.least_squares(factors.triangular_factor(matrix))
        for matrix in (shifted, rows)
    )
    assert fit.sse == pytest.approx(expected.sse, rel=1e-6)


def test_one_deviating_row_among_a_trillion_breaks_collinearity():
    rows = random_rows(2, 100)
    rows[:, 2] = 1 - rows[:, 1]
    scaled_factor = factors.triangular_factor(rows) * 1e5
    assert factors.least_squares(scaled_factor).kept == [0, 1, 3, 4]
    assert factors.least_squares(
        factors.triangular_factor(np.vstack([scaled_factor, np.eye(1, 6)]))
    ).kept == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("fit", [factors.ridge, factors.lasso])
def test_regularized_fits_assign_zero_weight_to_constant_features(fit):
    rows = random_rows(3, 50)
    rows[:, 2] = 0.1
    assert fit(factors.triangular_factor(rows), 0.01)[2] == 0
