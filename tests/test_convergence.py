"""Test that solvers raise an error when they reach the iteration limit without converging."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from smeltwork.operators import factors, robust_regression


def test_lasso_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(factors, "MAX_LASSO_SWEEPS", 1)
    rows = np.column_stack(
        [np.ones(50), np.random.default_rng(0).random((50, 4)).cumsum(axis=1)]
    )
    with pytest.raises(RuntimeError, match="not converged"):
        factors.lasso(factors.triangular_factor(rows), 0.01)


def test_huber_raises_when_not_converged(spark, either_plan, monkeypatch):
    monkeypatch.setattr(robust_regression, "MAX_STEPS", 1)
    df = spark.range(500).selectExpr(
        "0 AS t", "double(id) AS x", "double(id + if(id % 7 = 0, 900, id % 3)) AS y"
    )
    with pytest.raises(Exception, match="not converged"):
        robust_regression.grouped_huber(df, ["t"], ["x"], "y", lit(1.0)).collect()
