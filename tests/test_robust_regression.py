"""Check that a single-task Huber fit processes its group in batches."""

import numpy as np
from pyspark.sql.functions import lit

from smeltwork.operators import robust_regression


def test_batched_huber_fit_matches_single_batch_fit(spark, configure, monkeypatch):
    points = spark.range(2000).selectExpr(
        "0 AS t", "double(id) AS x", "double(id + if(id % 7 = 0, 900, id % 3)) AS y"
    )
    original_summarize = robust_regression._summarize

    def fit():
        (model,) = robust_regression.grouped_huber(
            points, ["t"], ["x"], "y", lit(1.0)
        ).collect()
        return [model.n, model.mean_loss, model.intercept, *model.coefficients]

    def summarize_with_size_check(batch):
        if len(batch) > 97:
            raise ValueError(f"a copy of {len(batch)} rows")
        return original_summarize(batch)

    single_batch_fit = fit()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    monkeypatch.setattr(robust_regression, "_summarize", summarize_with_size_check)
    np.testing.assert_allclose(fit(), single_batch_fit, rtol=1e-9)
