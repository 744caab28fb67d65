"""Check that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from smeltwork.plans.tabular import queries
from smeltwork.plans.tabular.records import NUMERIC_COLUMNS, UNKNOWN_PERSON_ID


@pytest.fixture(params=["large", "odd"])
def folder(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    unpivoted = (
        pd.read_parquet(f"{folder}/person_records.parquet")
        .melt("t", list(NUMERIC_COLUMNS))
        .dropna()
    )
    sorted_values = {
        key: np.sort(values)
        for key, values in unpivoted.groupby(["t", "variable"]).value
    }
    actual = (
        queries.approx_column_quantiles(spark, folder).toPandas().sort_values("pct")
    )
    assert len(actual) == 7 * len(sorted_values)
    assert actual.groupby(["t", "column_name"]).estimate.is_monotonic_increasing.all()
    for t, name, percentile, n_values, estimate in actual.itertuples(index=False):
        values = sorted_values[t, name]
        assert n_values == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.002) * n_values + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.002) * n_values - 1


def test_approx_distinct_persons_is_within_five_percent(spark, folder):
    records = pd.read_parquet(f"{folder}/person_records.parquet")
    identified = records[
        records.person_id.notna() & (records.person_id != UNKNOWN_PERSON_ID)
    ]
    actual = queries.approx_distinct_persons(spark, folder).collect()
    assert sorted(row.t for row in actual) == sorted(records.t.unique())
    for t, n_rows, n_persons, cumulative_persons in actual:
        assert n_rows == (identified.t == t).sum()
        assert n_persons == pytest.approx(
            identified[identified.t == t].person_id.nunique(), rel=0.05
        )
        assert cumulative_persons == pytest.approx(
            identified[identified.t <= t].person_id.nunique(), rel=0.05
        )
