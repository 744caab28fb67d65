"""Helpers for comparing results while ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltwork.sources.tables import SCHEMAS


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql, data_dir, tables=SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table):
    exact_cols = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    float_cols = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    return table.sort_by([(name, "ascending") for name in exact_cols + float_cols])


def _assert_same_values(name, actual, expected):
    assert actual.is_null().equals(expected.is_null()), f"the nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"the lengths of {name} differ"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, name
        tolerance = 1e-6 if actual.type == pa.float32() else 1e-8
        np.testing.assert_allclose(
            np.asarray(actual), np.asarray(expected), tolerance, 1e-9, err_msg=name
        )
    else:
        assert actual.type == expected.type or pa.types.is_timestamp(actual.type), name
        assert actual.to_pylist() == expected.to_pylist(), name


def assert_same_tables(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def assert_same_frames(actual, expected):
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(result, sql, data_dir):
    assert_same_tables(result, run_sql(sql, data_dir))
