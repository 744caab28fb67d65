"""Exact per-group order statistics that avoid sorting or shuffling most values.

The first pass brackets each target rank using a quantile sketch with bounded rank error. The second pass
counts values, collapsing those between adjacent brackets into one bucket. Only these counts are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, expr, floor, inline, when

from smeltwork.operators.partitioning import lookup_join, running_totals

SKETCH_ACCURACY = 1000
# Bracket half-width as a fraction of the group size: the sketch's error plus a margin for adjacent ranks.
BRACKET_MARGIN = 3 / SKETCH_ACCURACY
# In smaller groups the margin covers too few rows, so their values are not bucketed.
MIN_BRACKETED_ROWS = 2 * SKETCH_ACCURACY


def _compute_quantile_sketches(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Aggregate each column per group into a struct `_<column>` with count `n` and quantile `estimates`."""
    probabilities_sql = ", ".join(f"{p!r}D" for p in probabilities)
    sketch_template = "struct(count(`{0}`) AS n, percentile_approx(`{0}`, array({1}), {2}) AS estimates) AS `_{0}`"
    return df.groupBy(*keys).agg(
        *(
            expr(sketch_template.format(name, probabilities_sql, accuracy))
            for name in columns
        )
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return `n_values` and quantile `estimates` for each group and column with non-null values.

    Each estimate has a rank error of at most `n_values / accuracy`.
    """
    structs = [
        f"struct('{c}' AS column_name, `_{c}`.n AS n_values, `_{c}`.estimates AS estimates)"
        for c in columns
    ]
    return (
        _compute_quantile_sketches(df, keys, columns, probabilities, accuracy)
        .select(*keys, inline(array(*map(expr, structs))))
        .filter(col("n_values") > 0)
    )


def ranked_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Rank the values near the requested quantiles of each group and column, for use with `value_at`.

    Each `value` occupies positions `[ends_at - repeats, ends_at)` among the sorted `n_values` of
    `column_name`. Values are exact within three positions of `p * n_values` for each probability `p`.
    All columns must have the same type. Nulls are ignored.
    """
    edges = [
        min(max(p + sign * BRACKET_MARGIN, 0.0), 1.0)
        for p in probabilities
        for sign in (-1, 1)
    ]

    def bucketize(name: str) -> Column:
        """Keep values inside a bracket unchanged and round the rest down to the nearest bracket edge."""
        value = f"`{name}`"
        n_values = f"`_{name}`.n"
        bounds = f"`_{name}`.estimates"
        lower_idx = range(0, len(edges), 2)
        clamped = ", ".join(
            f"if({value} >= {bounds}[{i}], least({value}, {bounds}[{i + 1}]), NULL)"
            for i in lower_idx
        )
        skip_bucketing = f"{n_values} < {MIN_BRACKETED_ROWS} OR {value} IS NULL"
        bucketed = (
            f"if({skip_bucketing}, {value}, greatest(array_min({bounds}), {clamped}))"
        )
        return expr(
            f"struct('{name}' AS column_name, {n_values} AS n_values, {bucketed} AS value)"
        )

    input_df = df.select(*keys, *columns)
    value_counts = (
        lookup_join(
            input_df,
            _compute_quantile_sketches(input_df, keys, columns, edges, SKETCH_ACCURACY),
            keys,
        )
        .select(*keys, inline(array(*map(bucketize, columns))))
        .filter(col("value").isNotNull())
        .groupBy(*keys, "column_name", "n_values", "value")
        .agg(count("*").alias("repeats"))
    )
    return running_totals(
        value_counts,
        [*keys, "column_name"],
        [col("value")],
        {"ends_at": col("repeats")},
    )


def value_at(position: Column) -> Column:
    """Return an aggregate over `ranked_values` that selects the value at a zero-based position."""
    in_range = (col("ends_at") - col("repeats") <= position) & (
        position < col("ends_at")
    )
    return F.max(when(in_range, col("value")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for each group and column with non-null values.

    The result has `n_values` and one column per entry in `probabilities`.
    """

    def interpolate_quantile(p: float) -> Column:
        position = (col("n_values") - 1) * p
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        ranked_values(df, keys, columns, list(probabilities.values()))
        .groupBy(*keys, "column_name", "n_values")
        .agg(
            *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
        )
    )
