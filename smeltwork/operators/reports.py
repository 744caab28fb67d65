"""Helpers for DataFrame row counts, unions and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, rint, try_divide


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. A balanced union tree keeps query planning fast for many inputs."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def union_tagged(dfs: Mapping[int, DataFrame], tag_col: str = "t") -> DataFrame:
    """Union DataFrames by column name, recording each row's source table ID in `tag_col`. Duplicates are kept."""
    columns_by_table = {table_id: sorted(df.columns) for table_id, df in dfs.items()}
    if not columns_by_table:
        raise ValueError("There are no tables to unite.")
    first_id, expected = next(iter(columns_by_table.items()))
    for table_id, columns in columns_by_table.items():
        if columns != expected:
            raise ValueError(
                f"The columns differ: table {first_id} has {expected}, table {table_id} has {columns}."
            )
    return union_all(
        [df.withColumn(tag_col, lit(table_id)) for table_id, df in dfs.items()]
    )


def layer_counts(
    layers: Mapping[str, DataFrame],
    by: Sequence[str] = ("t",),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Count each layer's rows per group as `n_<layer>` columns, or return grand totals if `by` is empty.

    Groups listed in `keys` are included even if they have no rows in any layer.
    """
    tagged_dfs = [
        layer.select(*by, lit(name).alias("_layer")) for name, layer in layers.items()
    ]
    if keys is not None:
        tagged_dfs.append(keys.select(*by, lit("").alias("_layer")))
    count_exprs = (
        count_if(col("_layer") == name).alias(f"n_{name}") for name in layers
    )
    return union_all(tagged_dfs).groupBy(*by).agg(*count_exprs)


def add_retention_pct(
    counts: DataFrame, target_layer: str = "silver", source_layer: str = "bronze"
) -> DataFrame:
    """Add `pct_<target_layer>`, the percentage of source rows retained, to two decimals (null for an empty source)."""
    # Multiply the integer counts before dividing so that ties stay exact and round half to even.
    basis_points = rint(
        try_divide(col(f"n_{target_layer}") * 10_000, col(f"n_{source_layer}"))
    )
    return counts.withColumn(f"pct_{target_layer}", basis_points / 100)


def ordered_report(df: DataFrame, by: str = "t", n: int = 20) -> DataFrame:
    """Return the first `n` rows sorted on column `by`. Each task keeps only its local top `n`."""
    return df.orderBy(by).limit(n)


def preview(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows of `columns`, sorted by the first column for reproducibility."""
    return ordered_report(df.select(*columns), columns[0], n)
