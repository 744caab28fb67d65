"""Skew-tolerant joins, rankings and running totals."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from smeltwork.session import BROADCAST_BYTES, ROWS_PER_TASK, get_shared_dir

# Maximum number of hot keys to broadcast. Any key beyond this limit has under 1/100,000 of the rows.
MAX_LISTED_KEYS = 100_000
MAX_BANDS = 100_000
_WORD_BYTES = "8L"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def split_by_hash(df: DataFrame, key: str, parts: int) -> list[DataFrame]:
    """Split all rows into `parts` disjoint DataFrames by the hash of `key`."""
    return [df.filter(pmod(xxhash64(key), parts) == bucket) for bucket in range(parts)]


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return (
            "("
            + " + ".join(
                _bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
            )
            + ")"
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _bytes_sql("element", data_type.elementType)
        if element_bytes == _WORD_BYTES:
            return f"(16L + 8L * coalesce(array_size({expr}), 0))"
        return f"coalesce(aggregate({expr}, 16L, (total, element) -> total + {element_bytes}), 0)"
    return _WORD_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast threshold."""
    row_bytes = " + ".join(
        [_WORD_BYTES, *(_bytes_sql(f"`{f.name}`", f.dataType) for f in df.schema)]
    )
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return total_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def make_salt_count_transform(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    name: str,
    most_per_key: int | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds column `name` with the number of salt buckets each key in `rows` needs.

    The transform applies to any DataFrame with these keys. The hottest keys, including null, are broadcast with their
    salt counts. If that list reaches its limit, all other keys use its smallest count to avoid oversized buckets.

    Counting the keys requires a scan of `rows` and a shuffle. Both are skipped if `most_per_key`, a known upper bound
    on the rows per key, fits in one bucket.
    """
    if most_per_key is not None and most_per_key <= rows_per_salt:
        return lambda df: df.withColumn(name, lit(1))
    salt_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).cast("int").alias(name)
    )
    hot_keys = materialize(
        salt_counts.filter(col(name) > 1).orderBy(desc(name)).limit(MAX_LISTED_KEYS)
    )
    n_hot_keys, min_salt_count = hot_keys.agg(count("*"), F.min(name)).first()
    default_count = min_salt_count if n_hot_keys == MAX_LISTED_KEYS else 1
    key_aliases = {key: f"_listed_{key}" for key in keys}
    lookup_df = broadcast(hot_keys.withColumnsRenamed(key_aliases))
    join_cond = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return (
        lambda df: df.join(lookup_df, join_cond, "left")
        .drop(*key_aliases.values())
        .fillna({name: default_count})
    )


def hash_salt(salt_count_col: str, hash_cols: Sequence[str]) -> Column:
    """Assign each row to one salt bucket by hashing `hash_cols`."""
    return pmod(F.hash(*hash_cols), col(salt_count_col))


def explode_salts(salt_count_col: str) -> Column:
    """Return a generator expression that replicates each row once per salt bucket."""
    return explode(sequence(lit(0), col(salt_count_col) - 1))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    most_per_key: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti shuffle join, salting hot keys to distribute them across tasks.

    `most_per_key`, an upper bound on the `rows` per key, may allow skipping skew detection. It never changes the result.
    """
    add_counts = make_salt_count_transform(
        rows, keys, ROWS_PER_TASK.of(rows.sparkSession), "_slices", most_per_key
    )
    salted_df = add_counts(rows).withColumn("_salt", hash_salt("_slices", rows.columns))
    replicated_df = add_counts(lookup_df).withColumn("_salt", explode_salts("_slices"))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_slices", "_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    most_per_key: int | None = None,
) -> DataFrame:
    """Join to a materialized table with few rows per key, broadcasting it if it fits and salting otherwise."""
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how, most_per_key)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize `lookup_df`, then join to it with `broadcast_or_salted_join`."""
    return broadcast_or_salted_join(rows, materialize(lookup_df), keys, how)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based row number in `rank_col`.

    For `k` up to 1,000, Spark limits each group to `k` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version_cols` values."""
    return top_k_per_group(
        df, keys, [desc(name) for name in version_cols], 1, "_place"
    ).drop("_place")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total for each amount. `order_by` must have no ties within a group.

    A plain window sorts an entire group in one task. If any group is too large for that, the rows are
    range-partitioned into bands, summed within each band, and offset by the totals of preceding bands.
    """
    df = materialize(df)
    rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
    max_group_size, n_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )

    def add_running_totals(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )

    if max_group_size is None or max_group_size <= rows_per_task:
        return add_running_totals(df, keys)

    # Range boundaries are sampled, so checkpoint to give both downstream branches the same band assignments.
    partitioned_df = df.repartitionByRange(
        min(math.ceil(n_rows / rows_per_task), MAX_BANDS), *keys, *order_by
    )
    banded_df = materialize(partitioned_df.withColumn("_band", spark_partition_id()))
    band_keys = [*keys, "_band"]
    preceding_bands = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(F.sum(name).over(preceding_bands).alias(name) for name in amounts)
    )
    # Only a band's first group can start in a preceding band, so this table has at most one row per band.
    offsets = (
        banded_df.groupBy(*band_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *band_keys,
            when(count("*").over(preceding_bands) > 0, preceding_totals).alias(
                "_carried"
            ),
        )
        .filter(col("_carried").isNotNull())
    )
    return (
        add_running_totals(banded_df, band_keys)
        .join(broadcast(offsets), band_keys, "left")
        .withColumns(
            {name: col(name) + coalesce(f"_carried.{name}", lit(0)) for name in amounts}
        )
        .select(*df.columns, *amounts)
    )
