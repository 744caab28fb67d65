"""Grouped aggregation whose state is a fixed-length NumPy vector.

Each task pre-aggregates its rows into one summary per key, and only summaries are shuffled. No task
has to hold a whole group in memory, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from smeltwork.operators.batches import Batch, pack_rows, row_groups, to_matrix

# Reduces the rows of a matrix to one summary vector.
Reducer = Callable[[np.ndarray], np.ndarray]

# A task flushes its buffered summaries early once they exceed this many values in total.
MAX_HELD_NUMBERS = 4 << 20
# Capping the task count bounds the partial summaries per key; larger inputs get longer tasks instead.
MAX_AGGREGATION_TASKS = 20_000
# Maximum number of summaries merged in one step of a global aggregation.
MERGE_FAN_IN = 128


def add_up(matrix: np.ndarray) -> np.ndarray:
    """Reduce the rows of a matrix to their element-wise sum."""
    return matrix.sum(axis=0)


def summarize_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    read: Callable[[Batch], np.ndarray],
    reduce: Reducer,
    merge: Reducer,
    prev_summaries: DataFrame | None = None,
) -> DataFrame:
    """Aggregate to one row per key, with the row count `n` and a serialized `summary`.

    `read` converts a batch to a matrix, `reduce` aggregates rows of that matrix, and `merge`
    combines stacked summaries. Without keys, the whole table is reduced by tree aggregation.
    If given, `prev_summaries` (a previous result for other rows) is merged in.
    """

    def read_with_counts(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        return np.ones(batch.num_rows, dtype=np.int64), read(batch)

    def merge_partials(partials: DataFrame) -> DataFrame:
        combined = (
            partials
            if prev_summaries is None
            else partials.unionByName(prev_summaries, allowMissingColumns=True)
        )
        return merge_summaries(combined, keys, merge)

    rows = rows.coalesce(MAX_AGGREGATION_TASKS)
    if keys:
        return merge_partials(
            _summarize_partitions(rows, keys, read_with_counts, reduce, merge)
        )
    salted = rows.withColumn("_branch", spark_partition_id() % MERGE_FAN_IN)
    partials = _summarize_partitions(
        salted, ["_branch"], read_with_counts, reduce, merge
    )
    if rows.rdd.getNumPartitions() > MERGE_FAN_IN:
        partials = merge_summaries(partials, ["_branch"], merge)
    return merge_partials(partials)


def summarize_table(
    rows: DataFrame,
    read: Callable[[Batch], np.ndarray],
    reduce: Reducer,
    merge: Reducer,
) -> np.ndarray | None:
    """Aggregate all rows into a single summary, or return None if the input is empty."""
    aggregated = summarize_by_key(rows, [], read, reduce, merge).toArrow()
    return to_matrix(aggregated["summary"])[0] if len(aggregated) else None


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], merge: Reducer
) -> DataFrame:
    """Merge partial aggregates (`n` and `summary`) into one row per key."""
    if not keys:
        return merge_summaries(
            summaries.withColumn("_all", lit(0)), ["_all"], merge
        ).drop("_all")

    def read_with_counts(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        return batch["n"].to_numpy(), to_matrix(batch["summary"])

    sorted_summaries = (
        summaries.select(*keys, "n", "summary")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return _summarize_partitions(sorted_summaries, keys, read_with_counts, merge, merge)


def _summarize_partitions(
    df: DataFrame,
    keys: Sequence[str],
    read: Callable[[Batch], tuple[np.ndarray, np.ndarray]],
    reduce: Reducer,
    merge: Reducer,
) -> DataFrame:
    """Aggregate each partition in bounded memory. A key whose rows are contiguous produces exactly one summary."""

    def to_record_batch(buffer: dict, schema: pa.Schema) -> Batch:
        columns = [
            pa.array(values, schema.field(key).type)
            for key, values in zip(keys, zip(*buffer))
        ]
        counts, summaries = zip(*buffer.values())
        columns += [pa.array(counts, pa.int64()), pack_rows(summaries)]
        return pa.record_batch(columns, names=[*keys, "n", "summary"])

    def aggregate_partition(batches: Iterable[Batch]) -> Iterator[Batch]:
        buffer: dict[tuple, tuple[int, np.ndarray]] = {}
        for batch in filter(len, batches):
            counts, matrix = read(batch)
            for key, row_idx in row_groups(batch, keys):
                n = int(counts[row_idx].sum())
                summary = reduce(matrix[row_idx])
                if key in buffer:
                    n = n + buffer[key][0]
                    summary = merge(np.array([buffer[key][1], summary]))
                buffer[key] = n, summary
            if len(buffer) > 1 and len(buffer) * summary.size > MAX_HELD_NUMBERS:
                last_key = tuple(batch[name][-1].as_py() for name in keys)
                pending = {last_key: buffer.pop(last_key)}
                yield to_record_batch(buffer, batch.schema)
                buffer = pending
        if buffer:
            yield to_record_batch(buffer, batch.schema)

    schema = (
        StructType([df.schema[key] for key in keys])
        .add("n", "long")
        .add("summary", "binary")
    )
    return df.mapInArrow(aggregate_partition, schema)
