"""Conversions between Arrow batches and NumPy matrices inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batch = pa.RecordBatch


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays, or of `pack_rows` output, to a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_nested(vectors.type):
        return np.frombuffer(b"".join(np.asarray(vectors)), dtype=np.float64).reshape(
            len(vectors), -1
        )
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an array column."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pack_rows(rows: Iterable[np.ndarray]) -> pa.Array:
    """Serialize rows of doubles to a binary column, which Spark copies in bulk instead of element by element."""
    return pa.array(
        [np.asarray(row, dtype=np.float64).tobytes() for row in rows], pa.binary()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row of the matrix. Zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def row_groups(batch: Batch, keys: Sequence[str]) -> Iterator[tuple[tuple, np.ndarray]]:
    """Group a non-empty batch by `keys`, returning each distinct key with its row indices."""
    codes = np.array(
        [batch[key].dictionary_encode(null_encoding="encode").indices for key in keys]
    )
    order = np.lexsort(codes[::-1])
    starts = np.flatnonzero(np.r_[True, np.diff(codes[:, order]).any(axis=0)])
    group_keys = zip(*(batch[key].take(order[starts]).to_pylist() for key in keys))
    return zip(group_keys, np.split(order, starts[1:]))


def with_batch_columns(
    df: DataFrame,
    compute: Callable[[Batch], Sequence],
    columns_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns declared in `columns_ddl` by calling `compute` on each batch, and remove those in `drop`."""
    added_schema = StructType.fromDDL(columns_ddl)
    retained_fields = [
        field for field in df.schema if field.name not in {*drop, *added_schema.names}
    ]
    retained_names = [field.name for field in retained_fields]
    added_types = to_arrow_schema(added_schema).types
    output_names = retained_names + added_schema.names

    def append_columns(batches: Iterable[Batch]) -> Iterator[Batch]:
        for batch in batches:
            if batch.num_rows:
                arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(compute(batch), added_types, strict=True)
                ]
                yield pa.record_batch(
                    batch.select(retained_names).columns + arrays, names=output_names
                )

    return df.mapInArrow(
        append_columns, StructType(retained_fields + added_schema.fields)
    )
