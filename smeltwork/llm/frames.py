"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from smeltwork.operators.batches import Batch
from smeltwork.operators.partitioning import materialize
from smeltwork.session import preferring

# Bytes of text that a task processes at a time, chosen so that its arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 20


def document_key() -> Column:
    """Return a join key that distinguishes documents even when `doc_id` is null or shared by different texts."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage and let Spark clean up its upstream shuffle files."""
    with preferring(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df.select("*"))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive binary arrays of about `block_bytes` without splitting any text. Nulls become empty values."""
    texts = (
        pc.fill_null(texts.cast(pa.large_binary()), b"")
        if texts.null_count
        else texts.cast(pa.large_binary())
    )
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    for start, size in zip(starts, np.diff(starts, append=len(texts))):
        yield texts.slice(start, size)


def _release_memory() -> None:
    """Return unused Arrow memory to the OS, as reused Python workers would hold their peak through later stages."""
    pa.default_memory_pool().release_unused()


def iter_row_blocks(
    batches: Iterable[Batch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[Batch, pa.Array]]:
    """Split `column` with `iter_text_blocks` and yield (source rows, text block) pairs."""
    for batch in batches:
        offset = 0
        for texts in iter_text_blocks(batch[column], block_bytes):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)
        _release_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to a text column one block at a time. `return_type` is a DDL string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        results = [
            func(block).cast(arrow_type)
            for block in iter_text_blocks(texts, block_bytes)
        ]
        _release_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so that Catalyst does not copy the UDF into a filter and evaluate it twice per row.
    return arrow_udf(apply_in_blocks, spark_type).asNondeterministic()


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled document IDs by hash, and return them with their `text` and binary `label`.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = settle(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
