"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, substring, to_json, unhex

from smeltwork.operators.batches import Batch

DIGEST_BYTES = 16
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def deduplicate_by_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, however late its duplicates arrive. Keys are never evicted from state.

    Spark shuffles all rows of a key to one task, so each Arrow batch is deduplicated locally first to limit skew.
    """

    def deduplicate_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows. Only a digest of each row is stored, so state size is independent of row width."""
    digest = substring(
        unhex(sha2(to_json(struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS), 256)),
        1,
        DIGEST_BYTES,
    )
    return deduplicate_by_key(stream.withColumn("_digest", digest), ["_digest"]).drop(
        "_digest"
    )
