"""Supplement a file stream with the empty and hidden files that Spark's file source skips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltwork.sources.landing import is_hidden
from smeltwork.sources.store import Store, Table, repartition_for_write
from smeltwork.streaming.sinks import (
    BATCH_COLUMN,
    append_batch,
    partition_by_batch,
    create_batch_table,
)


def with_missed_files(
    store: Store,
    target: Table,
    batch: DataFrame,
    missed_files: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Union a `Landing.arrivals` micro-batch with the `missed_files` that no earlier batch ingested into `target`.

    A hidden file does not trigger a micro-batch, so it is ingested when the next non-hidden file arrives.
    """
    tracking_table = partition_by_batch(
        Table(
            f"{target.name}_overlooked",
            "Empty and hidden files that the stream has taken",
            "bronze",
        )
    )
    create_batch_table(store, tracking_table, missed_files.schema)
    ingested_files = store.read(tracking_table).filter(col(BATCH_COLUMN) < batch_id)
    append_batch(
        store,
        tracking_table,
        repartition_for_write(
            missed_files.join(ingested_files, "name_on_disk", "left_anti")
        ),
        batch_id,
    )
    new_files = (
        store.read(tracking_table)
        .filter(col(BATCH_COLUMN) == batch_id)
        .drop(BATCH_COLUMN)
    )
    return new_files.unionByName(batch.filter(~is_hidden() & (col("file_size") > 0)))
