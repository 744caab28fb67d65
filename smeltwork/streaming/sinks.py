"""Streaming sinks and idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from smeltwork.session import is_local, preferring
from smeltwork.sources.store import Store, Table

BATCH_COLUMN = "batch_id"
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """The target table of a streaming query, checkpointed in the same store.

    `every` is the trigger interval, such as "1 minute". If unset, the query processes the available data and stops.
    `growing_state` moves state off the executor heap into RocksDB, for queries that never evict keys.
    """

    store: Store
    table: Table
    every: str | None = None
    growing_state: bool = False

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory for the query's offsets and state."""
        return self.store.folder(f"checkpoints/{self.table.name}")

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Append rows using Spark's file sink, whose metadata log guarantees exactly-once output."""
        self.store.create(self.table, stream_df.schema)
        writer = (
            self._writer(stream_df)
            .format(self.store.format)
            .partitionBy(*self.table.partition_by)
        )
        with self._settings():
            return writer.toTable(self.store.full_name(self.table.name))

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. The same batch is replayed after a failure."""
        with self._settings():
            return (
                self._writer(stream_df)
                .outputMode(mode)
                .foreachBatch(process_batch)
                .start()
            )

    def rewrite(self, aggregated_df: DataFrame) -> StreamingQuery:
        """Overwrite the table with the full aggregation each batch. Old data remains until the new rows are ready."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.store.write(self.table, batch_df)

        return self.for_each_batch(aggregated_df, process_batch, mode="complete")

    def fold(
        self,
        stream_df: DataFrame,
        update: Callable[[DataFrame | None, DataFrame], DataFrame],
        publish: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Merge each micro-batch into running totals with `update`, then write `publish(totals)` to the table.

        Totals alternate between two directories, so the previous batch's totals are still intact on replay.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_path, current_path = (
                f"{self.checkpoint}/totals/{i % 2}" for i in (batch_id - 1, batch_id)
            )
            spark = batch_df.sparkSession
            totals_df = update(
                spark.read.parquet(previous_path) if batch_id else None, batch_df
            )
            totals_df.write.parquet(current_path, mode="overwrite")
            self.store.write(
                self.table,
                publish(spark.read.schema(totals_df.schema).parquet(current_path)),
            )

        return self.for_each_batch(stream_df, process_batch)

    def _settings(self) -> AbstractContextManager[None]:
        """Return a context manager for the state store settings, which are fixed when the query first starts."""
        spark = self.store.spark
        settings = dict(ROCKSDB_STATE_SETTINGS) if self.growing_state else {}
        if is_local(spark):
            # Each shuffle partition has its own state store, so the default of 200 is excessive in local mode.
            settings["spark.sql.shuffle.partitions"] = (
                spark.sparkContext.defaultParallelism
            )
        return preferring(spark, settings)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)


def partition_by_batch(table: Table) -> Table:
    """Return the table definition with the batch ID added as a partition column, as `append_batch` requires."""
    return replace(table, partition_by=(*table.partition_by, BATCH_COLUMN))


def create_batch_table(
    store: Store, table: Table, schema: StructType, **properties: object
) -> None:
    """Create a table defined with `partition_by_batch` so it can be read before the first batch arrives."""
    store.create(table, StructType([*schema]).add(BATCH_COLUMN, "long"), **properties)


def append_batch(
    store: Store, table: Table, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a batch to a table defined with `partition_by_batch`. A replay overwrites the batch's own partitions."""
    store.overwrite_partitions(
        table, batch_df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
    )
