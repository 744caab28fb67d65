"""Incremental updates to stored tables that write only the affected rows or partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from smeltwork.operators.cleaning import any_missing
from smeltwork.operators.partitioning import (
    latest_per_key,
    materialize,
    broadcast_or_salted_join,
)
from smeltwork.plans.tabular import records
from smeltwork.plans.tabular.layers import (
    BRONZE,
    GOLD,
    GOLD_MAIN,
    INTAKE,
    SILVER,
    publish_layers,
    add_ingestion_metadata,
    summary_store,
)
from smeltwork.plans.tabular.records import LAYOUT, DEFAULT_HEIGHT_BOUNDS, HeightBounds
from smeltwork.plans.tabular.statistics import STATS, summarize_layers
from smeltwork.sources.csv_files import CsvFiles, CsvLayout, checksum
from smeltwork.sources.keyed import KeyedTable
from smeltwork.sources.store import (
    Store,
    Table,
    repartition_for_write,
    partition_values,
)

LATEST_RECORDS = Table(
    "silver_by_person",
    "Each person's latest record per dataset, live or not",
    "silver",
    ("t",),
)
# Sorts compare columns in order, so the more selective column comes first.
PERSON_KEY = ("person_id", "t")
RECORD_VERSION = ("arrived_at", "record_id")


def latest_records_table(store: Store) -> KeyedTable:
    """Return the table maintained by `merge_records`. It should be compacted periodically."""
    return KeyedTable(store, LATEST_RECORDS, PERSON_KEY)


def merge_records(
    store: Store, batch: DataFrame, heights: HeightBounds = DEFAULT_HEIGHT_BOUNDS
) -> None:
    """Upsert each person's latest record from a raw batch. Batches may arrive out of order or be replayed.

    Only records newer than the stored ones are written. If the latest record fails cleaning, the person is removed
    from silver. The record is kept as a tombstone so that a late-arriving older record cannot restore them.
    """
    flagged = batch.filter(records.is_known_person()).withColumn(
        "is_live", ~any_missing(batch) & heights.admit()
    )
    versions = records.encode_categories(flagged).select(
        *PERSON_KEY, *RECORD_VERSION, "is_live", *records.GOLD_COLUMNS
    )
    incoming = latest_per_key(versions, PERSON_KEY, RECORD_VERSION)
    target = latest_records_table(store)
    if not store.exists(target.table):
        target.write(incoming)
        return
    incoming = materialize(incoming)
    version = struct(*RECORD_VERSION)
    is_affected = col("t").isin(partition_values(incoming, "t"))
    stored = target.versions().filter(is_affected).select(*PERSON_KEY, *RECORD_VERSION)
    matched = broadcast_or_salted_join(
        stored,
        incoming.select(*PERSON_KEY),
        PERSON_KEY,
        "left_semi",
        target.most_versions(),
    )
    latest_stored = matched.groupBy(*PERSON_KEY).agg(F.max(version).alias("known"))
    should_upsert = col("known").isNull() | (version > col("known"))
    upserts = incoming.join(latest_stored, list(PERSON_KEY), "left").filter(
        should_upsert
    )
    # A key with a null `t` never matches in the join, even if it is already stored.
    is_new = col("known").isNull() & col("t").isNotNull()
    target.upsert(upserts.withColumn("is_new", is_new).drop("known"), is_new="is_new")


def read_active_records(store: Store) -> DataFrame:
    """Read the silver rows maintained by `merge_records`, excluding tombstones."""
    return (
        latest_records_table(store)
        .read()
        .filter("is_live")
        .select("t", "person_id", "record_id", *records.GOLD_COLUMNS)
    )


def _get_changed_uploads(
    store: Store, uploads: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Return the latest upload of each dataset file if its checksum differs from the loaded version's."""
    loaded = store.read(INTAKE).select("file_path", "checksum")
    return (
        latest_per_key(uploads, ["file_path"], ["uploaded_at", "upload_id"])
        .join(loaded, "file_path", "left")
        .filter(~checksum(col("csv_text")).eqNullSafe(col("checksum")))
        .select(
            "file_path", "csv_text", layout.dataset_number(col("file_path")).alias("t")
        )
        .dropna(subset="t")
    )


def apply_uploads(
    store: Store,
    uploads: DataFrame,
    heights: HeightBounds = DEFAULT_HEIGHT_BOUNDS,
    layout: CsvLayout = LAYOUT,
) -> list[int]:
    """Apply each path's latest upload to the stored layers and statistics, and return the rebuilt dataset numbers.

    An upload adds or replaces its file, or deletes it if `csv_text` is null. Rows of other
    datasets are neither read nor written, and reapplying the same uploads is a no-op.
    """
    changes = materialize(_get_changed_uploads(store, uploads, layout))
    datasets = partition_values(changes, "t")
    if not datasets:
        return datasets
    is_affected = col("t").isin(datasets)
    uploaded_files = CsvFiles.from_texts(changes, layout)
    summary = summary_store(store)

    def merge_file_changes(layer: Table, new_rows: DataFrame) -> DataFrame:
        unchanged = broadcast_or_salted_join(
            store.read(layer).filter(is_affected),
            changes.select("file_path"),
            ["file_path"],
            "left_anti",
        )
        return materialize(repartition_for_write(unchanged.unionByName(new_rows), "t"))

    def rewrite_partitions(target: Store, layer: Table, rows: DataFrame) -> DataFrame:
        target.replace_partitions(layer, rows, datasets)
        return target.read(layer).filter(is_affected)

    intake = merge_file_changes(INTAKE, uploaded_files.intake())
    bronze = rewrite_partitions(
        store,
        BRONZE,
        merge_file_changes(BRONZE, add_ingestion_metadata(uploaded_files.rows())),
    )
    silver = rewrite_partitions(store, SILVER, records.to_silver(bronze, heights))
    gold = rewrite_partitions(store, GOLD, records.to_gold(silver))
    if summary.exists(GOLD_MAIN):
        rewrite_partitions(summary, GOLD_MAIN, gold)
    if summary.exists(STATS):
        stats = (
            summary.read(STATS)
            .filter(~is_affected)
            .unionByName(summarize_layers(bronze, silver, gold, intake))
        )
        summary.write(STATS, stats)
    # Update the checksums last so that a run that fails before this point can simply be retried.
    rewrite_partitions(store, INTAKE, intake)
    publish_layers(store, wanted=False)
    return datasets
