"""Bronze, silver and gold layers, each stored as one table partitioned by the dataset number `t`."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from smeltwork.functions.numbers import nan_to_null
from smeltwork.operators.cleaning import add_ingestion_time
from smeltwork.operators.reports import union_all, union_tagged
from smeltwork.plans.tabular.records import (
    DATASET,
    TARGET,
    DEFAULT_HEIGHT_BOUNDS,
    HeightBounds,
    to_gold,
    to_silver,
)
from smeltwork.sources.csv_files import CsvFiles
from smeltwork.sources.store import (
    Store,
    Table,
    repartition_for_write,
    partition_values,
)

log = logging.getLogger(__name__)

INTAKE = Table(
    "dataset_intake",
    "Every dataset file, and whether its header was accepted",
    "bronze",
    ("t",),
)
BRONZE = Table("bronze", "Measurements as they were delivered", "bronze", ("t",))
SILVER = Table(
    "silver",
    "Complete measurements within the height bounds, with encoded categories",
    "silver",
    ("t",),
)
GOLD = Table(
    "gold", "The numeric columns of silver, ready for regression", "gold", ("t",)
)
GOLD_MAIN = Table("gold_main", "The gold rows of all datasets", "gold", ("t",))


class NoDatasetError(LookupError):
    """Raised when a folder contains no loadable dataset files."""


def summary_store(store: Store) -> Store:
    """Return the store for summary tables that span all datasets."""
    return store.beside("summary")


def add_ingestion_metadata(rows: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and a copy of the partition column `t` that is written to the data files."""
    return add_ingestion_time(rows).withColumn(DATASET, col("t"))


def record_intake(store: Store, files: CsvFiles, allow_empty: bool = False) -> None:
    """Write each file's header validation result. If none passes, raise before writing unless `allow_empty` is set."""
    is_accepted = col("positions").isNotNull()
    rejected_path = when(~is_accepted, col("file_path"))
    any_accepted, rejected_count = files.parts.agg(
        bool_or(is_accepted), count_distinct(rejected_path)
    ).first()
    if not any_accepted and not allow_empty:
        raise NoDatasetError(
            f"No dataset file was accepted; {rejected_count} were refused. No table was changed."
        )
    store.write(INTAKE, repartition_for_write(files.intake(), "t"))
    if rejected_count:
        log.warning(
            "%d files were refused for their header; see %s.%s.",
            rejected_count,
            store.namespace,
            INTAKE.name,
        )


def load_bronze(
    store: Store, files: CsvFiles, allow_empty_start: bool = True
) -> DataFrame:
    """Load the files into bronze with ingestion metadata and write the intake table.

    A load with no accepted files is allowed only if `allow_empty_start` is set and bronze does not exist yet,
    so it cannot wipe existing tables.
    """
    with files.read_once() as loaded_files:
        record_intake(
            store, loaded_files, allow_empty_start and not store.exists(BRONZE)
        )
        return store.write(
            BRONZE,
            add_ingestion_metadata(repartition_for_write(loaded_files.rows(), "t")),
        )


def build_silver(
    store: Store, heights: HeightBounds = DEFAULT_HEIGHT_BOUNDS
) -> DataFrame:
    """Build the silver table from bronze. Bronze is already partitioned by dataset, so no shuffle is needed."""
    return store.write(SILVER, to_silver(store.read(BRONZE), heights))


def build_gold(store: Store) -> DataFrame:
    """Build the gold table from silver."""
    return store.write(GOLD, to_gold(store.read(SILVER)))


def build_layers(
    store: Store, files: CsvFiles, heights: HeightBounds = DEFAULT_HEIGHT_BOUNDS
) -> DataFrame:
    """Overwrite all three layers and return gold."""
    load_bronze(store, files)
    build_silver(store, heights)
    return build_gold(store)


def publish_dataset_tables(
    store: Store, layer: Table, datasets: Collection[int]
) -> None:
    """Register the given partitions as tables such as `gold_7` without copying data, and unregister the rest."""
    schema = store.read(layer).drop("t").schema
    folder = store.data_folder(layer)
    for t, name in store.numbered_names(layer.name).items():
        if t not in datasets:
            store.unregister(name)
    for t in datasets:
        dataset_table = Table(
            f"{layer.name}_{t}", f"Dataset {t}: {layer.comment}", layer.quality
        )
        store.register(dataset_table, schema, f"{folder}/t={t}")


def publish_layers(store: Store, wanted: bool = True) -> None:
    """Register bronze, silver and gold tables for each dataset with an accepted file, even if it has no rows.

    If `wanted` is false, refresh the registrations only when per-dataset tables already exist.
    """
    if wanted or store.numbered_names(BRONZE.name):
        datasets = partition_values(store.read(INTAKE).filter("accepted"), "t")
        for layer in (BRONZE, SILVER, GOLD):
            publish_dataset_tables(store, layer, datasets)


def describe_dataset_tables(store: Store) -> DataFrame:
    """Return the name, quality tag, row count, target mean and columns of each per-dataset table in the catalog."""
    table_metadata, target_dfs = [], []
    for layer in (BRONZE, SILVER, GOLD):
        for t, name in store.numbered_names(layer.name).items():
            table = store.spark.table(store.full_name(name))
            table_metadata.append(
                (
                    name,
                    t,
                    store.quality(replace(layer, name=name)),
                    sorted(table.columns),
                )
            )
            target_dfs.append(table.select(lit(name).alias("table_name"), TARGET))
    agg_exprs = count("*").alias("n_rows"), avg(nan_to_null(TARGET)).alias("mean_y")
    return (
        store.spark.createDataFrame(
            table_metadata,
            "table_name string, t int, quality string, column_names array<string>",
        )
        .join(
            union_all(target_dfs).groupBy("table_name").agg(*agg_exprs),
            "table_name",
            "left",
        )
        .select(
            "table_name",
            "t",
            "quality",
            coalesce("n_rows", lit(0)).alias("n_rows"),
            "mean_y",
            "column_names",
        )
    )


def write_gold_main(store: Store, gold: DataFrame) -> DataFrame:
    """Write the gold rows of all datasets to the summary namespace and print the row count."""
    gold_main = summary_store(store).write(GOLD_MAIN, gold)
    print(f"{GOLD_MAIN.name} holds {gold_main.count()} rows.")
    return gold_main


def union_gold_tables(store: Store) -> DataFrame:
    """Union the catalog's `gold_<t>` tables into `gold_main`. Raise if there are none or their columns differ."""
    return write_gold_main(store, union_tagged(store.numbered_tables(GOLD.name), "t"))
