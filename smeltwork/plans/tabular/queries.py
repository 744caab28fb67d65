"""Tabular jobs that run on the tables in a data directory. Jobs that write tables use a new scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from smeltwork.functions.draws import RandomStreams
from smeltwork.operators.partitioning import split_by_hash
from smeltwork.plans.tabular import (
    features,
    file_audits,
    layers,
    profiles,
    statistics,
    synthetic,
    updates,
    validation,
)
from smeltwork.plans.tabular.inferred import refine_inferred
from smeltwork.plans.tabular.records import (
    EDU_FLAGS,
    FIELDS,
    GOLD_COLUMNS,
    LAYOUT,
    MEASURES,
    NUMERIC_COLUMNS,
    TARGET,
    bronze_to_gold,
    to_silver,
)
from smeltwork.plans.tabular.workflow import refine_datasets
from smeltwork.sources.csv_files import CsvFiles, export_datasets, read_export
from smeltwork.sources.landing import Landing, unpack_archive
from smeltwork.sources.store import Store, repartition_for_write, partition_values
from smeltwork.sources.tables import read_table

MERGE_BATCHES = 3


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw measurements."""
    return read_table(spark, data_dir, "person_records")


def land_datasets(store: Store, data_dir: str) -> Landing:
    """Extract the archived dataset files into the store's landing folders."""
    return unpack_archive(
        read_table(store.spark, data_dir, "dataset_files"),
        "file_path",
        "csv_text",
        store.folder("landing"),
    )


def store_gold_per_dataset(store: Store, records: DataFrame) -> None:
    """Write gold and register a `gold_<t>` table for each dataset, including those with no gold rows."""
    store.write(
        layers.GOLD, repartition_for_write(bronze_to_gold(records, keep=["t"]), "t")
    )
    layers.publish_dataset_tables(store, layers.GOLD, partition_values(records, "t"))


def csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every numbered dataset file from the landing folders into the bronze table."""
    store = Store.scratch(spark)
    files = CsvFiles.from_landing(land_datasets(store, data_dir), LAYOUT)
    return layers.load_bronze(store, files).select("file_path", "t", *FIELDS)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode the raw measurements into the silver table."""
    silver = Store.scratch(spark).write(
        layers.SILVER,
        repartition_for_write(to_silver(read_records(spark, data_dir)), "t"),
    )
    return silver.select(
        "record_id",
        "t",
        *MEASURES,
        "person_id",
        TARGET,
        *EDU_FLAGS,
        "rec_month",
        "rec_year",
        "sex_m",
    )


def csv_to_gold_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landed files through the bronze and silver tables into the all-numeric gold table."""
    store = Store.scratch(spark)
    files = CsvFiles.from_landing(land_datasets(store, data_dir), LAYOUT)
    return layers.build_layers(store, files).select("t", *GOLD_COLUMNS)


def stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset's row counts, regression error, and estimated and true noise variance."""
    return statistics.write_stats(
        Store.scratch(spark),
        statistics.summarize_records(read_records(spark, data_dir)),
    )


def gold_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the per-dataset gold tables in the catalog and union them into one partitioned table."""
    store = Store.scratch(spark)
    store_gold_per_dataset(store, read_records(spark, data_dir))
    return layers.union_gold_tables(store)


def csv_to_stats_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable workflow that builds the layers, statistics and combined gold table from landed files."""
    store = Store.scratch(spark)
    refine_datasets(store, land_datasets(store, data_dir), allow_empty_start=True)
    return layers.summary_store(store).read(statistics.STATS)


def csv_to_numbered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bronze, silver and gold tables for each landed dataset and describe them from the catalog."""
    store = Store.scratch(spark)
    refine_datasets(store, land_datasets(store, data_dir), per_dataset=True)
    return layers.describe_dataset_tables(store)


def csv_inferred_columns_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow with schemas inferred from the landed files, fitting one model per dataset and layout."""
    store = Store.scratch(spark)
    return refine_inferred(store, land_datasets(store, data_dir))


def dataset_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which source files are loadable datasets and flag duplicate dataset numbers."""
    return file_audits.classify_files(read_table(spark, data_dir, "dataset_files"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset file's schema independently to detect schema drift."""
    return file_audits.infer_file_schemas(read_table(spark, data_dir, "dataset_files"))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV lines that do not conform to their header so they can be fixed upstream."""
    return file_audits.find_malformed_lines(
        read_table(spark, data_dir, "dataset_files")
    )


def per_site_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression per landing folder."""
    return file_audits.fit_site_models(read_table(spark, data_dir, "dataset_files"))


def csv_export_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the measurements as CSV, one folder per dataset, and read them back."""
    folder = Store.scratch(spark).folder("export")
    export_datasets(read_records(spark, data_dir), LAYOUT, folder)
    return read_export(spark, LAYOUT, folder)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the gold features into vectors, both raw and standardized within each dataset."""
    return features.standardize_features(bronze_to_gold(read_records(spark, data_dir)))


def median_imputed_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with their dataset's median instead of dropping the rows."""
    return features.impute_medians(read_records(spark, data_dir))


def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw measurements in each dataset as `n_rows`."""
    return read_records(spark, data_dir).groupBy("t").agg(count("*").alias("n_rows"))


def synth_clean_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate clean synthetic datasets from the ground-truth linear model, matching the input row counts."""
    return synthetic.generate_clean_datasets(dataset_sizes(spark, data_dir))


def synth_dirty_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic datasets with missing values and height outliers, matching the input row counts."""
    return synthetic.generate_dirty_datasets(dataset_sizes(spark, data_dir))


def inject_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject missing values into a reproducible random 3% of the numeric cells."""
    return synthetic.blank_cells(
        read_records(spark, data_dir).select("record_id", "t", *NUMERIC_COLUMNS),
        RandomStreams(["record_id"]),
    )


def inject_height_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the height with an outlier in exactly 1% of each dataset's rows."""
    heights = read_records(spark, data_dir).select("record_id", "t", "height")
    return synthetic.spoil_heights(heights, RandomStreams(["record_id"]))


def row_loss_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the row loss between bronze and silver by dataset and drop reason."""
    return validation.count_rows_by_drop_reason(read_records(spark, data_dir))


def record_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each field against its domain and quarantine invalid records."""
    return validation.quarantine_records(
        Store.scratch(spark), read_records(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column per dataset before and after cleaning."""
    return profiles.profile_columns(read_records(spark, data_dir))


def quartile_fence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences per dataset and count the values outside them."""
    return profiles.count_iqr_outliers(read_records(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric column per dataset."""
    return profiles.estimate_quantiles(read_records(spark, data_dir))


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-dataset and cumulative distinct person counts."""
    return profiles.estimate_distinct_persons(read_records(spark, data_dir))


def monthly_cohort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean rows by month, year, education and sex, with all subtotals."""
    return profiles.rollup_cohorts(read_records(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's distribution drift between consecutive periods."""
    return profiles.compute_distribution_drift(
        bronze_to_gold(read_records(spark, data_dir))
    )


def silver_upsert_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records into a silver table in batches, keeping the latest record per person and dataset."""
    store = Store.scratch(spark)
    for batch in split_by_hash(
        read_records(spark, data_dir), "record_id", MERGE_BATCHES
    ):
        updates.merge_records(store, batch)
    return updates.read_active_records(store)


def dataset_redelivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and statistics, then refresh the datasets affected by replaced, new or deleted files."""
    store = Store.scratch(spark)
    layers.build_layers(
        store, CsvFiles.from_texts(read_table(spark, data_dir, "dataset_files"), LAYOUT)
    )
    statistics.build_stats(store)
    updates.apply_uploads(store, read_table(spark, data_dir, "dataset_uploads"))
    return (
        layers.summary_store(store)
        .read(statistics.STATS)
        .select("t", "n_bronze", "n_gold", "mse")
    )
