"""Streaming jobs for dataset files and measurements. None uses a watermark, because late rows must be included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, date_diff, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltwork.functions.dates import parse_iso_date, utc_date
from smeltwork.operators.cleaning import INGESTION_TIME, any_missing, add_ingestion_time
from smeltwork.operators.regression import count_and_factorize, fit_models
from smeltwork.plans.tabular import records
from smeltwork.plans.tabular.records import (
    FEATURES,
    LAYOUT,
    TARGET,
    DEFAULT_HEIGHT_BOUNDS,
)
from smeltwork.plans.tabular.statistics import with_layer_counts, summarize_fits
from smeltwork.sources.csv_files import CsvFiles
from smeltwork.sources.landing import Landing
from smeltwork.sources.store import Store, Table, repartition_for_write
from smeltwork.streaming.deduplication import deduplicate_rows
from smeltwork.streaming.files import with_missed_files
from smeltwork.streaming.sinks import (
    Sink,
    append_batch,
    partition_by_batch,
    create_batch_table,
)

LIVE_INTAKE = partition_by_batch(
    Table(
        "live_intake",
        "Every dataset file that landed, and whether it was accepted",
        "bronze",
    )
)
LIVE_BRONZE = partition_by_batch(
    Table("live_bronze", "Measurements as they landed", "bronze", ("t",))
)
LIVE_GOLD = Table(
    "live_gold", "Clean and encoded measurements, each only once", "gold", ("t",)
)
LIVE_STATS = Table(
    "live_stats",
    "Row counts, regression error and noise variance of each dataset so far",
    "gold",
)
DAILY_QUALITY = Table(
    "daily_quality",
    "Volume, faults and lateness of the measurements of each recording day",
    "gold",
)
LATE_AFTER_DAYS = 7


def ingest_datasets(
    store: Store, landing: Landing, every: str | None = None
) -> StreamingQuery:
    """Append the rows of each new dataset file to bronze, and record whether its header passed validation."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        missed_files = landing.overlooked().filter(
            LAYOUT.dataset_number(col("file_path")).isNotNull()
        )
        listing = with_missed_files(store, LIVE_BRONZE, batch, missed_files, batch_id)
        with CsvFiles.from_landing(landing, LAYOUT, listing).read_once() as files:
            append_batch(store, LIVE_INTAKE, files.intake(), batch_id)
            append_batch(
                store,
                LIVE_BRONZE,
                add_ingestion_time(repartition_for_write(files.rows(), "t")),
                batch_id,
            )

    schema = f"file_path string, t int, {LAYOUT.schema}, {INGESTION_TIME} timestamp"
    create_batch_table(store, LIVE_BRONZE, StructType.fromDDL(schema))
    return Sink(store, LIVE_BRONZE, every).for_each_batch(
        landing.arrivals(), ingest_batch
    )


def refine_without_resends(
    store: Store, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append cleaned measurements to gold, deduplicating rows that differ only in record ID and arrival time."""
    # The state store compares bytes, so add zero to normalize -0.0 to 0.0.
    numeric_cols = ((col(name) + 0.0).alias(name) for name in records.NUMERIC_COLUMNS)
    measurements = records.clean(arrivals).select(
        "t", *records.TEXT_COLUMNS, *numeric_cols
    )
    gold = records.to_gold(
        records.encode_categories(deduplicate_rows(measurements)),
        keep=["t", "person_id", "rec_date"],
    )
    return Sink(store, LIVE_GOLD, every, growing_state=True).append(gold)


def _update_running_totals(totals: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Update each dataset's row counts and the triangular factor of its gold rows. State per dataset is fixed-size."""
    flagged = records.encode_categories(
        batch.withColumn("is_gold", ~any_missing(batch) & DEFAULT_HEIGHT_BOUNDS.admit())
    )
    return count_and_factorize(
        flagged, ["t"], FEATURES, TARGET, col("is_gold"), totals, n_bronze=lit(True)
    )


def _summarize_totals(totals: DataFrame) -> DataFrame:
    unfitted = totals.filter("n = 0").select("t", "n_bronze")
    fits = fit_models(totals.filter("n > 0"), FEATURES).unionByName(
        unfitted, allowMissingColumns=True
    )
    return summarize_fits(with_layer_counts(fits))


def track_statistics(
    store: Store, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update all dataset statistics after each micro-batch, without rereading earlier rows."""
    return Sink(store, LIVE_STATS, every).fold(
        arrivals, _update_running_totals, _summarize_totals
    )


def monitor_days(
    store: Store, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain incomplete, outlier, valid and late row counts per recording day. Skip rows without a valid date."""
    is_incomplete = any_missing(arrivals)
    in_bounds = DEFAULT_HEIGHT_BOUNDS.admit()
    daily_counts = (
        arrivals.withColumn("rec_day", parse_iso_date(col("rec_date")))
        .filter(col("rec_day").isNotNull())
        .groupBy("rec_day")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_incomplete).alias("n_incomplete"),
            count_if(~is_incomplete & ~in_bounds).alias("n_outliers"),
            count_if(~is_incomplete & in_bounds).alias("n_kept"),
            count_if(
                date_diff(utc_date("arrived_at"), "rec_day") > LATE_AFTER_DAYS
            ).alias("n_late"),
        )
    )
    return Sink(store, DAILY_QUALITY, every).rewrite(daily_counts)
