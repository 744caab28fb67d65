"""Replay a data directory's tables through the streaming jobs. Each query returns its final output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smeltwork.plans.tabular.records import FIELDS, GOLD_COLUMNS
from smeltwork.sources.store import Store
from smeltwork.sources.tables import read_table
from smeltwork.streaming import measurements, papers
from smeltwork.streaming.replay import replay_files, replay_rows
from smeltwork.streaming.sinks import BATCH_COLUMN


def _replay_records(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Store, DataFrame], StreamingQuery],
) -> Store:
    store = Store.scratch(spark)
    replay_rows(
        read_table(spark, data_dir, "person_records"),
        "record_id",
        store.folder("inbox"),
        partial(job, store),
    )
    return store


def stream_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming dataset file into bronze exactly once."""
    store = Store.scratch(spark)
    files = read_table(spark, data_dir, "dataset_files")
    replay_files(
        files,
        "file_path",
        "csv_text",
        store.folder("inbox"),
        partial(measurements.ingest_datasets, store),
    )
    return store.read(measurements.LIVE_BRONZE).select("file_path", "t", *FIELDS)


def stream_gold_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and encode incoming measurements into gold."""
    store = _replay_records(spark, data_dir, measurements.refine_without_resends)
    return store.read(measurements.LIVE_GOLD).select(
        "t", "person_id", "rec_date", *GOLD_COLUMNS
    )


def stream_stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each dataset's row counts, regression error and variance estimate."""
    return _replay_records(spark, data_dir, measurements.track_statistics).read(
        measurements.LIVE_STATS
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track data quality metrics for incoming measurements per recording day."""
    return _replay_records(spark, data_dir, measurements.monitor_days).read(
        measurements.DAILY_QUALITY
    )


def stream_pdf_to_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, chunk and embed incoming PDFs for vector search."""
    store = Store.scratch(spark)
    files = read_table(spark, data_dir, "pdf_files")
    replay_files(
        files,
        "filename",
        "file_bytes",
        store.folder("inbox"),
        partial(papers.index_papers, store),
    )
    return store.read(papers.LIVE_EMBEDDINGS).select(
        "chunk_id", "filename", "page_number", "chunk_text", "embedding"
    )


def stream_document_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming question to the best passage in the requested document."""
    store = Store.scratch(spark)
    questions = read_table(spark, data_dir, "document_questions")
    job = partial(
        papers.answer_readers,
        store,
        chunks=read_table(spark, data_dir, "chunk_vectors"),
    )
    replay_rows(questions, "ask_id", store.folder("inbox"), job)
    return store.read(papers.ANSWERS).drop(BATCH_COLUMN)


def stream_standing_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five passages for each standing question as chunk vectors arrive."""
    store = Store.scratch(spark)
    vectors = read_table(spark, data_dir, "chunk_vectors")
    job = partial(
        papers.watch_questions, store, read_table(spark, data_dir, "questions")
    )
    replay_rows(vectors, "chunk_id", store.folder("inbox"), job)
    return store.read(papers.STANDING_HITS)
