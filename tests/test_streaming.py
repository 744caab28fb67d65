"""Streams keep exactly-once results when they fail between writing a batch and committing its checkpoint."""

import math
import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from smeltwork.plans.documents.sql import EMBEDDINGS_FROM_FILES
from smeltwork.plans.tabular.sql import BRONZE_FROM_FILES, STATISTICS_FROM_RECORDS
from smeltwork.sources.tables import SCHEMAS
from smeltwork.streaming import measurements, papers, queries, sql
from smeltwork.streaming.sinks import Sink
from tests import samples
from tests.compare import assert_matches_sql, rows

BATCHED_STREAMS = {
    queries.stream_csv_to_bronze: BRONZE_FROM_FILES,
    queries.stream_stats_summary: STATISTICS_FROM_RECORDS,
    queries.stream_daily_quality: sql.DAILY_QUALITY,
    queries.stream_pdf_to_embeddings: EMBEDDINGS_FROM_FILES,
    queries.stream_document_questions: sql.READER_ANSWERS,
    queries.stream_standing_questions: sql.STANDING_HITS,
}


@pytest.mark.parametrize("query", BATCHED_STREAMS)
def test_batch_replay_is_idempotent(result_on, odd_dir, monkeypatch, query):
    original_for_each_batch = Sink.for_each_batch

    def crash_and_restart(sink, stream, handle, **options):
        def process_then_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            original_for_each_batch(
                sink, stream, process_then_crash, **options
            ).awaitTermination()
        return original_for_each_batch(sink, stream, handle, **options)

    monkeypatch.setattr(Sink, "for_each_batch", crash_and_restart)
    assert_matches_sql(result_on(odd_dir), BATCHED_STREAMS[query], odd_dir)


def write_stream_input(spark, input_dir, table_name, records):
    samples.make_dataframe(spark, table_name, records).write.parquet(
        str(input_dir), mode="append"
    )
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(str(input_dir))


def test_deduplicates_records_years_apart_across_restarts(spark, store, tmp_path):
    original = samples.make_measurement(1, y=0.0)
    duplicate = original | {
        "record_id": 2,
        "arrived_at": samples.NOON - timedelta(days=900),
        "y": -0.0,
    }
    for batch in ([original], [duplicate, duplicate | {"record_id": 3, "y": 1.0}]):
        stream_df = write_stream_input(spark, tmp_path, "person_records", batch)
        measurements.refine_without_resends(store, stream_df).awaitTermination()
    assert rows(store.read(measurements.LIVE_GOLD), "t", "y") == [(1, 0.0), (1, 1.0)]


def test_deduplication_keeps_near_duplicate_measurements(spark, store, tmp_path):
    changes = [
        {},
        {"y": math.nextafter(1.0, 2.0)},
        {"edu": "B", "sex": "aM"},
        {"edu": "ba"},
        {"edu": "Ba "},
    ]
    base = samples.make_measurement(1, y=1.0) | {"edu": "Ba", "sex": "M"}
    stream_df = write_stream_input(
        spark, tmp_path, "person_records", [base | change for change in changes * 2]
    )
    measurements.refine_without_resends(store, stream_df).awaitTermination()
    assert store.read(measurements.LIVE_GOLD).count() == len(changes)


def test_streaming_statistics_read_each_record_once(spark, store, tmp_path):
    for batch in (range(12), range(12, 20)):
        stream_df = write_stream_input(
            spark,
            tmp_path,
            "person_records",
            [samples.make_measurement(n) for n in batch],
        )
        query = measurements.track_statistics(store, stream_df)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            batch
        )
    assert rows(store.read(measurements.LIVE_STATS), "n_bronze") == [(20,)]


def test_running_stream_answers_duplicate_question_once(spark, store, tmp_path):
    chunks_df = samples.make_dataframe(
        spark, "chunk_vectors", samples.edge_case_chunk_vectors()
    )
    first, second = samples.edge_case_document_questions()[:2]
    questions_df = write_stream_input(spark, tmp_path, "document_questions", [first])
    query = papers.answer_readers(
        store, questions_df, chunks_df, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_stream_input(spark, tmp_path, "document_questions", [first, second])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read(papers.ANSWERS), "ask_id", "status") == [
        (0, "answered"),
        (1, "answered"),
    ]


def test_file_with_old_mtime_is_ingested_once(spark, store, tmp_path):
    landing = samples.make_landing(
        spark, tmp_path, {"a/dataset1.csv": samples.csv_text(range(3))}
    )
    measurements.ingest_datasets(store, landing).awaitTermination()
    samples.make_landing(
        spark,
        tmp_path,
        {"b/dataset1.csv": samples.csv_text(range(2)), "b/dataset2.csv": "no header"},
    )
    os.utime(tmp_path / "b/dataset1.csv", (86_400, 86_400))
    measurements.ingest_datasets(store, landing).awaitTermination()
    counts_df = store.read(measurements.LIVE_BRONZE).groupBy("file_path").count()
    assert rows(counts_df) == [("a/dataset1.csv", 3), ("b/dataset1.csv", 2)]
    assert rows(
        store.read(measurements.LIVE_INTAKE).filter("NOT accepted"), "file_path"
    ) == [("b/dataset2.csv",)]


def test_corrupt_empty_and_hidden_pdfs_are_processed_once(spark, store, tmp_path):
    # The first file is deliberately truncated.
    first_batch = {
        "cut.pdf": b"%PDF-",
        "empty.pdf": b"",
        "a.pdf": samples.make_pdf_bytes("some words"),
    }
    for batch in (
        first_batch,
        {"_draft.pdf": samples.make_pdf_bytes("more words"), "void.pdf": b""},
    ):
        papers.index_papers(
            store, samples.make_landing(spark, tmp_path, batch)
        ).awaitTermination()
    assert rows(store.read(papers.LIVE_DAMAGED_FILES), "filename") == [
        ("cut.pdf",),
        ("empty.pdf",),
        ("void.pdf",),
    ]
    assert rows(store.read(papers.LIVE_EMBEDDINGS), "chunk_id") == [
        ("_draft.pdf_1_0",),
        ("a.pdf_1_0",),
    ]
