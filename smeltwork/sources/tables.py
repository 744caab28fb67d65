"""Input tables, stored as `<name>.parquet` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "person_records": (
        "record_id bigint, t int, age double, height double, weight double, total_money double, edu string, "
        "sex string, avgbpm double, person_id string, rec_date string, y double, arrived_at timestamp"
    ),
    "dataset_files": "file_path string, modified_at timestamp, csv_text string",
    "dataset_uploads": "upload_id bigint, file_path string, uploaded_at timestamp, csv_text string",
    "pdf_files": "filename string, modified_at timestamp, file_bytes binary",
    "pdf_pages": "filename string, page_number int, total_pages int, raw_text string",
    "page_revisions": (
        "revision_id bigint, filename string, page_number int, total_pages int, raw_text string, revised_at timestamp"
    ),
    "chunk_vectors": (
        "chunk_id string, filename string, page_number int, chunk_index int, word_count int, start_word int, "
        "end_word int, embedding array<float>"
    ),
    "questions": "question_id bigint, question_text string, embedding array<float>",
    "document_questions": "ask_id bigint, filename string, asked_at timestamp, embedding array<float>",
    "relevance_labels": "label_id bigint, question_id bigint, chunk_id string, relevant boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
