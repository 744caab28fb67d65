"""Streaming jobs for new papers, reader questions and chunk vectors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when
from pyspark.sql.streaming import StreamingQuery

from smeltwork.functions.vectors import is_usable_vector
from smeltwork.operators.chunking import chunk_pages
from smeltwork.operators.cleaning import add_ingestion_time
from smeltwork.operators.encoders import HASHING_ENCODER, Encoder, embed_text
from smeltwork.operators.partitioning import cached, materialize
from smeltwork.operators.scoring import select_top_k
from smeltwork.operators.search import Search
from smeltwork.plans.documents.layers import (
    PAGE_COLUMNS,
    damaged_files,
    validate_encoder,
)
from smeltwork.plans.retrieval.passages import HITS, best_within_document
from smeltwork.session import ROWS_PER_TASK
from smeltwork.sources.landing import Landing
from smeltwork.sources.pdf_files import (
    PAGE_SCHEMA,
    Decoder,
    decode_plain_pdf,
    is_paper,
    extract_pages,
    read_papers,
)
from smeltwork.sources.store import (
    Store,
    Table,
    repartition_for_write,
    partition_values,
)
from smeltwork.streaming.deduplication import deduplicate_by_key
from smeltwork.streaming.files import with_missed_files
from smeltwork.streaming.sinks import (
    Sink,
    append_batch,
    partition_by_batch,
    create_batch_table,
)

LIVE_EMBEDDINGS = partition_by_batch(
    Table(
        "live_embeddings",
        "The chunks of every landed paper, with their vectors",
        "gold",
    )
)
LIVE_DAMAGED_FILES = partition_by_batch(
    Table("live_damaged_files", "Landed PDFs that could not be decoded", "bronze")
)
ANSWERS = partition_by_batch(
    Table("answers", "The best passage for each question about one document", "gold")
)
STANDING_HITS = Table(
    "standing_hits", "The best passages so far for each standing question", "gold"
)
BUCKETED_VECTORS = Table(
    "shelved_vectors",
    "Chunk vectors, stored by a hash of their document",
    "gold",
    ("shelf",),
)
MIN_BUCKETS = 16
STRONG_SCORE = 0.7


def index_papers(
    store: Store,
    landing: Landing,
    every: str | None = None,
    decoder: Decoder = decode_plain_pdf,
    encoder: Encoder = HASHING_ENCODER,
) -> StreamingQuery:
    """Extract, chunk and embed each new PDF. Corrupt files are recorded without failing the stream."""

    def build_embeddings(extracted_pages: DataFrame) -> DataFrame:
        # Embedding is the most expensive step, so repartition first to spread long papers across tasks.
        pages = extracted_pages.select(*PAGE_COLUMNS).repartition(
            "filename", "page_number"
        )
        return embed_text(chunk_pages(add_ingestion_time(pages, as_text=True)), encoder)

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        missed_files = landing.overlooked(subfolders=False).filter(
            is_paper(col("file_path"))
        )
        files = read_papers(
            landing,
            with_missed_files(store, LIVE_EMBEDDINGS, batch, missed_files, batch_id),
        )
        with cached(extract_pages(files, decoder)) as extracted_pages:
            append_batch(
                store,
                LIVE_DAMAGED_FILES,
                repartition_for_write(damaged_files(extracted_pages)),
                batch_id,
            )
            append_batch(
                store, LIVE_EMBEDDINGS, build_embeddings(extracted_pages), batch_id
            )

    validate_encoder(store, LIVE_EMBEDDINGS, encoder)
    schema = build_embeddings(store.spark.createDataFrame([], PAGE_SCHEMA)).schema
    create_batch_table(store, LIVE_EMBEDDINGS, schema, encoder=encoder.name)
    return Sink(store, LIVE_EMBEDDINGS, every).for_each_batch(
        landing.arrivals(), index_batch
    )


def write_bucketed_vectors(store: Store, chunks: DataFrame) -> None:
    """Write the chunks partitioned into hash buckets by filename, unless this run has already written them."""
    if not store.written_in_this_run(BUCKETED_VECTORS):
        num_buckets = max(
            math.ceil(chunks.count() / ROWS_PER_TASK.of(store.spark)), MIN_BUCKETS
        )
        bucketed_chunks = chunks.withColumn(
            "shelf", pmod(F.hash("filename"), num_buckets)
        )
        store.write(
            BUCKETED_VECTORS,
            repartition_for_write(bucketed_chunks, "shelf"),
            shelves=num_buckets,
        )


def read_vectors_for_questions(store: Store, asks: DataFrame) -> DataFrame:
    """Read the stored chunks, pruning to the buckets of the documents referenced in `asks`."""
    bucket = pmod(F.hash("filename"), store.note(BUCKETED_VECTORS)["shelves"]).alias(
        "shelf"
    )
    return store.read(BUCKETED_VECTORS).filter(
        col("shelf").isin(partition_values(asks.select(bucket), "shelf"))
    )


def answer_readers(
    store: Store, asks: DataFrame, chunks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the requested document's best passage once per `ask_id`, even for duplicate or late questions."""

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        status = (
            when(col("chunk_id").isNotNull(), "answered")
            .when(col("is_usable"), "no_passages")
            .otherwise("bad_question")
        )
        answers = (
            batch.select(
                "ask_id",
                "asked_at",
                is_usable_vector(col("embedding")).alias("is_usable"),
            )
            .join(
                best_within_document(
                    batch, read_vectors_for_questions(store, batch), k=1
                ),
                "ask_id",
                "left",
            )
            .select("ask_id", "asked_at", status.alias("status"), "chunk_id", "score")
        )
        append_batch(store, ANSWERS, answers, batch_id)

    write_bucketed_vectors(store, chunks)
    return Sink(store, ANSWERS, every, growing_state=True).for_each_batch(
        deduplicate_by_key(asks, ["ask_id"]), answer_batch
    )


def watch_questions(
    store: Store, questions: DataFrame, chunks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each question's top passages and strong match count as chunk vectors arrive."""
    search = Search("question_id", count_from=STRONG_SCORE)

    def update_hits(hits: DataFrame | None, batch: DataFrame) -> DataFrame:
        candidates = search.shortlists(questions, batch, select_top_k(HITS))
        if hits is not None:
            previous_count = when(col("hit_rank") == 1, col("n_strong")).alias(
                "n_reaching"
            )
            candidates = candidates.unionByName(
                hits.select("question_id", "chunk_id", "score", previous_count)
            )
        candidates = materialize(candidates)
        strong_counts = candidates.groupBy("question_id").agg(
            F.sum("n_reaching").alias("n_strong")
        )
        return search.ranked(candidates.drop("n_reaching"), HITS).join(
            strong_counts, "question_id"
        )

    return Sink(store, STANDING_HITS, every).fold(
        chunks, update_hits, publish=lambda hits: hits
    )
