"""The bronze (page), silver (chunk) and gold (embedding) tables, and the pipeline that builds them in order."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from smeltwork.functions.text import ChunkShape
from smeltwork.operators.chunking import chunk_pages
from smeltwork.operators.cleaning import add_ingestion_time
from smeltwork.operators.encoders import HASHING_ENCODER, Encoder, embed_text
from smeltwork.operators.pages import clean_pages, trim_bibliography
from smeltwork.operators.partitioning import cached, spread
from smeltwork.operators.reports import preview
from smeltwork.operators.word_vectors import WordVectors, train_word_vectors
from smeltwork.plans.stages import Stage, resume
from smeltwork.sources.landing import Landing
from smeltwork.sources.pdf_files import (
    Decoder,
    decode_plain_pdf,
    scan_documents,
    extract_pages,
)
from smeltwork.sources.store import Store, Table, repartition_for_write

log = logging.getLogger(__name__)

DAMAGED_FILES = Table(
    "damaged_files",
    "PDFs that could not be decoded, with the decoder's reason",
    "bronze",
)
BRONZE_PAGES = Table("bronze_pages", "The text of every non-blank page", "bronze")
SILVER_CHUNKS = Table(
    "silver_chunks", "Overlapping windows of words, which never cross a page", "silver"
)
GOLD_EMBEDDINGS = Table(
    "gold_embeddings", "Every chunk with its unit-length vector", "gold"
)
WORD_VECTORS = Table(
    "word_vectors", "The vectors of the encoder that was learnt from the chunks", "gold"
)
PAGE_COLUMNS = ("filename", "page_number", "total_pages", "raw_text")
PREVIEW_COLUMNS = ("chunk_id", "filename", "page_number", "word_count")


def damaged_files(raw_pages: DataFrame) -> DataFrame:
    """Return the files that `extract_pages` failed to decode."""
    return raw_pages.filter(col("error").isNotNull()).select(
        "filename", "size_bytes", "error"
    )


def load_pages(
    store: Store,
    landing: Landing,
    decoder: Decoder = decode_plain_pdf,
    keep_bibliographies: bool = True,
) -> DataFrame:
    """Write non-blank PDF pages with a single ingestion timestamp. Damaged files are recorded and skipped."""
    with cached(extract_pages(scan_documents(landing), decoder)) as raw_pages:
        n_damaged = store.write(
            DAMAGED_FILES, repartition_for_write(damaged_files(raw_pages))
        ).count()
        if n_damaged:
            log.warning(
                "%d files are damaged; see %s.%s.",
                n_damaged,
                store.namespace,
                DAMAGED_FILES.name,
            )
        pages = raw_pages.select(*PAGE_COLUMNS)
        if not keep_bibliographies:
            pages = trim_bibliography(pages).drop("was_cut")
        return store.write(
            BRONZE_PAGES,
            add_ingestion_time(repartition_for_write(clean_pages(pages)), as_text=True),
        )


def write_chunks(
    store: Store, pages: DataFrame, shape: ChunkShape = ChunkShape()
) -> DataFrame:
    """Chunk the pages and write the result to the silver table."""
    return store.write(SILVER_CHUNKS, chunk_pages(spread(pages), shape))


def build_chunk_layers(
    store: Store,
    landing: Landing,
    decoder: Decoder = decode_plain_pdf,
    shape: ChunkShape = ChunkShape(),
) -> DataFrame:
    """Rebuild the page and chunk tables from a directory of PDFs, and return the chunks."""
    return write_chunks(store, load_pages(store, landing, decoder), shape)


def _write_embeddings(store: Store, chunks: DataFrame, encoder: Encoder) -> DataFrame:
    embeddings = store.write(
        GOLD_EMBEDDINGS, embed_text(chunks, encoder), encoder=encoder.name
    )
    for (dimension,) in embeddings.select(size("embedding")).take(1):
        print(
            f"The embeddings have {dimension} dimensions and come from {encoder.name}."
        )
    preview(embeddings, PREVIEW_COLUMNS).show(truncate=False)
    return embeddings


def build_embeddings(store: Store, encoder: Encoder = HASHING_ENCODER) -> DataFrame:
    """Embed the silver chunks, write them to gold with the encoder name, and print the dimension and a preview."""
    return _write_embeddings(store, store.read(SILVER_CHUNKS), encoder)


def migrate_embeddings(store: Store, encoder: Encoder) -> DataFrame:
    """Re-embed the gold table with another encoder. The old vectors remain in place until the write completes."""
    return _write_embeddings(store, store.read(GOLD_EMBEDDINGS), encoder)


def validate_encoder(store: Store, table: Table, encoder: Encoder) -> None:
    """Raise ValueError if the table's vectors came from a different encoder, even if the dimensions match."""
    recorded_name = store.note(table).get("encoder", encoder.name)
    if recorded_name != encoder.name:
        raise ValueError(
            f"The vectors of {store.namespace}.{table.name} come from {recorded_name}, not {encoder.name}."
        )


def train_encoder(store: Store) -> Encoder:
    """Train word vectors on the silver chunks, and save them so that queries can be encoded with the same model."""
    model = train_word_vectors(store.read(SILVER_CHUNKS))
    store.write(WORD_VECTORS, model.to_frame(store.spark))
    return model.encoder()


def load_encoder(store: Store) -> Encoder:
    """Load the encoder saved by `train_encoder`."""
    return WordVectors.from_frame(store.read(WORD_VECTORS)).encoder()


def embed_papers(
    store: Store,
    landing: Landing,
    decoder: Decoder = decode_plain_pdf,
    encoder: Encoder = HASHING_ENCODER,
    shape: ChunkShape = ChunkShape(),
) -> list[str]:
    """Build the page, chunk and embedding tables, excluding bibliographies, and return the names of the tables built.

    A rerun with the same `store.run_id` resumes after the last stage that completed with the same options.
    """
    extract = partial(
        load_pages, landing=landing, decoder=decoder, keep_bibliographies=False
    )
    stages = [
        Stage(
            BRONZE_PAGES,
            extract,
            (landing.path, getattr(decoder, "__qualname__", decoder)),
        ),
        Stage(
            SILVER_CHUNKS,
            lambda target: write_chunks(target, target.read(BRONZE_PAGES), shape),
            shape,
        ),
        Stage(
            GOLD_EMBEDDINGS, partial(build_embeddings, encoder=encoder), encoder.name
        ),
    ]
    return resume(store, stages)
