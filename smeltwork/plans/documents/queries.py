"""Document jobs that run against the tables in a data directory. Jobs that write tables use a new scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltwork.operators import pages
from smeltwork.operators.chunking import chunk_documents
from smeltwork.operators.cleaning import INGESTION_TIME
from smeltwork.operators.encoders import pretrained_encoder
from smeltwork.operators.partitioning import spread
from smeltwork.plans.documents import audits, layers
from smeltwork.plans.documents.revisions import RevisableEmbeddings
from smeltwork.sources.landing import Landing, unpack_archive
from smeltwork.sources.store import Store
from smeltwork.sources.tables import read_table

SENTENCE_MODEL_SETTING = "spark.smeltwork.sentenceModel"


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted pages, partitioned for parallel text processing."""
    return spread(read_table(spark, data_dir, "pdf_pages"))


def land_papers(store: Store, data_dir: str) -> Landing:
    """Unpack the archived papers into a landing directory in the store."""
    return unpack_archive(
        read_table(store.spark, data_dir, "pdf_files"),
        "filename",
        "file_bytes",
        store.folder("papers"),
    )


def populate_chunk_table(store: Store, data_dir: str) -> Store:
    """Chunk the extracted pages into the silver table and return the store."""
    layers.write_chunks(store, read_table(store.spark, data_dir, "pdf_pages"))
    return store


def pdf_to_bronze_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every PDF into a table with one row per non-blank page."""
    store = Store.scratch(spark)
    return layers.load_pages(store, land_papers(store, data_dir)).drop(INGESTION_TIME)


def pdf_to_silver_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze page table and then the silver chunk table from the PDFs."""
    store = Store.scratch(spark)
    return layers.build_chunk_layers(store, land_papers(store, data_dir)).drop(
        INGESTION_TIME
    )


def silver_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split extracted pages into 150-word chunks with a 30-word overlap, and write them to the silver table."""
    return populate_chunk_table(Store.scratch(spark), data_dir).read(
        layers.SILVER_CHUNKS
    )


def gold_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk as a unit vector with the hashing encoder, and write the result to the gold table."""
    return layers.build_embeddings(populate_chunk_table(Store.scratch(spark), data_dir))


def corpus_trained_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an encoder on the corpus, and write each chunk with its unit-length embedding."""
    store = populate_chunk_table(Store.scratch(spark), data_dir)
    return layers.build_embeddings(store, layers.train_encoder(store))


def sentence_model_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each chunk with its embedding from the pretrained model set in `spark.smeltwork.sentenceModel`.

    Raises LookupError if the setting is empty, since the library does not bundle model weights.
    """
    model = spark.conf.get(SENTENCE_MODEL_SETTING, None)
    if not model:
        raise LookupError(
            f"Set {SENTENCE_MODEL_SETTING} to an ONNX file or a sentence-transformers model."
        )
    return layers.build_embeddings(
        populate_chunk_table(Store.scratch(spark), data_dir), pretrained_encoder(model)
    )


def pdf_to_embeddings_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable PDF-to-embeddings pipeline, excluding bibliographies."""
    store = Store.scratch(spark)
    layers.embed_papers(store, land_papers(store, data_dir))
    return store.read(layers.GOLD_EMBEDDINGS).select(
        "chunk_id", "filename", "page_number", "chunk_text", "embedding"
    )


def pdf_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are skipped, are damaged or have no text, so that none is dropped silently."""
    return audits.audit_files(read_table(spark, data_dir, "pdf_files"))


def trim_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's bibliography from its pages."""
    trimmed_pages = pages.clean_pages(
        pages.trim_bibliography(read_pages(spark, data_dir))
    )
    return trimmed_pages.select(*layers.PAGE_COLUMNS, "char_count", "was_cut")


def document_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document page, word and chunk counts for each layer."""
    return audits.compute_layer_counts(read_pages(spark, data_dir))


def chunk_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chunk sizes and overlaps by the number of chunks and words they would send to the encoder."""
    return audits.sweep_chunk_shapes(read_pages(spark, data_dir))


def cross_page_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk each document as a single text, so that chunks can span page boundaries."""
    return chunk_documents(read_pages(spark, data_dir))


def embeddings_upsert_revised_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial embeddings, then upsert the revised pages, encoding only new or changed chunks."""
    table = RevisableEmbeddings(Store.scratch(spark))
    table.load(read_table(spark, data_dir, "pdf_pages"))
    table.revise(read_table(spark, data_dir, "page_revisions"))
    return table.read().select("chunk_id", "chunk_text", "embedding", "change_kind")
