"""Retrieval jobs over the tables in a data directory. Jobs that write tables use a new scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_intersect, coalesce, col, size

from smeltwork.operators.chunking import chunk_pages
from smeltwork.operators.encoders import hashing_encoder
from smeltwork.operators.keyword_search import keyword_top_k
from smeltwork.operators.partitioning import materialize
from smeltwork.operators.vectors import normalize
from smeltwork.plans.documents.layers import build_embeddings, migrate_embeddings
from smeltwork.plans.documents.queries import read_pages, populate_chunk_table
from smeltwork.plans.retrieval import feedback, index, text_search
from smeltwork.sources.store import Store
from smeltwork.sources.tables import read_table

# Hold out one in every N labels as the test set.
HOLD_OUT_EVERY = 5


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def _read_chunk_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_vectors")


def _read_document_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_table(spark, data_dir, "document_questions").dropDuplicates(["ask_id"])
    )


def _build_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_pages(read_pages(spark, data_dir))


def _materialize_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_build_chunks(spark, data_dir).select("chunk_id", "chunk_text"))


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw embeddings to float32 unit vectors and report their dimension and validation status."""
    return normalize(
        _read_chunk_vectors(spark, data_dir).select("chunk_id", "embedding")
    )


def question_to_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed page chunks and questions with the same encoder and return each question's top five chunks with text."""
    return text_search.retrieve_passages(
        _read_questions(spark, data_dir), _build_chunks(spark, data_dir)
    )


def embeddings_encoder_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the embedding table to a new encoder and compare each question's hits before and after."""
    store = populate_chunk_table(Store.scratch(spark), data_dir)
    questions = _read_questions(spark, data_dir)
    build_embeddings(store)
    old_hits = materialize(
        text_search.collect_hit_lists(
            text_search.search_stored_embeddings(store, questions), "old_hits"
        )
    )
    new_encoder = hashing_encoder(algorithm="sha256")
    migrate_embeddings(store, new_encoder)
    new_hits = text_search.collect_hit_lists(
        text_search.search_stored_embeddings(store, questions, new_encoder), "new_hits"
    )
    joined = (
        questions.select("question_id")
        .join(old_hits, "question_id", "left")
        .join(new_hits, "question_id", "left")
    )
    hit_lists = joined.withColumns(
        {name: coalesce(name, array()) for name in ("old_hits", "new_hits")}
    )
    return hit_lists.withColumn(
        "n_shared", size(array_intersect("old_hits", "new_hits"))
    )


def hybrid_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five passages per question using hybrid vector and keyword search."""
    return text_search.hybrid_search(
        _read_questions(spark, data_dir), _materialize_chunks(spark, data_dir)
    )


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each question's vector similarity ranking over the passages that have relevance labels."""
    labels = read_table(spark, data_dir, "relevance_labels")
    return feedback.evaluate_ranking(
        labels, _read_questions(spark, data_dir), _read_chunk_vectors(spark, data_dir)
    )


def relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a relevance model on 80% of the labels and predict probabilities for the held-out 20%."""
    store = Store.scratch(spark)
    labels = read_table(spark, data_dir, "relevance_labels").dropna(subset="relevant")
    examples = materialize(
        feedback.with_cosine_scores(
            labels,
            _read_questions(spark, data_dir),
            _read_chunk_vectors(spark, data_dir),
        )
    )
    is_held_out = col("label_id") % HOLD_OUT_EVERY == 0
    feedback.train_relevance(store, examples.filter(~is_held_out))
    return feedback.predict_relevance(store, examples.filter(is_held_out)).select(
        "label_id",
        "question_id",
        "chunk_id",
        "relevant",
        col("score").alias("cosine"),
        "probability",
    )


def vector_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the chunk vectors into a 16-cell IVF index and store them by cell."""
    return index.build_ivf_index(
        Store.scratch(spark), _read_chunk_vectors(spark, data_dir)
    ).select("chunk_id", "cell", "sq_distance")


def reduce_vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a projection from 384 to 32 dimensions and report the information loss per chunk."""
    store = Store.scratch(spark)
    vectors = _read_chunk_vectors(spark, data_dir).select("chunk_id", "embedding")
    index.fit_projection(store, vectors)
    return index.project(store, vectors).withColumns(
        {name: F.round(name, 6) for name in ("kept", "lost")}
    )
