"""Passage retrieval for text questions using vector, keyword or hybrid search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct

from smeltwork.operators.encoders import HASHING_ENCODER, Encoder, embed_text
from smeltwork.operators.keyword_search import keyword_top_k
from smeltwork.operators.scoring import cosine
from smeltwork.operators.search import Search
from smeltwork.plans.documents.layers import GOLD_EMBEDDINGS, validate_encoder
from smeltwork.plans.retrieval.passages import HITS
from smeltwork.sources.store import Store

RRF_WINDOW_SIZE = 50
# Added to each rank before taking its reciprocal, so a single top rank does not outweigh agreement between rankings.
RRF_RANK_CONSTANT = 60


def retrieve_passages(
    questions: DataFrame,
    chunks: DataFrame,
    encoder: Encoder = HASHING_ENCODER,
    k: int = HITS,
    carry: tuple[str, ...] = ("chunk_text",),
) -> DataFrame:
    """Embed each `question_text` and return its top `k` chunks by cosine similarity.

    Chunks are also embedded if they have no `embedding` column. Existing embeddings must come from the same encoder.
    """
    if "embedding" not in chunks.columns:
        chunks = embed_text(chunks, encoder, element_type="double")
    embedded_questions = embed_text(
        questions, encoder, "question_text", element_type="double"
    )
    return Search("question_id", carry=carry, scorer=cosine(dim=None)).top_k(
        embedded_questions, chunks, k
    )


def search_stored_embeddings(
    store: Store,
    questions: DataFrame,
    encoder: Encoder = HASHING_ENCODER,
    k: int = HITS,
) -> DataFrame:
    """Run `retrieve_passages` on the stored embedding table. Fails unless the table was built with `encoder`."""
    validate_encoder(store, GOLD_EMBEDDINGS, encoder)
    return retrieve_passages(questions, store.read(GOLD_EMBEDDINGS), encoder, k)


def collect_hit_lists(hits: DataFrame, output_col: str) -> DataFrame:
    """Return one row per question, with its chunk IDs in rank order in `output_col`."""
    sorted_hits = sort_array(collect_list(struct("hit_rank", "chunk_id")))
    return hits.groupBy("question_id").agg(sorted_hits["chunk_id"].alias(output_col))


def hybrid_search(
    questions: DataFrame,
    chunks: DataFrame,
    encoder: Encoder = HASHING_ENCODER,
    k: int = HITS,
) -> DataFrame:
    """Return each question's top `k` chunks by reciprocal rank fusion (RRF) of its vector and keyword rankings."""
    rank_cols = ["vector_rank", "keyword_rank"]
    vector_hits = retrieve_passages(
        questions, chunks, encoder, RRF_WINDOW_SIZE, carry=()
    )
    keyword_hits = keyword_top_k(questions, chunks, RRF_WINDOW_SIZE)
    rrf_score = sum(
        coalesce(1 / (RRF_RANK_CONSTANT + col(name)), lit(0.0)) for name in rank_cols
    )
    fused = (
        vector_hits.withColumnRenamed("hit_rank", "vector_rank")
        .unionByName(
            keyword_hits.withColumnRenamed("hit_rank", "keyword_rank"),
            allowMissingColumns=True,
        )
        .groupBy("question_id", "chunk_id")
        .agg(*(F.max(name).alias(name) for name in rank_cols))
        .withColumn("score", F.round(rrf_score, 9))
    )
    return Search("question_id").ranked(fused, k)
