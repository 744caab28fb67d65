"""BM25 ranking of chunks for text questions.

The first pass computes each term's document frequency. The second scores chunks within their partitions.
Postings are never shuffled, so a term that appears in every chunk does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, log1p, sort_array, struct

from smeltwork.operators.batches import Batch, with_batch_columns
from smeltwork.operators.scoring import Scorer
from smeltwork.operators.search import Search
from smeltwork.operators.terms import build_postings, compute_term_statistics

# BM25 parameters for term frequency saturation (K1) and length normalization (B).
K1, B = 1.2, 0.75


def bm25(mean_length: float) -> Scorer:
    """Create a BM25 scorer over `chunk_text` for queries with arrays of distinct `terms` and their `weights`."""

    def prepare(block: pa.Table) -> Callable[[Batch], np.ndarray]:
        terms, term_ids, rows, term_freqs = build_postings(
            block["chunk_text"].combine_chunks()
        )
        chunk_lengths = np.bincount(rows, term_freqs)[rows]
        tf_weights = (
            (K1 + 1)
            * term_freqs
            / (term_freqs + K1 * (1 - B + B * chunk_lengths / mean_length))
        )
        offsets = np.searchsorted(term_ids, np.arange(len(terms) + 1))

        def score(queries: Batch) -> np.ndarray:
            scores = np.zeros((len(queries), len(block)))
            query_indices = np.repeat(
                np.arange(len(queries)), queries["terms"].value_lengths()
            )
            query_term_ids = pc.index_in(queries["terms"].flatten(), terms).to_pylist()
            for query_idx, term_id, weight in zip(
                query_indices, query_term_ids, queries["weights"].flatten().to_pylist()
            ):
                if term_id is not None:
                    posting_range = slice(offsets[term_id], offsets[term_id + 1])
                    scores[query_idx, rows[posting_range]] += (
                        weight * tf_weights[posting_range]
                    )
            return np.where(scores > 0, scores, np.nan)

        return score

    return Scorer(prepare, ("terms", "weights"), ("chunk_text",))


def _extract_query_terms(batch: Batch) -> list[pa.Array]:
    postings = build_postings(batch["question_text"])
    question_order = np.argsort(postings.rows)
    offsets = np.searchsorted(postings.rows[question_order], np.arange(len(batch) + 1))
    return [
        pa.ListArray.from_arrays(
            offsets, postings.terms.take(postings.codes[question_order])
        )
    ]


def keyword_top_k(questions: DataFrame, chunks: DataFrame, k: int) -> DataFrame:
    """For each `question_id`, return the top `k` chunks whose `chunk_text` shares a term with its `question_text`.

    `chunks` is read twice, so materialize it first.
    """
    corpus_stats = compute_term_statistics(chunks, "chunk_text")
    idf = log1p((corpus_stats.n_texts - col("n_texts") + 0.5) / (col("n_texts") + 0.5))
    queries = (
        with_batch_columns(
            questions.select("question_id", "question_text"),
            _extract_query_terms,
            "terms array<string>",
        )
        .select("question_id", explode("terms").alias("term"))
        .join(corpus_stats.terms, "term")
        .groupBy("question_id")
        .agg(
            sort_array(collect_list(struct("term", idf.alias("weight")))).alias("asked")
        )
        .select(
            "question_id",
            col("asked.term").alias("terms"),
            col("asked.weight").alias("weights"),
        )
    )
    mean_length = corpus_stats.n_occurrences / max(corpus_stats.n_texts, 1)
    return Search("question_id", scorer=bm25(mean_length)).top_k(queries, chunks, k)
