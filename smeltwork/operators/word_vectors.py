"""A text encoder trained on the corpus using latent semantic analysis (LSA).

Feature hashing maps every term, however rare, to one of a fixed number of buckets (`slots`), so no vocabulary is
needed. Buckets that occur in similar passages get similar vectors. The vectors come from the top singular vectors of
the passage-by-bucket matrix, computed by subspace iteration. Each iteration is a single pass in which every task
multiplies its own passages, and only partial sums of bounded size are exchanged.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smeltwork.functions.draws import DEFAULT_SEED
from smeltwork.operators.batches import Batch, from_matrix, to_matrix, normalize_rows
from smeltwork.operators.encoders import Encoder
from smeltwork.operators.folding import add_up, summarize_table
from smeltwork.operators.terms import build_postings

NUM_HASH_BUCKETS = 1 << 16
DIMENSIONS = 64
ITERATIONS = 3
# Iterating with extra dimensions speeds up convergence of the retained components.
OVERSAMPLING_DIMENSIONS = 16
# A batch this small uses few enough buckets that its submatrix is cheap to store as a dense array.
TEXTS_PER_BATCH = 32


def _iter_term_frequencies(
    texts: Sequence[str], buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per mini-batch, the indices into `buckets` of its terms and their square-root frequencies in each text.

    A punctuation-only text is treated as a single term.
    """
    postings = build_postings(pa.array(texts, pa.string()))
    punct_rows = [
        row
        for row in np.setdiff1d(np.arange(len(texts)), postings.rows)
        if (texts[row] or "").strip()
    ]
    terms = [*postings.terms.to_pylist(), *(texts[row].strip() for row in punct_rows)]
    bucket_to_index = np.full(NUM_HASH_BUCKETS, -1)
    bucket_to_index[buckets] = np.arange(len(buckets))
    feature_indices = bucket_to_index[
        [zlib.crc32(term.encode()) % NUM_HASH_BUCKETS for term in terms]
    ]
    feature_indices = np.r_[
        feature_indices[postings.codes], feature_indices[len(postings.terms) :]
    ]
    rows = np.r_[postings.rows, punct_rows].astype(np.int64)
    counts = np.r_[postings.counts, np.ones(len(punct_rows))]
    known_entries = np.flatnonzero(feature_indices >= 0)
    known_entries = known_entries[np.argsort(rows[known_entries])]
    offsets = np.arange(0, len(texts), TEXTS_PER_BATCH)
    for offset, entries in zip(
        offsets,
        np.split(known_entries, np.searchsorted(rows[known_entries], offsets[1:])),
    ):
        active_indices, columns = np.unique(
            feature_indices[entries], return_inverse=True
        )
        weights = np.zeros(
            (min(TEXTS_PER_BATCH, len(texts) - offset), len(active_indices))
        )
        np.add.at(weights, (rows[entries] - offset, columns), np.sqrt(counts[entries]))
        yield active_indices, weights


@dataclass(frozen=True)
class WordVectors:
    """A trained LSA model, with one row of `vectors` for each hash bucket seen in the corpus (`slots`)."""

    slots: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_frame(cls, df: DataFrame) -> WordVectors:
        """Load a model from a DataFrame produced by `to_frame`."""
        table = df.toArrow().sort_by("slot")
        return cls(
            table["slot"].to_numpy(),
            to_matrix(table["vector"]) if len(table) else np.zeros((0, DIMENSIONS)),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one (`slot`, `vector`) row per hash bucket."""
        return spark.createDataFrame(
            pa.table({"slot": self.slots, "vector": from_matrix(self.vectors)})
        )

    def encoder(self) -> Encoder:
        """Return an encoder that computes the weighted sum of a text's term vectors, ignoring unseen buckets."""

        def encode(texts: Sequence[str]) -> np.ndarray:
            batches = _iter_term_frequencies(texts, self.slots)
            return np.vstack(
                [
                    weights @ self.vectors[active_indices]
                    for active_indices, weights in batches
                ]
            )

        return Encoder(
            f"learnt:{hashlib.sha256(self.vectors.tobytes()).hexdigest()[:16]}",
            lambda: encode,
        )


def _get_texts(batch: Batch) -> np.ndarray:
    return np.asarray(batch[0])


def _count_document_frequencies(texts: np.ndarray) -> np.ndarray:
    """Return the document frequency of each hash bucket, followed by the total number of texts."""
    counts = np.zeros(NUM_HASH_BUCKETS)
    for active_indices, weights in _iter_term_frequencies(
        texts, np.arange(NUM_HASH_BUCKETS)
    ):
        counts[active_indices] += np.count_nonzero(weights, axis=0)
    return np.append(counts, len(texts))


def _multiply_gram_matrix(
    texts: DataFrame, buckets: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where each row of A is a text's L2-normalized TF-IDF vector."""

    def multiply_batch(batch_texts: np.ndarray) -> np.ndarray:
        product = np.zeros_like(basis)
        for active_indices, weights in _iter_term_frequencies(batch_texts, buckets):
            tfidf = normalize_rows(weights * idf[active_indices])
            product[active_indices] += tfidf.T @ (tfidf @ basis[active_indices])
        return product.ravel()

    return summarize_table(texts, _get_texts, multiply_batch, add_up).reshape(
        basis.shape
    )


def train_word_vectors(
    df: DataFrame,
    column: str = "chunk_text",
    dimensions: int = DIMENSIONS,
    seed: int = DEFAULT_SEED,
) -> WordVectors:
    """Train word vectors on all terms in a text column. Materialize `df` first, as it is scanned several times."""
    texts = df.select(column)
    counts = summarize_table(texts, _get_texts, _count_document_frequencies, add_up)
    buckets = np.flatnonzero([] if counts is None else counts[:-1])
    vectors = np.zeros((len(buckets), dimensions))
    if len(buckets):
        idf = np.log((counts[-1] + 1) / counts[buckets])
        basis = np.random.default_rng(seed).standard_normal(
            (len(buckets), dimensions + OVERSAMPLING_DIMENSIONS)
        )
        for _ in range(ITERATIONS):
            basis, r_factor = np.linalg.qr(
                _multiply_gram_matrix(texts, buckets, idf, basis)
            )
        components = basis @ np.linalg.svd(r_factor).U[:, :dimensions]
        vectors[:, : components.shape[1]] = components * idf[:, None]
    return WordVectors(buckets, vectors)
