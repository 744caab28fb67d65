"""Batched vector operations on a DataFrame's `embedding` column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from smeltwork.functions.draws import RandomStreams
from smeltwork.functions.vectors import EMBEDDING_DIM, is_usable_vector, vector_status
from smeltwork.operators.batches import (
    Batch,
    from_matrix,
    to_matrix,
    normalize_rows,
    with_batch_columns,
)
from smeltwork.operators.folding import add_up, summarize_by_key

# Scores are compared and reported to six decimal places.
SCORE_SCALE = 1e6
# A mean of unit vectors is treated as zero if no element exceeds this in absolute value.
ZERO_MEAN_TOLERANCE = 1e-14


def filter_valid_embeddings(df: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Keep rows whose embedding is a nonzero vector of `dim` finite elements."""
    return df.filter(is_usable_vector(col("embedding"), dim))


def unit_embeddings(batch: Batch | pa.Table) -> np.ndarray:
    """Return a batch's L2-normalized embeddings. All embeddings must be valid."""
    return normalize_rows(to_matrix(batch["embedding"]))


def directions(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix of L2-normalized vectors, with NaN in the rows of null, zero or invalid vectors."""
    sizes = np.asarray(pc.list_value_length(vectors).fill_null(0))
    values = np.asarray(pc.list_flatten(vectors))
    has_dim = sizes == dim
    matrix = np.full((len(vectors), dim), np.nan)
    matrix[has_dim] = (
        values if has_dim.all() else values[np.repeat(has_dim, sizes)]
    ).reshape(-1, dim)
    with np.errstate(invalid="ignore"):
        matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def to_fixed_point(scores: np.ndarray) -> np.ndarray:
    """Convert scores to fixed-point millionths, rounding half away from zero to match SQL."""
    scaled = scores * SCORE_SCALE
    scaled += np.copysign(0.5, scaled)
    return np.trunc(scaled, out=scaled)


def normalize(df: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Normalize embeddings of any dimension to float32 unit vectors, and add `dim`, `status` and `norm` columns.

    Zero vectors stay zero. Missing or invalid vectors become null.
    """

    def normalize_batch(batch: Batch) -> list[pa.Array]:
        vectors = batch["embedding"]
        sizes = np.asarray(pc.list_value_length(vectors).fill_null(0))
        values = np.asarray(vectors.flatten(), dtype=np.float64)
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        norms = np.sqrt(np.bincount(row_indices, values * values, len(sizes)))
        normalized = (values / np.where(norms > 0, norms, 1)[row_indices]).astype(
            np.float32
        )
        offsets = np.r_[0, sizes.cumsum()].astype(np.int32)
        is_null = vectors.is_null()
        return [
            pa.array(norms, mask=np.asarray(is_null)),
            pa.ListArray.from_arrays(offsets, normalized, mask=is_null),
        ]

    vector = col("embedding")
    status_df = df.withColumns(
        {"dim": array_size(vector), "status": vector_status(vector, dim)}
    )
    cleaned_df = status_df.withColumn(
        "embedding", when(col("status") != "invalid", vector)
    )
    return with_batch_columns(
        cleaned_df, normalize_batch, "norm double, embedding array<float>"
    )


def compute_cosine_similarity(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Replace two columns of valid vectors with `score`, their cosine similarity rounded to six decimals."""

    def score_batch(batch: Batch) -> list[np.ndarray]:
        products = np.einsum(
            "ij,ij->i",
            normalize_rows(to_matrix(batch[left])),
            normalize_rows(to_matrix(batch[right])),
        )
        return [to_fixed_point(products) / SCORE_SCALE]

    return with_batch_columns(pairs, score_batch, "score double", drop=[left, right])


def compute_centroids(df: DataFrame, key: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Return the mean of each key's valid, normalized vectors as `embedding`. Keys with a zero mean are dropped."""

    def compute_means(batch: Batch) -> list:
        means = to_matrix(batch["summary"]) / batch["n"].to_numpy()[:, None]
        return [from_matrix(means), np.abs(means).max(axis=1) > ZERO_MEAN_TOLERANCE]

    sums = summarize_by_key(
        filter_valid_embeddings(df, dim).select(key, "embedding"),
        [key],
        unit_embeddings,
        add_up,
        add_up,
    )
    means = with_batch_columns(
        sums,
        compute_means,
        "embedding array<double>, has_direction boolean",
        drop=["summary"],
    )
    return means.filter("has_direction").select(key, "embedding")


def pick_rows(df: DataFrame, key: str, sample_size: int, total_rows: int) -> DataFrame:
    """Sample about `sample_size` rows (never more), deterministically by key, for model initialization or tuning."""
    random_value = RandomStreams([key]).uniform("pick")
    return (
        df.filter(random_value < 1.25 * sample_size / max(total_rows, 1))
        .orderBy(random_value)
        .limit(sample_size)
    )
