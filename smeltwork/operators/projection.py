"""Single-pass PCA of unit vectors, computed from the sum of their outer products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smeltwork.functions.vectors import EMBEDDING_DIM
from smeltwork.operators.batches import (
    Batch,
    from_matrix,
    to_matrix,
    with_batch_columns,
)
from smeltwork.operators.folding import add_up, summarize_table
from smeltwork.operators.vectors import unit_embeddings


@dataclass(frozen=True)
class PCAProjection:
    """A PCA model of unit vectors: their `mean` and orthonormal `directions`, sorted by descending variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, k: int, dim: int = EMBEDDING_DIM) -> PCAProjection:
        """Fit the top `k` principal components on all valid embeddings."""

        def sum_moments(vectors: np.ndarray) -> np.ndarray:
            return np.r_[
                len(vectors), vectors.sum(axis=0), (vectors.T @ vectors).ravel()
            ]

        sums = summarize_table(
            df.select("embedding"), unit_embeddings, sum_moments, add_up
        )
        if sums is None:
            return cls(np.zeros(dim), np.eye(k, dim))
        mean, second_moments = np.split(sums[1:] / sums[0], [dim])
        directions = np.linalg.eigh(
            second_moments.reshape(dim, dim) - np.outer(mean, mean)
        ).eigenvectors.T[::-1][:k]
        # Eigenvector signs are arbitrary. Make the largest-magnitude loading positive for reproducible results.
        dominant_loadings = directions[
            np.arange(len(directions)), np.abs(directions).argmax(axis=1)
        ]
        return cls(mean, directions * np.sign(dominant_loadings)[:, None])

    @classmethod
    def from_frame(cls, df: DataFrame) -> PCAProjection:
        """Load a projection serialized by `to_frame`."""
        vectors = to_matrix(df.toArrow().sort_by("component")["vector"])
        return cls(vectors[0], vectors[1:])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per `vector`, with the mean as `component` 0 and the directions numbered from 1."""
        vectors = np.vstack([self.mean, self.directions])
        return spark.createDataFrame(
            pa.table(
                {"component": np.arange(len(vectors)), "vector": from_matrix(vectors)}
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace valid embeddings with their PCA coordinates in `reduced`.

        Also adds `kept` and `lost`, the squared norms of the projection and of its residual.
        """

        def project(batch: Batch) -> list:
            centred = unit_embeddings(batch) - self.mean
            reduced = centred @ self.directions.T
            sq_norm = np.square(reduced).sum(axis=1)
            return [
                from_matrix(reduced.astype(np.float32)),
                sq_norm,
                np.maximum(np.square(centred).sum(axis=1) - sq_norm, 0),
            ]

        return with_batch_columns(
            df,
            project,
            "reduced array<float>, kept double, lost double",
            drop=["embedding"],
        )
