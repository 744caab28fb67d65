"""K-means over unit vectors that produces the same clusters regardless of partitioning."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from smeltwork.functions.draws import DEFAULT_SEED
from smeltwork.operators.batches import Batch, from_matrix, with_batch_columns
from smeltwork.operators.folding import summarize_table
from smeltwork.operators.vectors import pick_rows, unit_embeddings

SEED_ROWS_PER_CLUSTER = 512
SEED_ITERATIONS = 25
# K-means has converged when at most this fraction of the vectors would change cluster.
CONVERGENCE_FRACTION = 0.01
MAX_PASSES = 100
# Vectors within this squared distance are treated as duplicates.
DUPLICATE_DISTANCE = 1e-12


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre."""
    return np.argmax(vectors @ centres.T - np.square(centres).sum(axis=1) / 2, axis=1)


def cluster_sums(
    vectors: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the vectors in each of `k` clusters."""
    counts = np.bincount(labels, minlength=k)
    clusters = np.split(
        vectors[np.argsort(labels, kind="stable")], counts.cumsum()[:-1]
    )
    return np.array([cluster.sum(axis=0) for cluster in clusters]), counts


def seed_centres(
    sample: np.ndarray, k: int, iterations: int = SEED_ITERATIONS
) -> np.ndarray:
    """Fit up to `k` centres on an in-memory sample, reseeding empty clusters with the farthest vectors."""
    centres = sample[np.random.default_rng(DEFAULT_SEED).permutation(len(sample))[:k]]
    labels = None
    for _ in range(iterations):
        prev_labels = labels
        labels = nearest_centre(sample, centres)
        if np.array_equal(prev_labels, labels):
            break
        sums, counts = cluster_sums(sample, labels, len(centres))
        means = (sums[counts > 0] / counts[counts > 0, None]).astype(sample.dtype)
        if len(means) < k:
            distances = np.square(sample - centres[labels]).sum(axis=1)
            farthest = np.argsort(-distances, kind="stable")[: k - len(means)]
            means = np.vstack(
                [means, sample[farthest[distances[farthest] > DUPLICATE_DISTANCE]]]
            )
            labels = None
        centres = means
    return centres


@dataclass(frozen=True)
class KMeansClusters:
    """A fitted k-means model. Vectors are assigned to the nearest of `anchors`; `centres` are exact cluster means."""

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """L2-normalize valid embeddings, and append their cluster ID (`cell`) and `sq_distance` to its centre."""

        def assign_clusters(batch: Batch) -> list:
            vectors = unit_embeddings(batch)
            labels = nearest_centre(vectors, self.anchors)
            distances = np.square(vectors - self.centres[labels]).sum(axis=1)
            return [labels, distances, from_matrix(vectors.astype(np.float32))]

        return with_batch_columns(
            df, assign_clusters, "cell int, sq_distance double, embedding array<float>"
        )


def _compute_cluster_stats(
    df: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> list[np.ndarray]:
    """Compute cluster sums and sizes, the reassignment count, and the vector farthest from its centre in one pass."""
    k, dim = centres.shape

    def reduce(vectors: np.ndarray) -> np.ndarray:
        labels = nearest_centre(vectors, centres)
        sums, counts = cluster_sums(vectors, labels, k)
        n_reassigned = np.count_nonzero(labels != nearest_centre(vectors, prev_centres))
        distances = np.square(vectors - centres[labels]).sum(axis=1)
        return np.r_[
            sums.ravel(),
            counts,
            n_reassigned,
            distances.max(),
            vectors[distances.argmax()],
        ]

    def merge(summaries: np.ndarray) -> np.ndarray:
        totals, farthest = np.hsplit(summaries, [-dim - 1])
        return np.r_[totals.sum(axis=0), farthest[farthest[:, 0].argmax()]]

    summary = summarize_table(df.select("embedding"), unit_embeddings, reduce, merge)
    return np.split(summary, np.cumsum([k * dim, k, 1, 1]))


def kmeans(df: DataFrame, key: str, k: int) -> KMeansClusters:
    """Group valid embeddings into `k` non-empty clusters, or one per distinct vector if there are fewer than `k`.

    Centres are initialized on a bounded sample, so only a few full passes are needed.
    """
    n_rows = df.count()
    if not n_rows:
        return KMeansClusters(np.zeros((0, 0)), np.zeros((0, 0)))
    sample = pick_rows(
        df.select(key, "embedding"), key, k * SEED_ROWS_PER_CLUSTER, n_rows
    )
    prev_centres = None
    centres = seed_centres(unit_embeddings(sample.toArrow()), k)
    for _ in range(MAX_PASSES):
        sums, counts, n_reassigned, max_distance, farthest = _compute_cluster_stats(
            df, centres, centres if prev_centres is None else prev_centres
        )
        if prev_centres is not None and n_reassigned <= CONVERGENCE_FRACTION * n_rows:
            return KMeansClusters(prev_centres, centres)
        non_empty = counts > 0
        prev_centres = centres[non_empty]
        centres = sums.reshape(centres.shape)[non_empty] / counts[non_empty, None]
        if len(centres) < k and max_distance > DUPLICATE_DISTANCE:
            prev_centres = None
            centres = np.vstack([centres, farthest])
    raise RuntimeError(f"The cells had not settled after {MAX_PASSES} passes.")
