"""Approximate nearest neighbour search for when an all-pairs comparison of queries and corpus is too expensive.

The corpus is clustered into the cells of an inverted file (IVF) index, and each query is scored exactly against
the rows of its nearest cells only. The number of cells grows with the corpus, and the probe count is tuned
on the data: it is the smallest that reaches the target recall against an exact search of a few sample queries.
Small cells share a bucket (`shelf`), and a query is sent once to each bucket, with the cells to probe there.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, transform

from smeltwork.operators.batches import (
    Batch,
    from_matrix,
    pack_rows,
    row_groups,
    with_batch_columns,
)
from smeltwork.operators.clustering import cluster_sums, nearest_centre, seed_centres
from smeltwork.operators.folding import add_up, summarize_table
from smeltwork.operators.partitioning import materialize
from smeltwork.operators.reports import union_all
from smeltwork.operators.scoring import Scorer
from smeltwork.operators.search import MAX_BUFFERED_SCORES, Search
from smeltwork.operators.vectors import pick_rows, unit_embeddings
from smeltwork.session import TILE_ROWS

log = logging.getLogger(__name__)

TARGET_RECALL = 0.95
TUNING_QUERIES = 256
MAX_MEAN_CELL_ROWS = 4096
MAX_CENTRES_PER_LEVEL = 2048
TRAINING_ROWS_PER_CENTRE = 32
TRAINING_ITERATIONS = 8
REFINING_PASSES = 2


def _compute_residuals(vectors: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    residuals = vectors.astype(np.float32)
    for centres in levels:
        residuals = residuals - centres[nearest_centre(residuals, centres)]
    return residuals


def _refine_centres(
    corpus: DataFrame, levels: list[np.ndarray], centres: np.ndarray
) -> np.ndarray:
    """Update the next level's centres with one k-means iteration over the full corpus, dropping empty clusters."""

    def reduce(vectors: np.ndarray) -> np.ndarray:
        residuals = _compute_residuals(vectors, levels)
        return np.column_stack(
            cluster_sums(
                residuals.astype(np.float64),
                nearest_centre(residuals, centres),
                len(centres),
            )
        ).ravel()

    totals = summarize_table(
        corpus.select("embedding"), unit_embeddings, reduce, add_up
    ).reshape(len(centres), -1)
    totals = totals[totals[:, -1] > 0]
    return (totals[:, :-1] / totals[:, -1:]).astype(np.float32)


@dataclass(frozen=True)
class Codebook:
    """A residual quantizer: each level encodes the residuals of earlier levels. A cell is one centre per level.

    Two levels that fit in a few megabytes can therefore address millions of cells.
    """

    levels: list[np.ndarray]

    @classmethod
    def train(cls, corpus: DataFrame, key: str, n_rows: int) -> Codebook:
        """Train a codebook sized for `n_rows`, initializing on a bounded sample and refining on the full corpus."""
        n_cells = max(math.sqrt(n_rows), n_rows / MAX_MEAN_CELL_ROWS, 2)
        n_levels = math.ceil(math.log(n_cells, MAX_CENTRES_PER_LEVEL))
        n_centres = math.ceil(n_cells ** (1 / n_levels))
        sample = pick_rows(
            corpus.select(key, "embedding"),
            key,
            n_centres * TRAINING_ROWS_PER_CENTRE,
            n_rows,
        )
        sample = unit_embeddings(sample.toArrow())
        levels = []
        for _ in range(n_levels):
            centres = seed_centres(
                _compute_residuals(sample, levels), n_centres, TRAINING_ITERATIONS
            )
            for _ in range(REFINING_PASSES):
                centres = _refine_centres(corpus, levels, centres)
            levels.append(centres)
        return cls(levels)

    @property
    def size(self) -> int:
        """The number of cells."""
        return math.prod(map(len, self.levels))

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the IDs of up to `n_probes` cells near each unit vector."""
        beam_width = min(n_probes, self.size // len(self.levels[-1]))
        batch_size = max(
            MAX_BUFFERED_SCORES // (beam_width * max(self.levels[-1].shape)), 1
        )
        batches = np.split(
            vectors.astype(np.float32), range(batch_size, len(vectors), batch_size)
        )
        return np.vstack([self._descend(batch, n_probes) for batch in batches])

    def _descend(self, vectors: np.ndarray, beam_width: int) -> np.ndarray:
        """Run a beam search that keeps the best `beam_width` candidates per vector at each level."""
        row_idx = np.arange(len(vectors))[:, None]
        cells = np.zeros((len(vectors), 1), dtype=np.int64)
        residuals = vectors[:, None]
        for centres in self.levels:
            dots = np.tensordot(residuals, centres.T, 1)
            distances = (
                np.square(residuals).sum(axis=2, keepdims=True)
                - 2 * dots
                + np.square(centres).sum(axis=1)
            )
            distances = distances.reshape(len(vectors), -1)
            n_best = min(beam_width, distances.shape[1])
            beam_idx, centre_idx = np.divmod(
                np.argpartition(distances, n_best - 1, axis=1)[:, :n_best], len(centres)
            )
            cells = cells[row_idx, beam_idx] * len(centres) + centre_idx
            if centres is not self.levels[-1]:
                residuals = residuals[row_idx, beam_idx] - centres[centre_idx]
        return cells

    def index(self, corpus: DataFrame, key: str, k: int) -> DataFrame:
        """Assign each row a `cell`. Lower keys win ties, so each batch keeps only the first `k` copies of a vector."""

        def assign_cells(batch: Batch) -> list[np.ndarray]:
            vectors = unit_embeddings(batch)
            vector_ids = np.asarray(pack_rows(vectors).dictionary_encode().indices)
            order = np.lexsort(
                (np.asarray(pc.rank(batch[key], "ascending")), vector_ids)
            )
            duplicate_rank = np.empty_like(order)
            duplicate_rank[order] = np.arange(len(order)) - np.searchsorted(
                vector_ids[order], vector_ids[order]
            )
            return [self.nearest_cells(vectors, 1)[:, 0], duplicate_rank < k]

        return (
            with_batch_columns(corpus, assign_cells, "cell bigint, _may_hit boolean")
            .filter("_may_hit")
            .drop("_may_hit")
        )

    def route(self, queries: DataFrame, n_probes: int, shelves: int) -> DataFrame:
        """Replicate each query to every `shelf` holding any of its `n_probes` nearest cells, listed in `cells`."""

        def find_probe_cells(batch: Batch) -> list[pa.Array]:
            return [from_matrix(self.nearest_cells(unit_embeddings(batch), n_probes))]

        routes = materialize(
            with_batch_columns(queries, find_probe_cells, "cells array<bigint>")
        )
        replicas = routes.withColumn(
            "shelf", explode(array_distinct(transform("cells", lambda c: c % shelves)))
        )
        return replicas.withColumn(
            "cells", F.filter("cells", lambda cell: cell % shelves == col("shelf"))
        )


def _prepare_probe_scorer(block: pa.Table) -> Callable[[Batch], np.ndarray]:
    """Return a function that computes each query's cosine similarity to the rows in its probed cells only."""
    vectors = unit_embeddings(block)
    cell_groups = list(row_groups(block.combine_chunks().to_batches()[0], ["cell"]))

    def score(queries: Batch) -> np.ndarray:
        query_vectors = unit_embeddings(queries)
        scores = np.full((len(queries), len(block)), np.nan)
        query_idx = np.asarray(pc.list_parent_indices(queries["cells"]))
        cells = np.asarray(queries["cells"].flatten())
        for (cell,), rows in cell_groups:
            cell_queries = query_idx[cells == cell]
            scores[np.ix_(cell_queries, rows)] = (
                query_vectors[cell_queries] @ vectors[rows].T
            )
        return scores

    return score


def _tune_probe_count(
    search: Search,
    codebook: Codebook,
    queries: DataFrame,
    index: DataFrame,
    k: int,
    recall: float,
) -> int:
    sample = pick_rows(
        queries, search.query_key, TUNING_QUERIES, queries.count()
    ).toArrow()
    exact_hits = (
        replace(search, carry=("cell",))
        .top_k(index.sparkSession.createDataFrame(sample), index, k)
        .toArrow()
    )
    position_by_key = {
        key: position
        for position, key in enumerate(sample[search.query_key].to_pylist())
    }
    query_idx = [
        position_by_key[key] for key in exact_hits[search.query_key].to_pylist()
    ]
    n_probes = 1
    while query_idx and n_probes < codebook.size:
        probed_cells = codebook.nearest_cells(unit_embeddings(sample), n_probes)[
            query_idx
        ]
        if (probed_cells == np.asarray(exact_hits["cell"])[:, None]).any(
            axis=1
        ).mean() >= recall:
            break
        n_probes = math.ceil(n_probes * 1.25)
    return n_probes


def approximate_top_k(
    search: Search,
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each query's approximate top `k` hits with exact cosine similarities, at roughly the given `recall`.

    Both inputs must contain only valid embeddings and are read several times, so materialize expensive ones. A query
    whose cells contain too few rows is retried with more probes until it has `k` hits.
    """
    queries, corpus = search.pruned(queries, corpus)
    n_rows = corpus.count()
    if n_rows <= k:
        return search.top_k(queries, corpus, k)

    codebook = Codebook.train(corpus, search.item_key, n_rows)
    n_buckets = min(
        math.ceil(2 * n_rows / TILE_ROWS.of(corpus.sparkSession)), codebook.size
    )
    index = materialize(codebook.index(corpus, search.item_key, k)).withColumn(
        "shelf", col("cell") % n_buckets
    )
    n_probes = _tune_probe_count(search, codebook, queries, index, k, recall)
    log.info(
        "Each query visits %d of %d cells.", min(n_probes, codebook.size), codebook.size
    )
    scorer = Scorer(
        _prepare_probe_scorer, ("embedding", "cells"), ("embedding", "cell")
    )
    probe_search = replace(search, within="shelf", scorer=scorer)
    results = []
    while True:
        hits = materialize(
            probe_search.top_k(codebook.route(queries, n_probes, n_buckets), index, k)
        )
        completed = hits.filter(col("hit_rank") == k).select(search.query_key)
        if n_probes >= codebook.size or completed.count() == queries.count():
            return union_all([hits, *results])
        results.append(hits.join(completed, search.query_key, "left_semi"))
        queries = materialize(queries.join(completed, search.query_key, "left_anti"))
        n_probes = 4 * n_probes
