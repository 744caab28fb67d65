"""What a search task does with one block of the corpus: score it for some queries, and shortlist the best rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltwork.functions.vectors import EMBEDDING_DIM
from smeltwork.operators.batches import Batch
from smeltwork.operators.vectors import directions

# Takes a block of the corpus. What it returns gives some queries' scores against it, with NaN for no match.
Prepare = Callable[[pa.Table], Callable[[Batch], np.ndarray]]
# Given a matrix that orders a block's rows for each query, greatest first, marks those that may be in the result.
Shortlist = Callable[[np.ndarray, pa.Table], np.ndarray]

# More than single precision can lose in a cosine of up to 4,096 dimensions.
ROUGH_ERROR = 5e-4
# Vectors are scaled this many at a time, so that no second copy of a whole block is made.
VECTORS_PER_SCALING = 512


class Scorer(NamedTuple):
    """A measure of how well rows match queries, and the columns that it reads on either side.

    `prepare_rough`, if given, is a cheaper `prepare` whose scores are off by well under `ROUGH_ERROR`.
    """

    prepare: Prepare
    query_columns: tuple[str, ...]
    corpus_columns: tuple[str, ...]
    prepare_rough: Prepare | None = None


def cosine(dim: int | None = EMBEDDING_DIM) -> Scorer:
    """Score by the cosine of the two `embedding` columns. Vectors that are not usable match nothing.

    Without `dim`, all vectors must come from one encoder, whatever its dimension.
    """

    def prepare(precision: type, block: pa.Table) -> Callable[[Batch], np.ndarray]:
        def unit(side: pa.Table | Batch) -> np.ndarray:
            vectors = side["embedding"]
            matrix = np.empty((len(vectors), dim or len(vectors[0])), precision)
            for first in range(0, len(vectors), VECTORS_PER_SCALING):
                some = slice(first, first + VECTORS_PER_SCALING)
                matrix[some] = directions(vectors[some], matrix.shape[1])
            return matrix

        corpus = unit(block)

        def score(queries: Batch) -> np.ndarray:
            asked = unit(queries)
            if asked.shape[1] != corpus.shape[1]:
                raise ValueError(
                    "The queries and the corpus come from encoders of different dimensions."
                )
            return asked @ corpus.T

        return score

    return Scorer(
        partial(prepare, np.float64),
        ("embedding",),
        ("embedding",),
        partial(prepare, np.float32),
    )


COSINE = cosine()


def _kth_greatest(order: np.ndarray, k: int) -> np.ndarray:
    place = max(order.shape[1] - k, 0)
    return np.partition(order, place, axis=1)[:, [place]]


def best(k: int) -> Shortlist:
    """Each query's `k` best rows."""
    return lambda order, _: order >= _kth_greatest(order, k)


def best_distinct(column: str, k: int) -> Shortlist:
    """Each query's `k` best rows among those that are the best of their value of `column`."""

    def mark(order: np.ndarray, block: pa.Table) -> np.ndarray:
        codes = np.asarray(pc.index_in(block[column], block[column].unique()))
        together = np.argsort(codes)
        starts = np.flatnonzero(np.diff(codes[together], prepend=-1))
        leaders = np.maximum.reduceat(order[:, together], starts, axis=1)
        return (order == leaders[:, codes]) & (order >= _kth_greatest(leaders, k))

    return mark


def best_within(column: str, budget: int) -> Shortlist:
    """Each query's best rows while their `column` sums to at most `budget`, and the first that does not fit."""

    def mark(order: np.ndarray, block: pa.Table) -> np.ndarray:
        costs = np.asarray(block[column], dtype=np.int64)
        most = min(
            np.searchsorted(np.sort(costs).cumsum(), budget, side="right") + 1,
            len(costs),
        )
        leading = np.argpartition(-order, most - 1, axis=1)[:, :most]
        leading = np.take_along_axis(
            leading, np.argsort(-np.take_along_axis(order, leading, 1), axis=1), 1
        )
        marks = np.zeros(order.shape, dtype=bool)
        np.put_along_axis(
            marks,
            leading,
            costs[leading].cumsum(axis=1) - costs[leading] <= budget,
            axis=1,
        )
        return marks

    return mark
