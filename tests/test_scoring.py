"""Tests for blockwise corpus scoring."""

import tracemalloc

import numpy as np
import pyarrow as pa

from smeltwork.operators.batches import from_matrix, normalize_rows
from smeltwork.operators.scoring import COSINE, Scorer
from smeltwork.operators.search import Search
from tests.compare import rows


def test_approximate_scoring_avoids_float64_copy_of_block():
    vectors = np.random.default_rng(0).normal(size=(10_000, 384))
    block, queries = (
        pa.table({"embedding": from_matrix(matrix)})
        for matrix in (vectors, vectors[:3])
    )
    tracemalloc.start()
    approx_scorer = COSINE.prepare_rough(block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = normalize_rows(vectors[:3]) @ normalize_rows(vectors).T
    np.testing.assert_allclose(approx_scorer(queries), expected, atol=1e-5)
    np.testing.assert_allclose(COSINE.prepare(block)(queries), expected, atol=1e-14)
    assert peak_bytes < vectors.nbytes


def test_scan_scores_large_batch_in_blocks(spark):
    def prepare(block):
        if len(block) > 4096:
            raise ValueError(f"a block of {len(block)} rows")
        return lambda queries: np.tile(
            np.asarray(block["id"]) % 3000 / 3000, (len(queries), 1)
        )

    search = Search("question_id", "id", scorer=Scorer(prepare, (), ()))
    hits = search.top_k(
        spark.range(1).toDF("question_id"), spark.range(10_000, numPartitions=1), 4
    )
    assert rows(hits, "hit_rank", "id") == [(1, 2999), (2, 5999), (3, 8999), (4, 2998)]
