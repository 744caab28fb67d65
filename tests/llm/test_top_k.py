import math

import numpy as np
import pytest

from smeltwork.llm.top_k import exact_top_k, quantize
from tests.compare import rows
from tests.llm.corpora import with_clashing_columns


def vectors(spark, pairs):
    return spark.createDataFrame(pairs, "vec_id long, vector array<long>")


def brute_force_top_k(queries, corpus, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in corpus
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("largest", [2, 50_000, 10**9])
def test_tiled_top_k_with_tree_merge_matches_brute_force(spark, beyond_limits, largest):
    random_vectors = (
        np.random.default_rng(0).integers(-largest, largest, (100, 4)).tolist()
    )
    corpus = list(
        enumerate(
            random_vectors + [random_vectors[0]] * 50 + [[], [1], [0, 0, 0, 0, 7]]
        )
    )
    result_df = exact_top_k(
        vectors(spark, corpus[::3]), vectors(spark, corpus), k=5, fan_in=2
    )
    assert rows(result_df) == list(brute_force_top_k(corpus[::3], corpus, 5))


def test_invalid_rows_are_skipped_and_scores_saturate_on_overflow(spark):
    df = vectors(
        spark,
        [
            (1, [2**62]),
            (1, [2**62]),
            (2, [4]),
            (2, [-4]),
            (3, None),
            (4, [None]),
            (None, [9]),
        ],
    )
    df = with_clashing_columns(df)
    assert rows(exact_top_k(df, df)) == [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)]
    assert rows(exact_top_k(df.filter("vec_id = 2"), df, skip_own=False), "vec_id") == [
        (1,),
        (2,),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        exact_top_k(single_df, empty_df).collect()
        == exact_top_k(empty_df, single_df).collect()
        == exact_top_k(single_df, single_df).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001, 0.999], [1.0, math.nan], [-math.inf], [None], None]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [128, -1, 255],
        None,
        None,
        None,
        None,
    ]
