"""Exact top-k search by integer inner product.

Queries are partitioned into blocks and vectors into shards. Each tile (a block-shard pair) is scored by matrix
multiplication, and the task emits only the top `k` hits per query. These partial results are merged by tree
aggregation. Nothing is broadcast, and the query-vector cross join is never materialized.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
)

from smeltwork.llm.arrays import to_list_array, concat_ranges, to_struct_array
from smeltwork.llm.frames import settle
from smeltwork.session import TILE_ROWS

MERGE_FAN_IN = 32
# Approximate limit on the number of scores a task holds in memory at once.
_MAX_BUFFERED_SCORES = 1 << 21
_MAX_SCORE = (1 << 63) - 1


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Return null for a null vector or any null or non-finite value."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer vectors to zero-padded matrices, using the fastest dtype that keeps their products exact."""
    sizes = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(int(lengths.max()) for lengths in sizes)
    matrices = [np.zeros((len(column), width), dtype=np.int64) for column in columns]
    for matrix, column, size in zip(matrices, columns, sizes):
        matrix[np.arange(width) < size[:, None]] = pc.list_flatten(column).to_numpy()
    score_bound = width * math.prod(
        max(int(mat.max(initial=0)), -int(mat.min(initial=0))) for mat in matrices
    )
    dtype = (
        np.float32
        if score_bound < 1 << 24
        else np.float64 if score_bound < 1 << 53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _tile_top_k(queries: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Array:
    """Return each query's top `k` hits in one shard as (`cost`, `vec_id`) lists, where `cost` is the negated score."""
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    query_matrix, shard_matrix = _to_padded_matrices(queries["vector"], shard["vector"])
    kth = min(k + skip_own, len(vec_ids)) - 1
    batch_size = max(1, _MAX_BUFFERED_SCORES // len(vec_ids))
    chunks = []
    for offset in range(0, len(query_matrix), batch_size):
        costs = -(query_matrix[offset : offset + batch_size] @ shard_matrix.T)
        if costs.dtype == object:
            costs = costs.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        row, column = np.nonzero(costs <= np.partition(costs, kth, axis=1)[:, [kth]])
        if skip_own:
            not_self = vec_ids[column] != query_ids[offset + row]
            row, column = row[not_self], column[not_self]
        top_k = np.lexsort((costs[row, column], row))[
            concat_ranges(0, np.bincount(row)) < k
        ]
        hits = to_struct_array(
            cost=costs[row[top_k], column[top_k]].astype(np.int64),
            vec_id=vec_ids[column[top_k]],
        )
        chunks.append(to_list_array(hits, row[top_k], len(costs)))
    return pa.concat_arrays(chunks)


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id and materialized, and the number of blocks or shards they need."""
    valid = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    deduped = settle(
        valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.max("vector").alias("vector")
        )
    )
    return deduped, max(
        1, math.ceil(deduped.count() / TILE_ROWS.of(vectors.sparkSession))
    )


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return the `k` vectors with the largest inner product for each query, or all vectors if there are fewer.

    Both inputs need `vec_id` and an integer `vector`, such as the output of `quantize`; other columns are ignored. The
    result has `query_id`, `rank` (1-based), `vec_id` and `score`. Ties are broken by smallest id. With `skip_own`, a
    query never matches the vector with the same id.

    Rows with a null id, vector or component are dropped. For duplicate ids, the lexicographically largest vector is
    kept. Shorter vectors are zero-padded, and scores are clipped to +/-(2**63 - 1). If either input is empty, so is
    the result.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2.")
    (queries, num_blocks), (vectors, num_shards) = _prepare_vectors(
        queries
    ), _prepare_vectors(vectors)

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(bucket_col, pmod(F.hash("vec_id"), num_buckets))
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return pa.table({})
        hits = _tile_top_k(block, shard, k, skip_own)
        return pa.table(
            {"query_id": block["vec_id"], "branch": block["shard"], "hits": hits}
        )

    candidates = (
        assign_tiles(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            assign_tiles(vectors, "shard", num_shards, "block", num_blocks).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(
            search_tile,
            "query_id long, branch int, hits array<struct<cost: long, vec_id: long>>",
        )
    )
    merged_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while num_shards > 1:
        candidates = candidates.groupBy(
            "query_id", floor(col("branch") / fan_in).alias("branch")
        ).agg(merged_hits)
        num_shards = math.ceil(num_shards / fan_in)
    ranked = candidates.select("query_id", posexplode("hits").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.cost AS score"
    )
