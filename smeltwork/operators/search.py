"""Batch top-k similarity search over a corpus, without materializing a cross join.

Scores exist only as in-memory matrices within tasks. Each task emits per-query candidates from its
block of the corpus. Small query sets are broadcast, which avoids shuffling the corpus. Otherwise,
both sides are partitioned into tiles whose size is bounded regardless of key skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltwork.operators.batches import Batch
from smeltwork.operators.partitioning import (
    explode_salts,
    hash_salt,
    make_salt_count_transform,
    top_k_per_group,
)
from smeltwork.operators.scoring import (
    COSINE,
    APPROX_SCORE_TOLERANCE,
    Scorer,
    CandidateSelector,
    select_top_k,
    select_top_k_distinct,
    select_within_budget,
)
from smeltwork.operators.vectors import SCORE_SCALE, to_fixed_point
from smeltwork.session import BROADCAST_BYTES, TILE_ROWS

MAX_BUFFERED_SCORES = 1 << 20
# Maximum rows that a scan scores at once, regardless of the session's Arrow batch size.
MAX_BLOCK_ROWS = 4096
# When searching within keys, small groups are scored together in runs of about this many rows.
ROWS_PER_RUN = 256
# Blocks with at least this many rows are prefiltered by approximate score before exact scoring.
MIN_PREFILTER_ROWS = 2048
BUDGET_FAN_IN = 64
MAX_TILE_TASKS = 20_000


@dataclass(frozen=True)
class Search:
    """A configured corpus search. Hits are sorted by `score` (six decimals) descending, then `item_key` ascending.

    `carry` lists additional corpus columns to include in the hits. If `within` is set, each query is
    scored only against rows with the same value in that column. If `count_from` is set, candidates include
    an `n_reaching` column whose per-query sum is the total number of rows with at least that score.
    """

    query_key: str
    item_key: str = "chunk_id"
    carry: tuple[str, ...] = ()
    within: str | None = None
    scorer: Scorer = COSINE
    count_from: float | None = None

    def order(self) -> list[Column]:
        """Return the sort expressions for ranking a query's hits."""
        return [desc("score"), asc(self.item_key)]

    def ranked(self, hits: DataFrame, k: int) -> DataFrame:
        """Return the top `k` hits per query, with a 1-based `hit_rank`."""
        top_hits = top_k_per_group(
            hits.drop("hit_rank"), [self.query_key], self.order(), k, "hit_rank"
        )
        return top_hits.select(
            self.query_key,
            "hit_rank",
            *top_hits.drop(self.query_key, "hit_rank").columns,
        )

    def top_k(self, queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
        """Return the exact top `k` corpus rows per query."""
        return self.ranked(self.shortlists(queries, corpus, select_top_k(k)), k)

    def top_k_distinct(
        self, queries: DataFrame, corpus: DataFrame, column: str, k: int
    ) -> DataFrame:
        """Return the best row for each of a query's top `k` distinct values of a `carry` column."""
        hits = self.shortlists(queries, corpus, select_top_k_distinct(column, k))
        return self.ranked(
            top_k_per_group(
                hits, [self.query_key, column], self.order(), 1, "hit_rank"
            ),
            k,
        )

    def top_within(
        self, queries: DataFrame, corpus: DataFrame, column: str, budget: int
    ) -> DataFrame:
        """Return each query's top rows while `so_far`, the running total of a `carry` column, is within `budget`."""

        def running_window(*partition_cols: Column | str) -> WindowSpec:
            return (
                Window.partitionBy(*partition_cols)
                .orderBy(*self.order())
                .rowsBetween(Window.unboundedPreceding, 0)
            )

        # Spark cannot push a running-total filter below a shuffle, so prune candidates in salted groups first.
        salt = pmod(F.hash(self.item_key), BUDGET_FAN_IN)
        query_window = running_window(self.query_key)
        return (
            self.shortlists(queries, corpus, select_within_budget(column, budget))
            .withColumn(
                "so_far", F.sum(column).over(running_window(self.query_key, salt))
            )
            .where(col("so_far") - col(column) <= budget)
            .withColumns(
                {
                    "so_far": F.sum(column).over(query_window),
                    "hit_rank": row_number().over(query_window),
                }
            )
            .where(col("so_far") <= budget)
        )

    def shortlists(
        self, queries: DataFrame, corpus: DataFrame, selector: CandidateSelector
    ) -> DataFrame:
        """Return the unranked candidates selected from each corpus block. Materialize expensive `queries` first."""
        spark = corpus.sparkSession
        queries, corpus = self.pruned(queries, corpus)
        schema = self._hit_schema(queries, corpus)
        local_queries = queries.limit(TILE_ROWS.of(spark) + 1).toArrow()
        if len(local_queries) > TILE_ROWS.of(
            spark
        ) or local_queries.nbytes > BROADCAST_BYTES.of(spark):
            return self._in_tiles(queries, corpus, selector, schema)
        queries_bc = spark.sparkContext.broadcast(local_queries.combine_chunks())
        if self.within:
            query_groups = spark.createDataFrame(
                local_queries.group_by(self.within).aggregate([])
            )
            corpus = corpus.join(broadcast(query_groups), self.within, "left_semi")

        def score_partition(batches: Iterable[Batch]) -> Iterator[Batch]:
            for batch in batches:
                for offset in range(0, len(batch), MAX_BLOCK_ROWS):
                    yield from self._hits(
                        queries_bc.value,
                        pa.table(batch.slice(offset, MAX_BLOCK_ROWS)),
                        selector,
                    )

        return corpus.mapInArrow(score_partition, schema)

    def pruned(
        self, queries: DataFrame, corpus: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Select only the required columns from both sides, since Spark cannot prune columns through Arrow UDFs."""
        join_keys = [self.within] if self.within else []
        return (
            queries.select(
                *dict.fromkeys([self.query_key, *join_keys, *self.scorer.query_columns])
            ),
            corpus.select(
                *dict.fromkeys(
                    [
                        self.item_key,
                        *join_keys,
                        *self.carry,
                        *self.scorer.corpus_columns,
                    ]
                )
            ),
        )

    def _hit_schema(self, queries: DataFrame, corpus: DataFrame) -> StructType:
        fields = [
            queries.schema[self.query_key],
            *(corpus.schema[name] for name in (self.item_key, *self.carry)),
        ]
        schema = StructType(fields).toNullable().add("score", "double")
        return schema if self.count_from is None else schema.add("n_reaching", "long")

    def _in_tiles(
        self,
        queries: DataFrame,
        corpus: DataFrame,
        selector: CandidateSelector,
        schema: StructType,
    ) -> DataFrame:
        """Hash keys into half-tile bins, salt both sides of oversized bins, and score every pair of slices per bin."""
        tile_rows = TILE_ROWS.of(corpus.sparkSession)
        arrow_schema = to_arrow_schema(schema)
        n_bins = math.ceil(2 * max(corpus.count(), queries.count(), 1) / tile_rows)
        key_bin = pmod(xxhash64(self.within), n_bins) if self.within else lit(0)
        # Scoring cost is quadratic in tile size, so Spark must not coalesce these partitions by byte size.
        tile_keys = ["_bin", "_query", "_corpus"]
        n_partitions = min(n_bins, MAX_TILE_TASKS)
        queries = queries.withColumn("_bin", key_bin)
        corpus = corpus.withColumn("_bin", key_bin)
        with_query_slices = make_salt_count_transform(
            queries, ["_bin"], tile_rows, "_query_slices"
        )
        with_corpus_slices = make_salt_count_transform(
            corpus, ["_bin"], tile_rows, "_corpus_slices"
        )

        def group_by_tile(
            df: DataFrame, key: str, salt_col: str, other_salt_col: str
        ) -> GroupedData:
            return (
                with_corpus_slices(with_query_slices(df))
                .withColumn(salt_col, hash_salt(f"{salt_col}_slices", [key]))
                .withColumn(other_salt_col, explode_salts(f"{other_salt_col}_slices"))
                .drop("_query_slices", "_corpus_slices")
                .repartition(n_partitions, *tile_keys)
                .groupBy(*tile_keys)
            )

        def score_tile(tile_queries: pa.Table, block: pa.Table) -> pa.Table:
            hits = self._hits(
                tile_queries.combine_chunks(), block.combine_chunks(), selector
            )
            return pa.Table.from_batches(
                [batch.cast(arrow_schema) for batch in hits], arrow_schema
            )

        query_tiles = group_by_tile(queries, self.query_key, "_query", "_corpus")
        return query_tiles.cogroup(
            group_by_tile(corpus, self.item_key, "_corpus", "_query")
        ).applyInArrow(score_tile, schema)

    def _runs(
        self, queries: pa.Table, block: pa.Table
    ) -> Iterator[tuple[pa.Table, pa.Table]]:
        """Yield matching query and corpus slices, split at key boundaries, with a shared key encoding in `_code`."""
        keys = queries[self.within].drop_null().unique()
        keys = keys.filter(pc.is_in(keys, block[self.within]))

        def encode_and_sort(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
            codes = pc.index_in(table[self.within], keys)
            table = table.append_column("_code", codes).take(
                pc.sort_indices(codes)[: len(codes) - codes.null_count]
            )
            return table, np.asarray(table["_code"])

        (queries, query_codes), (block, block_codes) = encode_and_sort(
            queries
        ), encode_and_sort(block)
        run_starts = np.unique(
            np.searchsorted(block_codes, block_codes[::ROWS_PER_RUN])
        )
        for start, end in pairwise([*run_starts, len(block_codes)]):
            query_start, query_end = np.searchsorted(
                query_codes, [block_codes[start], block_codes[end - 1] + 1]
            )
            yield queries[query_start:query_end], block[start:end]

    def _hits(
        self, queries: pa.Table, block: pa.Table, selector: CandidateSelector
    ) -> Iterator[Batch]:
        """Score a corpus block against memory-bounded batches of queries and yield the selected candidates."""
        if not len(queries) or not len(block):
            return
        for run_queries, rows in (
            self._runs(queries, block) if self.within else [(queries, block)]
        ):
            use_prefilter = (
                self.scorer.prepare_rough is not None
                and len(rows) >= MIN_PREFILTER_ROWS
            )
            score_fn = (
                self.scorer.prepare_rough(rows)
                if use_prefilter
                else self.scorer.prepare(rows)
            )
            for batch in run_queries.to_batches(
                max(MAX_BUFFERED_SCORES // len(rows), 1)
            ):
                if not use_prefilter:
                    yield from self._shortlisted(batch, rows, score_fn(batch), selector)
                elif candidates := self._contenders(
                    batch, rows, score_fn(batch), selector
                ):
                    yield from self._shortlisted(
                        batch,
                        candidates,
                        self.scorer.prepare(candidates)(batch),
                        selector,
                    )

    def _matching(
        self, queries: Batch, rows: pa.Table, scores: np.ndarray
    ) -> np.ndarray:
        """Mask scores in place with -inf for pairs that do not match (NaN) or have different `within` keys."""
        if self.within:
            scores[
                np.not_equal.outer(
                    np.asarray(queries["_code"]), np.asarray(rows["_code"])
                )
            ] = np.nan
        return np.fmax(scores, -np.inf, out=scores)

    def _contenders(
        self,
        queries: Batch,
        rows: pa.Table,
        approx_scores: np.ndarray,
        selector: CandidateSelector,
    ) -> pa.Table:
        """Return the rows to score exactly: those whose approximate score is near or above any query's cutoff."""
        approx_scores = self._matching(queries, rows, approx_scores)
        count_threshold = np.inf if self.count_from is None else self.count_from
        cutoffs = approx_scores.min(
            axis=1,
            keepdims=True,
            where=selector(approx_scores, rows),
            initial=count_threshold,
        )
        return rows.filter(
            (approx_scores > cutoffs - 2 * APPROX_SCORE_TOLERANCE).any(axis=0)
        )

    def _shortlisted(
        self,
        queries: Batch,
        rows: pa.Table,
        scores: np.ndarray,
        selector: CandidateSelector,
    ) -> list[Batch]:
        """Select candidates by exact score and return them as batches of hits."""
        fixed_scores = to_fixed_point(self._matching(queries, rows, scores))
        # The key-rank penalty is less than one fixed-point unit, so it only breaks ties.
        sort_keys = fixed_scores - np.asarray(
            pc.rank(rows[self.item_key], "ascending")
        ) / (len(rows) + 1)
        query_indices, row_indices = np.nonzero(
            selector(sort_keys, rows) & (sort_keys > -np.inf)
        )
        hits = rows.select([self.item_key, *self.carry]).take(row_indices)
        hits = hits.add_column(
            0, self.query_key, queries[self.query_key].take(query_indices)
        )
        hits = hits.append_column(
            "score", [fixed_scores[query_indices, row_indices] / SCORE_SCALE]
        )
        if self.count_from is not None:
            match_counts = np.count_nonzero(
                fixed_scores >= round(self.count_from * SCORE_SCALE), axis=1
            )
            is_first_of_query = np.diff(query_indices, prepend=-1) > 0
            hits = hits.append_column(
                "n_reaching", [match_counts[query_indices] * is_first_of_query]
            )
        return hits.to_batches()
