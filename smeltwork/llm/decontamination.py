"""Detect benchmark contamination in training documents using suffix arrays.

Each task indexes its documents shard by shard, and every suffix of every benchmark item is binary-searched in every
shard. The corpus is never shuffled. Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z
lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from smeltwork.llm.arrays import (
    run_start_mask,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from smeltwork.llm.frames import BLOCK_BYTES, document_key, settle, make_text_udf
from smeltwork.llm.suffix_sorting import suffix_array
from smeltwork.llm.words import ALPHANUMERIC, TokenizedTexts
from smeltwork.operators.partitioning import split_by_hash

WINDOW_WORDS = 10
# Approximate size of the benchmark text sent to tasks per pass. Larger benchmarks take multiple passes.
PASS_BYTES = 8 << 20
_MATCHES = "array<struct<start: long, words: long, item_id: long>>"


@dataclass(frozen=True)
class _BenchmarkItems:
    """Benchmark items encoded as a flat array of `vocabulary` indices, with the suffixes long enough to match."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    suffixes: np.ndarray
    item_of: np.ndarray
    ends: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkItems:
        words = TokenizedTexts.of(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        windows = words.counts.clip(1, window)
        suffixes = concat_ranges(words.bounds[:-1], words.counts - windows + 1)
        ids = items["item_id"].combine_chunks()
        item_idx = offsets_to_parent_indices(words.bounds)
        return cls(
            ids,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            suffixes,
            item_idx,
            words.bounds[1:],
            windows,
        )


class _SuffixArrayShard:
    """A word-level suffix array over a shard of documents. Symbol 0 is the end-of-document sentinel."""

    def __init__(self, words: TokenizedTexts) -> None:
        encoded = words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.symbols = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.suffixes = suffix_array(self.symbols)

    def first_from(
        self, symbol: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each suffix array range for the first suffix whose symbol at `depth` is at least `symbol`."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.suffixes[mid] + depth] < symbol[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        return low

    def search(self, items: _BenchmarkItems) -> Iterator[np.ndarray]:
        """Yield (item, low, high, length) rows for suffix array ranges that match at least a full window of an item."""
        symbol_map = (
            pc.index_in(items.vocabulary, self.vocabulary).fill_null(-2).to_numpy() + 1
        )
        start, depth = items.suffixes, 0
        low = np.zeros_like(start)
        high = np.full_like(start, len(self.suffixes))
        while len(start):
            symbol = symbol_map[items.words[start + depth]]
            item = items.item_of[start]
            low = self.first_from(symbol, depth, low, high)
            high = self.first_from(symbol + 1, depth, low, high)
            depth += 1
            is_match = (low < high) & (depth >= items.windows[item])
            yield np.unique(
                np.column_stack([item, low, high, np.full_like(start, depth)])[
                    is_match
                ],
                axis=0,
            )
            is_active = (low < high) & (start + depth < items.ends[item])
            # Stop extending a match whose only occurrence is already covered by the item's previous suffix.
            first = self.suffixes.take(low, mode="clip")
            last = self.suffixes[high - 1]
            prev_symbol = symbol_map[items.words[start - 1]]
            is_unique_interior = (
                is_match
                & (first == last)
                & (start > 0)
                & (items.item_of[start - 1] == item)
            )
            is_active &= ~(
                is_unique_interior & (self.symbols[first - 1] == prev_symbol)
            )
            start = start[is_active]
            low = low[is_active]
            high = high[is_active]

    def longest_matches(
        self, items: _BenchmarkItems
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item, start and length of each match not contained in another match of the same item."""
        item, low, high, depth = np.concatenate(
            [np.zeros((0, 4), np.int64), *self.search(items)]
        ).T
        # Offset each item's ranges into its own segment of one axis, where longer matches overwrite shorter ones.
        stride = len(self.suffixes) + 1
        boundaries, inverse = np.unique(
            item * stride + np.array([low, high]), return_inverse=True
        )
        longest = np.zeros(len(boundaries), dtype=np.int64)
        for first, last, words in zip(*inverse.reshape(2, -1).tolist(), depth.tolist()):
            longest[first:last] = words
        matched = np.flatnonzero(longest)
        sizes = boundaries[matched + 1] - boundaries[matched]
        item, rank = np.divmod(concat_ranges(boundaries[matched], sizes), stride)
        order = np.lexsort((self.suffixes[rank], item))
        item = item[order]
        start = self.suffixes[rank[order]]
        words = np.repeat(longest[matched], sizes)[order]
        is_maximal = run_start_mask(
            np.maximum.accumulate(item * stride + start + words)
        )
        return item[is_maximal], start[is_maximal], words[is_maximal]


def _search_block(texts: pa.Array, items: _BenchmarkItems) -> pa.Array:
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    shard = _SuffixArrayShard(words)
    item, start, length = shard.longest_matches(items)
    order = np.argsort(start)
    row = np.searchsorted(shard.bounds, start[order], side="right") - 1
    matches = to_struct_array(
        start=start[order] - shard.bounds[row],
        words=length[order],
        item_id=items.ids.take(item[order]),
    )
    return to_struct_array(
        n_words=words.counts, matches=to_list_array(matches, row, len(texts))
    )


def _match_benchmark_items(items: DataFrame, window: int) -> Column:
    """Return a struct column of each text's `n_words` and its `matches` against the items of one pass.

    The target shard size is at least the size of the items being searched for.
    """
    table = items.toArrow()
    search = partial(_search_block, items=_BenchmarkItems.of(table, window))
    return make_text_udf(
        search,
        f"struct<n_words: long, matches: {_MATCHES}>",
        max(BLOCK_BYTES, table.nbytes),
    )("text")


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, pass_bytes: int
) -> DataFrame:
    """Return each document as a `row` struct, along with its `n_words` and `matches`."""
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    n_bytes = items.select(F.sum(octet_length("text") + 16)).first()[0] or 1
    first, *rest = split_by_hash(
        items.withColumn("lot", xxhash64("*")), "lot", math.ceil(n_bytes / pass_bytes)
    )
    rows = docs.select(
        struct("*").alias("row"),
        document_key().alias("key"),
        _match_benchmark_items(first, window).alias("found"),
    )
    if not rest:
        return rows.select("row", "found.*")
    passes = [
        docs.select(
            document_key().alias("key"),
            _match_benchmark_items(part, window).alias("found"),
        )
        for part in rest
    ]
    match_dfs = [
        settle(df.select("key", explode("found.matches").alias("match")))
        for df in passes
    ]
    extra_matches = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("key")
        .agg(collect_set("match").alias("more"))
    )
    matches = concat("found.matches", coalesce("more", array().cast(_MATCHES)))
    return rows.join(extra_matches, "key", "left").select(
        "row", "found.n_words", matches.alias("matches")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Find passages of benchmark items (`item_id`, `text`) that appear verbatim in documents.

    A match must span at least `window` words; shorter items must match in full. For each row of `docs`, returns:

    - `doc_id` and `n_words`;
    - `matches`: the maximal matches, sorted by word offset (`start`), length (`words`) and `item_id`;
    - `longest_match`: the length of the longest match;
    - `n_hit`: the number of words covered by any match;
    - `item_ids`: the distinct IDs of the matching items, in ascending order.

    Null or empty texts have no words, and such items match nothing. Benchmark items are deduplicated, while duplicate
    documents each produce a row. Null IDs are preserved, other columns are ignored, and an empty benchmark produces
    no matches.
    """
    matches_df = _with_matches(
        docs.select("doc_id", "text"), benchmark, window, pass_bytes
    )
    initial_coverage = struct(
        lit(0).cast("long").alias("words"), lit(0).cast("long").alias("end")
    )

    def add_coverage(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match.words)
        return struct(
            (acc.words + end - greatest(acc.end, match.start)).alias("words"),
            end.alias("end"),
        )

    return matches_df.select(
        "row.doc_id", "n_words", sort_array("matches").alias("matches")
    ).withColumns(
        {
            "longest_match": coalesce(array_max("matches.words"), lit(0)),
            "n_hit": aggregate("matches", initial_coverage, add_coverage).words,
            "item_ids": sort_array(array_distinct("matches.item_id")),
        }
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a match, preserving all columns."""
    return (
        _with_matches(docs, benchmark, window, PASS_BYTES)
        .filter(size("matches") == 0)
        .select("row.*")
    )
