"""Exact substring deduplication with a suffix array that is built one bucket at a time.

No executor holds the whole corpus, so suffix bytes must be shuffled to their bucket. Four steps limit that cost:

1. Each suffix gets an *anchor* (a minimizer): the minimum hash of the half-length n-grams in its first `length` bytes.
   Suffixes with equal prefixes share an anchor. So do most adjacent suffixes, which are grouped into a *run*.
2. Runs are sorted by anchor without their bytes. A non-periodic run with a unique anchor has no repeats and is
   filtered out. Identical runs are deduplicated, so only a representative is processed further.
3. The remaining runs are joined with their bytes and split into buckets of bounded size, whose suffixes are sorted with
   a difference cover. Adjacent suffixes in that order that share their first `length` bytes are repeats.
4. An anchor may span many buckets. Its distinct prefixes are then regrouped into runs by a *long anchor*, which covers
   95% of each prefix. That separates most prefixes that contain a common passage in different contexts. Only runs whose
   long anchor may still be shared are compared suffix by suffix, using a digest of each prefix.

All shuffles by anchor use range partitioning to avoid skew: a passage found in every document spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    isnull,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from smeltwork.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    run_start_mask,
    to_list_array,
    sliding_uint64_view,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    to_struct_array,
)
from smeltwork.llm.frames import document_key, iter_row_blocks, settle
from smeltwork.llm.suffix_sorting import sort_bucket
from smeltwork.operators.batches import Batch

MIN_REPEAT_BYTES = 200
BUCKET_BYTES = 1 << 19
_CHUNK_SIZE = 1 << 15
_DIGEST_BYTES = 16


def _sliding_window_reduce(
    values: np.ndarray, unit: int, width: int, combine: Callable
) -> np.ndarray:
    """Reduce values over windows of `unit` positions to values over windows of `width`, by repeated doubling."""
    while unit < width:
        step = min(unit, width - unit)
        values = combine(values[:-step], values[step:])
        unit = unit + step
    return values


def _find_anchor_changes(
    data: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of suffixes whose `gram`-byte anchor differs from the previous suffix's."""
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - length + 1, _CHUNK_SIZE):
        overlap = min(offset, 1)
        hashes = mix64(
            sliding_uint64_view(
                data[offset - overlap : offset + _CHUNK_SIZE + length - 1]
            ).copy()
        )
        gram_hashes = _sliding_window_reduce(
            hashes, 8, gram, lambda left, right: left * GOLDEN_GAMMA ^ right
        )
        min_hashes = _sliding_window_reduce(
            gram_hashes, 1, length - gram + 1, np.minimum
        )
        changes = np.flatnonzero(run_start_mask(min_hashes))[overlap:]
        positions.append(changes + offset - overlap)
        anchors.append(min_hashes[changes])
    return np.concatenate(positions), np.concatenate(anchors).view(np.int64)


def _split_anchor_runs(batches: Iterable[Batch], length: int) -> Iterator[Batch]:
    """Split texts into runs of `suffixes` that share an anchor. `periodic` flags runs that may repeat internally."""
    for block, texts in iter_row_blocks(batches, "text"):
        data, offsets = get_bytes_and_offsets(texts)
        changes, anchors = _find_anchor_changes(data, length, max(8, length // 2))
        splits = np.unique(np.concatenate([changes, offsets]))
        # Only periodic text keeps an anchor for more than `length` bytes. Splitting it produces identical runs.
        part_counts = -(-np.diff(splits) // length)
        splits = np.append(
            np.repeat(splits[:-1], part_counts)
            + length * concat_ranges(0, part_counts),
            len(data),
        )
        rows = np.searchsorted(offsets, splits[:-1], side="right") - 1
        suffixes = np.minimum(splits[1:], offsets[rows + 1] - length + 1) - splits[:-1]
        starts, rows, suffixes = (
            splits[:-1][suffixes > 0],
            rows[suffixes > 0],
            suffixes[suffixes > 0],
        )
        raw, sizes = data.tobytes(), suffixes.tolist()
        contents = [
            raw[start : start + size + length - 1]
            for start, size in zip(starts.tolist(), sizes)
        ]
        # If two prefixes in a run are equal, the bytes where all its prefixes overlap must occur again in the run.
        is_periodic = [
            text.find(text[size - 1 : length], size) >= 0
            for text, size in zip(contents, sizes)
        ]
        yield pa.record_batch(
            {
                "key": block["key"].take(rows),
                "start": pa.array(starts - offsets[rows], pa.int32()),
                "suffixes": pa.array(suffixes, pa.int32()),
                "anchor": anchors[np.searchsorted(changes, starts, side="right") - 1],
                "content": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, contents), np.uint64
                ).view(np.int64),
                "periodic": pa.array(is_periodic, pa.bool_()),
            }
        )


def _unique_anchor_mask(anchors: np.ndarray) -> np.ndarray:
    """Flag the sorted anchors known to be unique. The first and last are excluded, as other batches may share them."""
    is_new_anchor = run_start_mask(anchors)
    is_unique = is_new_anchor & np.append(is_new_anchor[1:], True)
    is_unique[[0, -1]] = False
    return is_unique


def _filter_candidate_runs(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Filter sorted runs to those that may contain a repeat."""
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        content_hashes = batch["content"].to_numpy()
        is_new_content = run_start_mask(anchors, content_hashes)
        is_unique = _unique_anchor_mask(anchors) & ~np.asarray(batch["periodic"])
        has_duplicate = ~(is_new_content & np.append(is_new_content[1:], True))
        flagged = batch.drop_columns(["content", "periodic"]).append_column(
            "copied", pa.array(has_duplicate)
        )
        yield flagged.append_column("leads", pa.array(is_new_content)).filter(
            ~is_unique
        )


def _attach_run_bytes(batches: Iterable[Batch], length: int) -> Iterator[Batch]:
    """Explode each text's `wanted` runs into one row per run, with its `bytes`."""
    for block, texts in iter_row_blocks(batches, "text"):
        data, offsets = get_bytes_and_offsets(texts)
        runs = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
        rows = np.asarray(pc.list_parent_indices(block["wanted"]))
        sizes = runs["suffixes"].to_numpy() + length - 1
        content = to_binary_array(
            data[concat_ranges(offsets[rows] + runs["start"].to_numpy(), sizes)],
            sizes_to_offsets(sizes),
        )
        yield runs.append_column("key", block["key"].take(rows)).append_column(
            "bytes", content
        )


def _long_anchor_runs(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Group ascending suffix positions into consecutive runs by long anchor. Return their starts, sizes and anchors."""
    changes, anchors = _find_anchor_changes(data, length, length - length // 20)
    anchors = anchors[np.searchsorted(changes, suffixes, side="right") - 1]
    run_starts = np.flatnonzero(
        run_start_mask(anchors, suffixes - np.arange(len(suffixes)))
    )
    return (
        suffixes[run_starts],
        np.diff(run_starts, append=len(suffixes)),
        anchors[run_starts],
    )


def _find_bucket_repeats(bucket: Batch, length: int) -> Batch:
    """Return a bucket's runs of repeated suffixes, then runs of the distinct prefixes that other buckets may share.

    Only the latter have a long `anchor` and the `digests` of their prefixes.
    """
    data, offsets = get_bytes_and_offsets(bucket["bytes"])
    suffixes = sort_bucket(
        data, concat_ranges(offsets[:-1], bucket["suffixes"].to_numpy())
    )
    prefixes = np.lib.stride_tricks.sliding_window_view(data, length)
    matches_previous = np.zeros(len(suffixes) + 1, dtype=bool)
    for offset in range(0, len(suffixes), _CHUNK_SIZE):
        chunk = prefixes[suffixes[offset : offset + _CHUNK_SIZE + 1]]
        matches_previous[offset + 1 : offset + len(chunk)] = (
            chunk[1:] == chunk[:-1]
        ).all(axis=1)

    row_by_position = offsets_to_parent_indices(offsets)
    anchors = bucket["anchor"].to_numpy()
    suffix_rows = row_by_position[suffixes]
    is_repeated = np.zeros(len(data), dtype=bool)
    is_repeated[suffixes] = (
        matches_previous[:-1]
        | matches_previous[1:]
        | np.asarray(bucket["copied"])[suffix_rows]
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    at_boundary = (anchors == anchors[0]) | (anchors == anchors[-1])
    boundary_suffixes = np.sort(
        suffixes[at_boundary[suffix_rows] & ~matches_previous[:-1]]
    )
    boundary_starts, sizes, long_anchors = _long_anchor_runs(
        data, boundary_suffixes, length
    )
    digest_bytes = b"".join(
        xxhash.xxh3_128_digest(prefixes[suffix]) for suffix in boundary_suffixes
    )
    digests = to_binary_array(
        np.frombuffer(digest_bytes, np.uint8), sizes_to_offsets(sizes) * _DIGEST_BYTES
    )

    starts = np.concatenate([run_starts, boundary_starts])
    rows = row_by_position[starts]
    return pa.record_batch(
        {
            "key": bucket["key"].take(rows),
            "start": pa.array(
                bucket["start"].to_numpy()[rows] + starts - offsets[rows], pa.int32()
            ),
            "suffixes": pa.array(
                np.concatenate([run_ends - run_starts, sizes]), pa.int32()
            ),
            "anchor": pa.concat_arrays(
                [pa.nulls(len(run_starts), pa.int64()), pa.array(long_anchors)]
            ),
            "digests": pa.concat_arrays(
                [pa.nulls(len(run_starts), pa.binary()), digests]
            ),
        }
    )


def _sort_buckets(
    batches: Iterable[Batch], length: int, bucket_bytes: int
) -> Iterator[Batch]:
    return (
        _find_bucket_repeats(bucket, length)
        for bucket, _ in iter_row_blocks(batches, "bytes", bucket_bytes)
    )


def _explode_candidate_suffixes(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Explode runs sorted by long anchor into one row per suffix with its `digest`, skipping known unique anchors."""
    for batch in filter(len, batches):
        runs = batch.filter(~_unique_anchor_mask(batch["anchor"].to_numpy()))
        sizes, (digests, _) = runs["suffixes"].to_numpy(), get_bytes_and_offsets(
            runs["digests"]
        )
        rows = offsets_to_parent_indices(sizes_to_offsets(sizes))
        yield pa.record_batch(
            {
                "key": runs["key"].take(rows),
                "start": pa.array(
                    concat_ranges(runs["start"].to_numpy(), sizes), pa.int32()
                ),
                "suffixes": np.ones(len(rows), np.int32),
                "digest": to_binary_array(
                    digests, np.arange(len(rows) + 1) * _DIGEST_BYTES
                ),
            }
        )


def _find_repeated_suffixes(
    texts: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return runs of `suffixes` from `start` in document `key` whose first `length` bytes also occur elsewhere."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    run_ddl = "start int, suffixes int"
    metadata_ddl = "anchor long, content long, periodic boolean"
    candidates = settle(
        texts.mapInArrow(
            partial(_split_anchor_runs, length=length),
            f"{key_ddl}, {run_ddl}, {metadata_ddl}",
        )
        .repartitionByRange("anchor", "content", "key", "start")
        .sortWithinPartitions("anchor", "content")
        .mapInArrow(
            _filter_candidate_runs,
            f"{key_ddl}, {run_ddl}, anchor long, copied boolean, leads boolean",
        )
    )
    runs_agg = collect_list(struct("start", "suffixes", "anchor", "copied")).alias(
        "wanted"
    )
    sort_buckets = partial(_sort_buckets, length=length, bucket_bytes=bucket_bytes)
    bucket_results = settle(
        texts.join(
            candidates.filter("leads")
            .groupBy("key")
            .agg(runs_agg)
            .hint("shuffle_hash"),
            "key",
        )
        .mapInArrow(
            partial(_attach_run_bytes, length=length),
            f"{run_ddl}, anchor long, copied boolean, {key_ddl}, bytes binary",
        )
        .repartitionByRange("anchor", "key", "start")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_buckets, f"{key_ddl}, {run_ddl}, anchor long, digests binary")
    )
    digests = settle(
        bucket_results.filter("anchor IS NOT NULL")
        .repartitionByRange("anchor", "key", "start")
        .sortWithinPartitions("anchor")
        .mapInArrow(_explode_candidate_suffixes, f"{key_ddl}, {run_ddl}, digest binary")
    )
    cross_bucket = digests.join(
        digests.groupBy("digest").count().filter("count > 1"), "digest", "semi"
    )
    within_bucket = bucket_results.filter("anchor IS NULL")
    duplicate_runs = candidates.filter("NOT leads")
    columns = ["key", "start", "suffixes"]
    return (
        within_bucket.select(columns)
        .union(cross_bucket.select(columns))
        .union(duplicate_runs.select(columns))
    )


def _align_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand byte spans to UTF-8 character boundaries."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends


def _remove_spans(
    texts: pa.Array, runs: pa.Array, length: int, as_text: bool
) -> tuple[pa.Array, pa.Array]:
    """Merge sorted runs of repeated suffixes into maximal spans. Return the spans and the bytes outside them."""
    data, offsets = get_bytes_and_offsets(texts)
    rows = offsets_to_parent_indices(
        sizes_to_offsets(pc.list_value_length(runs).fill_null(0).to_numpy())
    )
    flat_runs = runs.flatten()
    starts = offsets[rows] + flat_runs.field("start").to_numpy()
    max_ends = np.maximum.accumulate(
        starts + flat_runs.field("suffixes").to_numpy() + length - 1
    )
    if as_text:
        starts, max_ends = _align_to_utf8_boundaries(data, starts, max_ends)
    is_span_start = run_start_mask(rows) | (starts > np.roll(max_ends, 1))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    removed_before = sizes_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(len(offsets)))
    ]
    spans = to_struct_array(start=starts - offsets[rows], end=ends - offsets[rows])
    return to_list_array(spans, rows, len(texts)), to_binary_array(
        data[keep_mask], offsets - removed_before
    )


def _with_repeats_removed(
    docs: DataFrame, payload: Column, length: int, bucket_bytes: int, as_text: bool
) -> DataFrame:
    """Return each document's `n_bytes`, repeated `spans` and `kept` bytes, passing `payload` through as `row`."""
    if length < 8:
        raise ValueError("A repeat must be at least 8 bytes long.")
    keyed = docs.select(document_key().alias("key"), "text", payload.alias("row"))
    runs = (
        _find_repeated_suffixes(keyed.drop("row"), length, bucket_bytes)
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "suffixes"))).alias("runs"))
    )

    def remove_batch_spans(batches: Iterable[Batch]) -> Iterator[Batch]:
        for block, texts in iter_row_blocks(batches, "text"):
            columns = [
                block["row"],
                pc.binary_length(texts),
                *_remove_spans(texts, block["runs"], length, as_text),
            ]
            yield pa.record_batch(columns, names=["row", "n_bytes", "spans", "kept"])

    added_fields = StructType.fromDDL(
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    joined = keyed.join(runs.hint("shuffle_hash"), "key", "left").drop("key")
    return joined.mapInArrow(
        remove_batch_spans, StructType([keyed.schema["row"], *added_fields])
    )


def find_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Find every byte covered by a substring of `length` UTF-8 bytes that also occurs at another position.

    Returns, for each row of `docs`, its `doc_id`, `n_bytes`, the maximal repeated `spans` (`start` inclusive, `end`
    exclusive) and the `kept` bytes outside them. Matches never cross document boundaries, may overlap, and may be in
    the same document. Every occurrence counts, including the first, so duplicate rows match each other. Null text is
    treated as empty, and null or duplicate `doc_id` values are passed through. Other columns are ignored, and empty
    input gives empty output. `bucket_bytes` bounds memory per task and never changes the result.
    """
    return _with_repeats_removed(
        docs, col("doc_id"), length, bucket_bytes, as_text=False
    ).withColumnRenamed("row", "doc_id")


def remove_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, leaving all other columns unchanged.

    A character that partly overlaps a span is removed entirely, and a document with at most whitespace left is dropped.
    Documents without repeats, including null and empty ones, are unchanged.
    """
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    deduplicated = _with_repeats_removed(
        packed,
        col("row").withField("text", isnull("text")),
        length,
        BUCKET_BYTES,
        as_text=True,
    )
    text = when(~col("row.text"), col("kept").cast("string"))
    retained = deduplicated.filter((F.size("spans") == 0) | text.rlike(r"\S"))
    return retained.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
