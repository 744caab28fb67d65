"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from smeltwork.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    to_struct_array,
)
from smeltwork.llm.frames import make_text_udf
from smeltwork.llm.words import NOT_SPACE, TokenizedTexts

# Storage type of each MinHash value in a signature. Big-endian, so bytewise and numeric sort orders agree.
MINHASH_DTYPE = np.dtype(">u2")


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and the row index of each hash."""
    words = TokenizedTexts.of(texts, NOT_SPACE)
    # Zero-pad each text so that one with fewer than `width` words yields a single shingle of all its words.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    shingle_counts = np.where(
        words.counts > 0, (words.counts - width + 1).clip(min=1), 0
    )
    shingle_starts = concat_ranges(
        words.bounds[:-1] + width * np.arange(len(texts)), shingle_counts
    )
    hashes = padded[shingle_starts]
    for position in range(1, width):
        hashes = mix64(hashes * GOLDEN_GAMMA + padded[shingle_starts + position])
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    row_ids = offsets_to_parent_indices(offsets)
    distinct_mask = run_start_mask(row_ids, hashes)
    return hashes[distinct_mask], row_ids[distinct_mask]


def _compute_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    hashes, row_ids = _hash_shingles(texts, width)
    return to_list_array(hashes.view(np.int64), row_ids, len(texts))


def _compute_sketches(texts: pa.Array, width: int, minima: int) -> pa.Array:
    hashes, row_ids = _hash_shingles(texts, width)
    row_starts = np.flatnonzero(run_start_mask(row_ids))
    hash_sums = np.zeros((len(texts), 2), dtype=np.uint64)
    hash_sums[row_ids[row_starts]] = np.column_stack(
        [np.add.reduceat(h, row_starts) for h in (hashes, mix64(hashes))]
    )
    minhashes = np.zeros((len(texts), minima), dtype=np.uint64)
    # Each permutation is one step of a linear congruential generator, with seed and increment from the shingle hash.
    values = hashes.astype(np.uint32)
    increment = (hashes >> 32).astype(np.uint32) | 1
    for permutation in range(minima):
        values *= np.uint32(0x915F77F5)
        values += increment
        minhashes[row_ids[row_starts], permutation] = np.minimum.reduceat(
            values, row_starts
        )
    row_offsets = np.arange(len(texts) + 1)
    return to_struct_array(
        n_shingles=np.bincount(row_ids, minlength=len(texts)),
        fingerprint=to_binary_array(hash_sums.ravel(), 2 * row_offsets),
        signature=to_binary_array(
            mix64(minhashes).astype(MINHASH_DTYPE).ravel().view(np.uint16),
            minima * row_offsets,
        ),
    )


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the 64-bit hashes of a text's distinct `width`-word shingles. A shorter text forms a single shingle.

    Words are split on ASCII whitespace, and A-Z are lowercased. Null text or text with no words has no shingles.
    """
    return make_text_udf(partial(_compute_shingle_sets, width=width), "array<long>")(
        text
    )


def sketch(text: Column | str, width: int, minima: int) -> Column:
    """Return a struct of the shingle set's size, 128-bit `fingerprint` and MinHash `signature` of `minima` values."""
    return_type = "struct<n_shingles: long, fingerprint: binary, signature: binary>"
    return make_text_udf(
        partial(_compute_sketches, width=width, minima=minima), return_type, 1 << 18
    )(text)
