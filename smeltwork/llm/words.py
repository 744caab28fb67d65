"""Vectorized word tokenization and hashing for blocks of texts, without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from smeltwork.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    sliding_uint64_view,
    mix64,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Word character classes: anything except ASCII whitespace; or ASCII letters, digits and all non-ASCII bytes.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], dtype=np.uint64)
# Longer words are rare enough to be hashed individually.
_SHORT_WORD_BYTES = 48


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a block of texts, as byte ranges in `data`. Text i has the words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_chars: bytes, lower: bool = True
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of `word_chars`, lowercasing ASCII letters if `lower` is set."""
        raw, offsets = get_bytes_and_offsets(texts)
        joined = np.insert(raw, offsets[:-1], ord("\n")).tobytes() + b"\n" * 8
        in_word = np.frombuffer(joined.translate(word_chars), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        text_starts = offsets + np.arange(1, len(offsets) + 1)
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        return cls(
            data,
            in_word,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
            text_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return all words as a binary Arrow array."""
        return to_binary_array(self.data[self.in_word], sizes_to_offsets(self.sizes))

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than `size` bytes (max 8) and their `size`-byte prefixes as integers."""
        word_idx = np.flatnonzero(self.sizes > size)
        return (
            word_idx,
            sliding_uint64_view(self.data)[self.starts[word_idx]]
            & _LOW_BYTE_MASKS[size],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word. Hashes are stable across blocks."""
        view = sliding_uint64_view(self.data)
        hashes = self.sizes.astype(np.uint64) * GOLDEN_GAMMA
        pending = np.arange(len(hashes))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = self.sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)]
            )
            pending = pending[remaining > 8]
        for word_idx, start, size in zip(
            pending, self.starts[pending], self.sizes[pending]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(self.data[start : start + size])
        return hashes
