"""Word tokenization and sliding-window chunking."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    ceil,
    coalesce,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    when,
)

# Every character with Unicode's White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters for use in a regex character class. The inline variant excludes the line feed.
INLINE_SPACE_CLASS = r"\t\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
SPACE_CLASS = r"\n" + INLINE_SPACE_CLASS

WORD_PATTERN = f"[^{SPACE_CLASS}]+"


@dataclass(frozen=True)
class ChunkShape:
    """Chunking settings: the maximum chunk `size` and the `overlap` between consecutive chunks, both in words."""

    size: int = 150
    overlap: int = 30

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"The overlap must be at least 0 and below the size {self.size}, not {self.overlap}."
            )

    @property
    def stride(self) -> int:
        """The distance in words between the starts of consecutive chunks."""
        return self.size - self.overlap


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def word_tokenize(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def chunk_count(n_words: Column, config: ChunkShape) -> Column:
    """Return the number of chunks covering `n_words` words, stopping at the first chunk that reaches the end."""
    extra_chunks = ceil(greatest(n_words - config.size, lit(0)) / config.stride)
    return when(n_words > 0, extra_chunks + 1).otherwise(0)


def chunk_windows(n_words: Column, config: ChunkShape = ChunkShape()) -> Column:
    """Return the zero-based start offsets of the chunks covering `n_words` words, or null if there are no words."""
    max_start = greatest(n_words - config.overlap - 1, lit(0))
    return when(n_words > 0, sequence(lit(0), max_start, lit(config.stride)))


def join_words(words: Column | str, start: Column, count: Column) -> Column:
    """Join up to `count` words with single spaces, beginning at the zero-based offset `start`."""
    return concat_ws(" ", F.slice(words, (start + 1).cast("int"), count.cast("int")))


def chunk_id(
    filename: Column | str, page_number: Column | str, chunk_index: Column | str
) -> Column:
    """Build a chunk ID such as `paper.pdf_3_0`."""
    return concat_ws("_", filename, page_number, chunk_index)
