"""Tokenization and term statistics. A term is a lowercased sequence of letters and decimal digits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltwork.operators.batches import Batch
from smeltwork.operators.partitioning import materialize

TERM_DELIMITER_PATTERN = r"[^\p{L}\p{Nd}]+"
# Tokenization uses many times the input size in memory, so limit the number of texts processed at once.
TOKENIZE_BATCH_SIZE = 1024


class Postings(NamedTuple):
    """An inverted index sorted by code: term `terms[codes[i]]` occurs `counts[i]` times in text `rows[i]`."""

    terms: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


class TermStatistics(NamedTuple):
    """Corpus-wide text and token counts, plus the document frequency (`n_texts`) of each `term`."""

    n_texts: int
    n_occurrences: int
    terms: DataFrame


def _tokenize_and_count(texts: pa.Array) -> Postings:
    """Build postings for a small batch. Only distinct words are split and lowercased, to avoid repeated work."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded_words = words.flatten().dictionary_encode()
    tokens = pc.split_pattern_regex(encoded_words.dictionary, TERM_DELIMITER_PATTERN)
    # Lowercase in Python because Arrow does not handle Unicode special cases such as the final sigma.
    lowercased = pa.array(
        [token.lower() or None for token in np.asarray(tokens.flatten())], pa.string()
    )
    terms = lowercased.dictionary_encode()
    codes_by_word = pa.ListArray.from_arrays(
        tokens.offsets, terms.indices.fill_null(-1)
    ).take(encoded_words.indices)
    codes = np.asarray(codes_by_word.flatten(), dtype=np.int64)
    rows = np.asarray(
        words.value_parent_indices().take(codes_by_word.value_parent_indices())
    )
    pairs, counts = np.unique(
        (codes * len(texts) + rows)[codes >= 0], return_counts=True
    )
    return Postings(
        terms.dictionary,
        *np.array([*np.divmod(pairs, len(texts)), counts], dtype=np.int32),
    )


def build_postings(texts: pa.Array) -> Postings:
    """Build an inverted index with term frequencies for a batch of texts."""
    offsets = range(0, max(len(texts), 1), TOKENIZE_BATCH_SIZE)
    parts = [
        _tokenize_and_count(texts.slice(offset, TOKENIZE_BATCH_SIZE))
        for offset in offsets
    ]
    # Python workers are reused and would otherwise hold the tokenization memory through all later stages.
    pa.default_memory_pool().release_unused()
    terms = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
    code_maps = np.split(
        np.asarray(terms.indices), np.cumsum([len(part.terms) for part in parts])
    )
    codes = np.concatenate(
        [code_map[part.codes] for code_map, part in zip(code_maps, parts)]
    )
    sort_order = np.argsort(codes, kind="stable")
    rows = np.concatenate([offset + part.rows for offset, part in zip(offsets, parts)])[
        sort_order
    ]
    counts = np.concatenate([part.counts for part in parts])[sort_order]
    return Postings(terms.dictionary, codes[sort_order], rows, counts)


def compute_term_statistics(df: DataFrame, column: str) -> TermStatistics:
    """Compute term statistics in one pass. Each batch is pre-aggregated by term to avoid skew from common words."""

    def count_terms(batches: Iterable[Batch]) -> Iterator[Batch]:
        names = ["term", "n_texts", "n_occurrences"]
        for batch in batches:
            postings = build_postings(batch[column])
            occurrences = np.bincount(postings.codes, postings.counts).astype(np.int64)
            yield pa.record_batch(
                [postings.terms, np.bincount(postings.codes), occurrences], names=names
            )
            # Emit the batch totals as an extra row with a null term.
            yield pa.record_batch(
                [pa.nulls(1, pa.string()), [len(batch)], [occurrences.sum()]],
                names=names,
            )

    term_counts = materialize(
        df.select(column)
        .mapInArrow(count_terms, "term string, n_texts bigint, n_occurrences bigint")
        .groupBy("term")
        .agg(
            F.sum("n_texts").alias("n_texts"),
            F.sum("n_occurrences").alias("n_occurrences"),
        )
    )
    totals = term_counts.filter(col("term").isNull()).drop("term").collect() or [(0, 0)]
    return TermStatistics(
        *totals[0], term_counts.dropna(subset="term").select("term", "n_texts")
    )
