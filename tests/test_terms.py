"""Tests for term frequency counting on synthetic text."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from smeltwork.operators.terms import build_postings


def test_build_postings_counts_large_batch_with_bounded_memory():
    texts = [None] * 1500 + [f"One two-{row % 700} " * 75 for row in range(8500)]
    column = pa.array(texts)
    tracemalloc.start()
    terms, codes, rows, counts = build_postings(column)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = Counter(
        {(row, term): 75 for row in range(1500, 10_000) for term in ("one", "two")}
    )
    expected.update({(1500 + row, str(row % 700)): 75 for row in range(8500)})
    assert dict(zip(zip(rows, terms.take(codes).to_pylist()), counts)) == expected
    assert (
        len(terms) == 702
        and len(codes) == len(expected)
        and (np.diff(codes) >= 0).all()
    )
    assert peak_bytes < 8 * 150 * 8500


def test_empty_input_produces_empty_postings():
    assert list(map(len, build_postings(pa.array([], pa.string())))) == [0, 0, 0, 0]
