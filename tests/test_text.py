import sys
import unicodedata
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltwork.functions.text import (
    WHITE_SPACE,
    ChunkShape,
    strip_whitespace,
    word_tokenize,
)
from smeltwork.operators.chunking import chunk_documents, chunk_pages
from smeltwork.operators.pages import clean_pages, trim_bibliography
from smeltwork.operators.terms import build_postings
from smeltwork.plans.documents.audits import compute_layer_counts
from tests import samples
from tests.compare import rows

chunk_shapes = st.integers(1, 12).flatmap(
    lambda size: st.builds(ChunkShape, st.just(size), st.integers(0, size - 1))
)


def make_pages_df(spark, *texts):
    return samples.make_dataframe(
        spark,
        "pdf_pages",
        [samples.make_page("a.pdf", n, text) for n, text in enumerate(texts, 1)],
    )


def test_tokenize_and_strip_match_python_whitespace_rules(spark):
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }
    text = (
        WHITE_SPACE
        + "x".join(map(chr, [*range(0xD800), *range(0xE000, 0x10100)]))
        + WHITE_SPACE
    )
    words, stripped = (
        make_pages_df(spark, text)
        .select(word_tokenize("raw_text"), strip_whitespace("raw_text"))
        .first()
    )
    assert words == text.split() and stripped == text.strip()


@pytest.mark.parametrize(
    "n_words, expected",
    [
        (0, []),
        (1, [(0, 0)]),
        (150, [(0, 149)]),
        (151, [(0, 149), (120, 150)]),
        (270, [(0, 149), (120, 269)]),
        (391, [(0, 149), (120, 269), (240, 389), (360, 390)]),
    ],
)
def test_chunking_emits_no_overlap_only_chunks(spark, n_words, expected):
    assert (
        rows(
            chunk_pages(make_pages_df(spark, samples.prose(n_words))),
            "start_word",
            "end_word",
        )
        == expected
    )


@pytest.mark.parametrize("size, overlap", [(150, -1), (150, 150), (0, 0)])
def test_chunk_config_rejects_invalid_overlap(size, overlap):
    with pytest.raises(ValueError, match="overlap"):
        ChunkShape(size, overlap)


@settings(deadline=None, database=None, max_examples=8)
@given(chunk_shapes, st.lists(st.integers(0, 30), min_size=1, max_size=6))
def test_chunks_cover_every_word_and_ignore_page_breaks(spark, config, page_lengths):
    texts = [samples.prose(n_words, seed) for seed, n_words in enumerate(page_lengths)]
    merged_df = make_pages_df(spark, " ".join(texts))
    columns = ("chunk_index", "start_word", "end_word", "chunk_text")
    chunks = rows(chunk_pages(merged_df, config), *columns)
    chunk_words = [chunk[-1].split() for chunk in chunks]
    assert [
        word
        for i, words in enumerate(chunk_words)
        for word in words[i and config.overlap :]
    ] == " ".join(texts).split()
    assert all(
        prev[config.stride :] == curr[: config.overlap]
        for prev, curr in pairwise(chunk_words)
    )
    assert rows(
        compute_layer_counts(merged_df, config), "n_chunks", "n_chunk_words"
    ) == [(len(chunk_words), sum(map(len, chunk_words)))]
    assert (
        rows(chunk_documents(make_pages_df(spark, *texts), config), *columns) == chunks
    )


def test_million_word_page_is_chunked_without_truncation(spark):
    page_df = make_pages_df(spark, "word " * 1_000_000)
    for chunks_df in (chunk_pages(page_df), chunk_documents(page_df)):
        assert tuple(
            chunks_df.selectExpr("count(chunk_text)", "max(end_word)").first()
        ) == (8334, 999_999)


def test_clean_pages_drops_blanks_keeps_numbering_and_counts_code_points(spark):
    cleaned_df = clean_pages(
        make_pages_df(spark, "\xa0a\N{GRINNING FACE}\x1f", " \n", None, "b  c")
    )
    assert rows(cleaned_df, "page_number", "raw_text", "char_count") == [
        (1, "a\N{GRINNING FACE}", 2),
        (4, "b  c", 4),
    ]


def test_trim_bibliography_truncates_at_last_heading(spark):
    pages_df = make_pages_df(
        spark,
        "Contents\nReferences",
        "Body\n BIBLIOGRAPHY\r\n[1] A",
        "7 References\n[2] B",
    )
    expected = [(1, "Contents\nReferences", False), (2, "Body\n", True)]
    assert (
        rows(trim_bibliography(pages_df), "page_number", "raw_text", "was_cut")
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aB7 ,_\n\xa0żİΣ²٣モ\N{COMBINING ACUTE ACCENT}"), min_size=1
    )
)
def test_terms_are_lowercased_runs_of_letters_and_decimal_digits(texts):
    def is_term_char(character):
        return character.isalpha() or unicodedata.category(character) == "Nd"

    expected = Counter(
        (row, "".join(run).lower())
        for row, text in enumerate(texts)
        for is_term, run in groupby(text or "", is_term_char)
        if is_term
    )
    postings = build_postings(pa.array(["skipped", *texts], pa.string())[1:])
    assert (
        dict(
            zip(
                zip(postings.rows, postings.terms.take(postings.codes).to_pylist()),
                postings.counts,
            )
        )
        == expected
    )
