import random

import pytest

from smeltwork.llm import repeats
from smeltwork.llm.repeats import find_repeats, remove_repeats
from tests.compare import rows
from tests.llm.corpora import documents, prose, repeated_spans, with_clashing_columns

PASSAGE = prose("shared", 90)


def assert_matches_reference(spark, texts, length, **options):
    actual = sorted(find_repeats(documents(spark, texts), length, **options).collect())
    assert [row.n_bytes for row in actual] == [
        len((text or "").encode()) for text in texts
    ]
    assert [(list(map(tuple, row.spans)), row.kept) for row in actual] == list(
        repeated_spans(texts, length)
    )


def test_edge_cases_match_brute_force(spark):
    base = "".join(random.Random(1).choices("abcdefgh", k=900))
    halves = [base[500:600], base[600:700], base[500:700]]
    boundary_cases = [
        base[:200],
        "x" + base[:200] + "y",
        base[250:449],
        base[250:449],
        *halves,
    ]
    periodic = ["a" * 200, "b" * 201, "cd" * 101, "\0" * 90_000, base[700:830] * 3]
    long_text = prose("long", 30_000)
    shared = [
        PASSAGE + " " + PASSAGE,
        f"{long_text} {PASSAGE}",
        long_text[5000:9000],
        "è" + PASSAGE,
        "é" + PASSAGE,
    ]
    assert_matches_reference(
        spark, [None, "", "short", "short", *boundary_cases, *periodic, *shared], 200
    )


@pytest.mark.parametrize("length", [8, 13, 200])
def test_finds_frequent_passage_across_small_buckets(spark, beyond_limits, length):
    rng = random.Random(length)
    excerpts = [
        PASSAGE[rng.randrange(150) : -rng.randrange(1, 150)] for _ in range(250)
    ]
    texts = [
        f"{prose(seed, 25)} {excerpt} {prose(-seed - 1, 25)}"
        for seed, excerpt in enumerate(excerpts)
    ]
    noise = ["".join(rng.choices("ab", k=300)) for _ in range(10)]
    assert_matches_reference(spark, texts + noise, length, bucket_bytes=8 * length)


def test_embedded_frequent_passage_does_not_materialize_row_per_suffix(
    spark, monkeypatch
):
    materialized_dfs = []
    original_settle = repeats.settle
    monkeypatch.setattr(
        repeats,
        "settle",
        lambda df: materialized_dfs.append(original_settle(df)) or materialized_dfs[-1],
    )
    # Synthetic texts: a shared passage with a random prefix and suffix.
    rng = random.Random(2)
    texts = [
        PASSAGE.join("".join(rng.choices("abcdefgh", k=150)) for _ in range(2))
        for _ in range(300)
    ]
    assert_matches_reference(spark, texts, 200, bucket_bytes=4000)
    assert max(df.count() for df in materialized_dfs) < 30 * len(texts)


def test_rows_with_duplicate_or_null_ids_are_matched_by_text(spark):
    a, b, c = (prose(seed, 60) for seed in range(3))
    result_df = find_repeats(
        documents(spark, [(1, a), (1, a), (1, b), (None, c), (None, a)])
    )
    assert rows(result_df, "doc_id", "kept") == [
        (None, b""),
        (None, c.encode()),
        (1, b""),
        (1, b""),
        (1, b.encode()),
    ]


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    texts = [
        f"first è{PASSAGE}è one",
        f"second Ĩ{PASSAGE}é two",
        f"{PASSAGE}\n",
        "untouched",
        None,
        "",
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {0: "first  one", 1: "second  two", 3: "untouched", 4: None, 5: ""}
    assert rows(deduped_df) == [
        (doc_id, text, *["mine"] * (len(docs_df.columns) - 2))
        for doc_id, text in expected.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []
