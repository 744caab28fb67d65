import random

import pytest

from smeltwork.llm.decontamination import PASS_BYTES, decontaminate, find_contamination
from tests.compare import rows
from tests.llm.corpora import documents, prose, with_clashing_columns, words_of


def items(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


def maximal_matches(text, item_texts, window):
    words, matches = words_of(text), []
    for item_id, item_words in enumerate(map(words_of, item_texts)):
        last_end = 0
        for start in range(len(words)):
            longest = 0
            for offset in (
                offset for offset, word in enumerate(item_words) if word == words[start]
            ):
                is_equal = [
                    a == b
                    for a, b in zip(
                        words[start : start + len(item_words)], item_words[offset:]
                    )
                ]
                longest = max(longest, [*is_equal, False].index(False))
            if (
                item_words
                and longest >= min(window, len(item_words))
                and start + longest > last_end
            ):
                matches.append((start, longest, item_id))
                last_end = start + longest
    return sorted(matches)


@pytest.mark.parametrize("pass_bytes", [PASS_BYTES, 600])
def test_contaminated_spans_match_brute_force(spark, pass_bytes):
    rng = random.Random(0)
    question = prose("question", 40).split()
    noise = [" ".join(rng.choices("ht", k=rng.randint(9, 60))) for _ in range(40)]
    benchmark = [
        " ".join(question),
        "Tiny item!",
        "",
        None,
        "...",
        "la " * 15,
        " ".join(question[5:25]),
        *noise[:8],
    ]
    excerpts = [
        " ".join(part)
        for part in (
            question[:9],
            question[9:18],
            question[3:13],
            question[30:],
            question[:30],
        )
    ]
    edge_cases = [
        None,
        "",
        "tiny",
        "item",
        "a TINY, item",
        "la " * 300,
        f"{prose(1, 30_000)} {', '.join(question)}",
    ]
    texts = excerpts + edge_cases + noise[8:]
    actual = sorted(
        find_contamination(
            documents(spark, texts), items(spark, benchmark), 10, pass_bytes
        ).collect()
    )
    for row, text in zip(actual, texts, strict=True):
        expected = maximal_matches(text, benchmark, 10)
        assert (row.n_words, list(map(tuple, row.matches))) == (
            len(words_of(text)),
            expected,
        )
        assert row.n_hit == len(
            {
                position
                for start, size, _ in expected
                for position in range(start, start + size)
            }
        )
        assert row.item_ids == sorted({item_id for _, _, item_id in expected})
        assert row.longest_match == max([size for _, size, _ in expected], default=0)


def test_decontaminate_preserves_clean_rows(spark):
    leak = prose("leak", 12)
    records = [
        (1, f"so {leak}"),
        (1, f"so {leak}"),
        (1, "fine"),
        (2, "fine"),
        (2, "fine"),
        (None, None),
        (None, leak),
    ]
    docs_df = with_clashing_columns(documents(spark, records))
    clean_df = decontaminate(
        docs_df, with_clashing_columns(items(spark, [(None, leak), (None, leak)]))
    )
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "fine"),
        (2, "fine"),
        (2, "fine"),
    ]


def test_handles_empty_benchmark_or_documents(spark):
    assert rows(
        find_contamination(documents(spark, ["a b", None]), items(spark, [])), "n_hit"
    ) == [(0,), (0,)]
    assert (
        find_contamination(documents(spark, []), items(spark, ["a b"])).collect() == []
    )
