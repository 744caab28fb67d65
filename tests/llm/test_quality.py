import numpy as np
import pytest
from pyspark.sql.functions import struct

from smeltwork.llm.quality import (
    STATISTICS,
    score_quality,
    text_statistics,
    train_quality,
)
from smeltwork.llm.rule_ensemble import fit_rule_ensemble
from tests.compare import rows
from tests.llm.corpora import documents, prose, with_clashing_columns


def made_up_text(number):
    """Generate synthetic text, corrupted in one of three ways when `number` is odd."""
    words = prose(number, 30 + number % 90).split()
    corrupted = [
        " | ".join(words),
        " ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return corrupted[number % 3] if number % 2 else " ".join(words) + "."


def test_rule_ensemble_learns_conjunction_with_few_compiled_rules(spark):
    features = dict(zip("abcd", np.random.default_rng(0).random((4, 4000))))
    labels = (features["a"] > 0.5) & (features["b"] <= 0.6) | (features["c"] > 0.9)
    model = fit_rule_ensemble(
        {name: values[:3000] for name, values in features.items()},
        labels[:3000].astype(int),
    )
    held_out_df = spark.createDataFrame(
        np.column_stack(list(features.values()))[3000:].tolist(), list(features)
    )
    scored_df = held_out_df.select(model.probability(struct(*features)))
    assert np.mean((np.array(scored_df.collect())[:, 0] >= 0.5) == labels[3000:]) > 0.98
    assert len(model.describe()) == len(model.rules) < 60
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_classifies_unseen_documents(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*map(made_up_text, range(300)), (0, made_up_text(0))])
    )
    labels = [(n, 1 - n % 2) for n in range(200)] + [(250, None), (None, 1)]
    model = train_quality(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, label int"),
        max_examples=120,
    )
    scores = rows(score_quality(docs_df, model), "doc_id", "score")
    assert len(scores) == 301
    assert all((score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores)


def test_statistics_are_computed_over_full_text(spark):
    texts = ["Go go go 1.\nx y\nx y", None, "", "a " * 100_000 + "#" * 200_000]
    small, null, empty, long = (
        row[0]
        for row in documents(spark, texts, 1).select(text_statistics("text")).collect()
    )
    assert (small.capital_share, small.digit_share, small.words_per_line) == (
        1 / 19,
        1 / 19,
        8 / 3,
    )
    assert (small.different_word_share, small.top_word_share, small.stutter_share) == (
        5 / 8,
        2 / 8,
        1 / 8,
    )
    assert (small.repeated_line_share, small.repeated_trigram_share) == (1 / 3, 0)
    assert null == empty == (0,) * len(STATISTICS)
    assert long.symbol_share == 0.5


@pytest.mark.parametrize(
    ("given", "score"), [([], 1 / 2), ([(0, 1)], 2 / 3), ([(0, 1), (1, 0)], 1 / 2)]
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, given, score):
    docs_df = documents(spark, [None, ""])
    model = train_quality(
        docs_df, spark.createDataFrame(given, "doc_id long, label int")
    )
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score] * 2)
    assert score_quality(documents(spark, []), model).collect() == []
