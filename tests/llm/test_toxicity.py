import math
import random

import pytest

from smeltwork.llm.toxicity import remove_toxic, score_toxicity, train_toxicity
from tests.compare import rows
from tests.llm.corpora import documents, prose, with_clashing_columns

# All insults and sentences in this module are synthetic test data.
INSULTS = ("blockhead", "nitwit", "dümmling")
VOCABULARY = ["you", *prose("vocabulary", 300).split()]


def sentences(seed, count):
    rng = random.Random(seed)
    return [" ".join(rng.choices(VOCABULARY, k=8)) for _ in range(count)]


def labels(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        ". ".join(sentences(n, 2 + n % 20) + [f"you {INSULTS[n % 3]}"] * (n % 5 == 0))
        for n in range(300)
    ]
    noisy_labels = [(1, 1), (2, None), (None, 1), (999, 1), (3, 7), (5, 1)]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(302)] + noisy_labels)
    return train_toxicity(
        with_clashing_columns(documents(spark, [*texts, None, ""])),
        with_clashing_columns(labels_df),
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    text = (
        ". ".join(sentences("new", 4000))
        + "!  Ah, what a Nitwit é\n"
        + ". ".join(sentences("more", 30))
    )
    (scored_doc,) = score_toxicity(documents(spark, [text]), model).collect()
    (sentence,) = scored_doc.sentences
    assert scored_doc.score > 0.9
    assert (
        sentence.text
        == text.encode()[sentence.start : sentence.end].decode()
        == "Ah, what a Nitwit é"
    )


def test_sentence_scores_combine_by_noisy_or_without_length_bias(spark, model):
    texts = [
        None,
        "",
        ". ".join(sentences("long", 20_000)),
        "nitwit",
        "dümmling",
        "nitwit. dümmling",
    ]
    scored_docs = sorted(score_toxicity(documents(spark, texts), model).collect())
    null, empty, long, first_insult, second_insult, both_insults = (
        row.score for row in scored_docs
    )
    assert null == empty == pytest.approx(long)
    assert 0 < empty < 0.05
    assert (1 - both_insults) * (1 - empty) == pytest.approx(
        (1 - first_insult) * (1 - second_insult)
    )


def test_remove_toxic_preserves_non_toxic_rows(spark, model):
    docs_df = with_clashing_columns(
        documents(spark, [(1, "fine"), (1, "fine"), (1, "Blockhead!"), (None, None)])
    )
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == [
        (None, None),
        (1, "fine"),
        (1, "fine"),
    ]
    assert remove_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("given", [[], [(0, 0)], [(0, 1)], [(0, 1), (1, 0)]])
def test_insufficient_labels_produce_constant_score(spark, given):
    docs_df = documents(spark, ["one", "two", None])
    (score,) = {
        row.score
        for row in score_toxicity(
            docs_df, train_toxicity(docs_df, labels(spark, given))
        ).collect()
    }
    assert math.isfinite(score) and 0 <= score < 1
