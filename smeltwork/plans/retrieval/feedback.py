"""Retrieval evaluation and relevance model training from user relevance labels."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    max_by,
    when,
)

from smeltwork.operators.partitioning import lookup_join, running_totals, salted_join
from smeltwork.operators.regression import INTERCEPT
from smeltwork.operators.search import Search
from smeltwork.operators.vectors import (
    compute_cosine_similarity,
    filter_valid_embeddings,
)
from smeltwork.sources.store import Store, Table

RELEVANCE_MODEL = Table(
    "relevance_model",
    "The coefficients of a logistic model of readers' verdicts",
    "gold",
)
PRECISION_K = 5
# A small penalty that keeps the coefficients finite when the classes are perfectly separable.
REGULARIZATION = 1e-4


def with_cosine_scores(
    labels: DataFrame,
    questions: DataFrame,
    chunks: DataFrame,
    most_per_chunk: int | None = None,
) -> DataFrame:
    """Return labels with valid question and chunk embeddings, adding the cosine `score` and the chunk's `word_count`.

    `most_per_chunk` is an upper bound on the labels per chunk. Passing it can avoid evaluating `labels` twice.
    """
    valid_chunks = filter_valid_embeddings(chunks).select(
        "chunk_id", "word_count", "embedding"
    )
    valid_questions = filter_valid_embeddings(questions).select(
        "question_id", col("embedding").alias("question_embedding")
    )
    labelled_chunks = salted_join(
        labels, valid_chunks, ["chunk_id"], most_per_key=most_per_chunk
    )
    pairs = lookup_join(labelled_chunks, valid_questions, ["question_id"])
    return compute_cosine_similarity(pairs, "question_embedding", "embedding")


def evaluate_ranking(
    labels: DataFrame, questions: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Compute cosine ranking metrics per question, using the latest non-null label for each question-chunk pair."""
    latest_labels = (
        labels.filter(col("relevant").isNotNull())
        .groupBy("question_id", "chunk_id")
        .agg(max_by("relevant", "label_id").alias("relevant"))
    )
    # A chunk has at most one label per question. The approximate count only decides whether to check for skewed keys.
    n_questions = labels.agg(approx_count_distinct("question_id")).first()[0]
    scored = with_cosine_scores(
        latest_labels, questions, chunks, most_per_chunk=n_questions
    )
    relevant, rank = col("relevant"), col("place")
    sort_order = Search("question_id").order()
    increments = {"place": lit(1), "found": relevant.cast("int")}
    return (
        running_totals(scored, ["question_id"], sort_order, increments)
        .groupBy("question_id")
        .agg(
            count("*").alias("n_judged"),
            count_if(relevant).alias("n_relevant"),
            (count_if(relevant & (rank <= PRECISION_K)) / PRECISION_K).alias(
                "precision_at_5"
            ),
            coalesce(1 / F.min(when(relevant, rank)), lit(0.0)).alias(
                "reciprocal_rank"
            ),
            coalesce(avg(when(relevant, col("found") / rank)), lit(0.0)).alias(
                "average_precision"
            ),
        )
    )


def _relevance_features() -> dict[str, Column]:
    return {"score": col("score"), "log_words": log1p(greatest("word_count", lit(0)))}


def train_relevance(store: Store, examples: DataFrame) -> None:
    """Fit and store a logistic regression that predicts `relevant` from `score` and the chunk's `word_count`."""
    features = _relevance_features()
    n_rows, n_relevant = examples.agg(count("*"), count_if("relevant")).first()
    if 0 < n_relevant < n_rows:
        feature_vector = array_to_vector(array(*features.values()))
        train_df = examples.select(
            col("relevant").cast("double").alias("label"),
            feature_vector.alias("features"),
        )
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-5).fit(train_df)
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    else:
        # If either class is missing, fall back to an intercept-only model of the smoothed class prior.
        coefficients = [
            math.log((n_relevant + 1) / (n_rows - n_relevant + 1)),
            *[0.0] * len(features),
        ]
    coefficient_cols = (
        lit(value).alias(name)
        for name, value in zip([INTERCEPT, *features], coefficients)
    )
    store.write(
        RELEVANCE_MODEL, store.spark.range(1, numPartitions=1).select(*coefficient_cols)
    )


def predict_relevance(store: Store, hits: DataFrame) -> DataFrame:
    """Add the relevance `probability` that the stored model predicts from each hit's `score` and `word_count`."""
    model = store.read(RELEVANCE_MODEL).first()
    log_odds = model[INTERCEPT] + sum(
        feature * model[name] for name, feature in _relevance_features().items()
    )
    return hits.withColumn("probability", 1 / (1 + exp(-log_odds)))
