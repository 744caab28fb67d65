"""Queries that run each corpus operator with standard settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from smeltwork.llm.decontamination import find_contamination
from smeltwork.llm.licenses import scan_licenses, standard_templates
from smeltwork.llm.near_duplicates import find_near_duplicates
from smeltwork.llm.packing import pack_sequences
from smeltwork.llm.quality import score_quality, train_quality
from smeltwork.llm.repeats import find_repeats
from smeltwork.llm.tables import read_table
from smeltwork.llm.tokens import TokenizerConfig, tokenize_documents
from smeltwork.llm.top_k import exact_top_k, quantize
from smeltwork.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from smeltwork.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    contains_spam_words,
)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Maps each label to (number of folds, index of the fold held out from training).
_HOLDOUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def _is_held_out(label: str) -> Column:
    n_folds, holdout_fold = _HOLDOUT_FOLDS[label]
    return crc32(col("doc_id").cast("string")) % n_folds == holdout_fold


def _read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(label))
        .select("doc_id", col(label).alias("label"))
    )


def _select_predictions(
    scores: DataFrame, label: str, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(label).alias("held_out"), "score", predicted, *extra_cols
    )


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    return train_toxicity(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token IDs."""
    pieces = tokenize_documents(
        read_table(spark, data_dir, "documents"), TokenizerConfig.word_bpe()
    )
    return pack_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a digest of the matched item IDs."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 quantised embeddings by inner product, using every 50th embedding as a query."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return exact_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions, all matched license labels and maximum template coverage."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), standard_templates(spark)
    )
    exact_spans = F.filter("spans", lambda span: span.exact)
    return scanned.select(
        "doc_id",
        "n_words",
        size(exact_spans).cast("long").alias("n_base"),
        array_min(exact_spans.start).alias("first_word"),
        array_max(exact_spans.start).alias("last_word"),
        _join_sorted_distinct(exact_spans.label).alias("base_labels"),
        _join_sorted_distinct(col("spans.label")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and number of flagged sentences."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scores, "toxic", size("sentences").alias("n_offending"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, with a digest of the remaining text."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 4-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, _read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), "quality")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_RULES`, falling back to the spam rate of its path template."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), contains_spam_words("html"), URL_RULES
    )
