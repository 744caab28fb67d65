"""An interpretable quality classifier: a small ensemble of weighted rules over document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltwork.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    offsets_to_parent_indices,
    mix64,
    to_struct_array,
)
from smeltwork.llm.frames import sample_labelled_docs, make_text_udf
from smeltwork.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from smeltwork.llm.words import NOT_SPACE, TokenizedTexts, byte_class

MAX_EXAMPLES = 20_000
# Each feature is the fraction of a text's bytes that match the byte class.
_BYTE_RATIO_CLASSES = {
    "letter_share": byte_class(rb"[A-Za-z\x80-\xFF]"),
    "capital_share": byte_class(rb"[A-Z]"),
    "digit_share": byte_class(rb"[0-9]"),
    "stop_share": byte_class(rb"[.?]"),
    "comma_share": byte_class(rb"[,;:]"),
    "symbol_share": byte_class(rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"),
}
_WORD_STATISTICS = (
    "log_words",
    "word_bytes",
    "words_per_line",
    "different_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
STATISTICS = (*_BYTE_RATIO_CLASSES, *_WORD_STATISTICS)


def _count_frequencies(
    hashes: np.ndarray, row_ids: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the total count, distinct count and maximum frequency of the hashes in each row."""
    hash_bits = 64 - n_rows.bit_length()
    keys = np.sort(
        row_ids.astype(np.uint64) << hash_bits | mix64(hashes) >> 64 - hash_bits
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_row_ids = (keys[run_starts] >> hash_bits).astype(np.int64)
    max_counts = np.zeros(n_rows, dtype=np.int64)
    np.maximum.at(max_counts, run_row_ids, np.diff(run_starts, append=len(keys)))
    return (
        np.bincount(row_ids, minlength=n_rows),
        np.bincount(run_row_ids, minlength=n_rows),
        max_counts,
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts, NOT_SPACE, lower=False)
    n_rows = len(texts)
    data = words.data.tobytes()
    sizes = (np.diff(words.text_starts) - 1).clip(min=1)
    byte_ratios = {
        name: np.add.reduceat(
            np.frombuffer(data.translate(table), np.uint8),
            words.text_starts[:-1],
            dtype=int,
        )
        / sizes
        for name, table in _BYTE_RATIO_CLASSES.items()
    }
    hashes = words.hashes()
    row_ids = offsets_to_parent_indices(words.bounds)
    n_words = words.counts.clip(min=1)
    _, n_distinct_words, top_word_count = _count_frequencies(hashes, row_ids, n_rows)
    is_same_row = row_ids[2:] == row_ids[:-2]
    trigrams = (hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:]
    n_trigrams, n_distinct_trigrams, _ = _count_frequencies(
        trigrams[is_same_row], row_ids[2:][is_same_row], n_rows
    )
    line_starts = np.flatnonzero(
        run_start_mask(
            np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
        )
    )
    n_lines, n_distinct_lines, _ = _count_frequencies(
        np.add.reduceat(hashes, line_starts), row_ids[line_starts], n_rows
    )
    return to_struct_array(
        **byte_ratios,
        log_words=np.log1p(words.counts),
        word_bytes=np.bincount(row_ids, words.sizes, n_rows) / n_words,
        words_per_line=words.counts / n_lines.clip(min=1),
        different_word_share=n_distinct_words / n_words,
        top_word_share=top_word_count / n_words,
        stutter_share=np.bincount(
            row_ids[~run_start_mask(row_ids, hashes)], minlength=n_rows
        )
        / n_words,
        repeated_trigram_share=(n_trigrams - n_distinct_trigrams)
        / n_trigrams.clip(min=1),
        repeated_line_share=(n_lines - n_distinct_lines) / n_lines.clip(min=1),
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `STATISTICS` computed over the full text. All values are 0 for null or empty text."""
    return make_text_udf(
        _compute_statistics,
        "struct<" + ", ".join(f"{name}: double" for name in STATISTICS) + ">",
    )(text)


def train_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Fit a rule ensemble on the `text` of at most `max_examples` documents and their 0/1 `label`, joined on `doc_id`.

    Null labels are ignored, and duplicate rows count once. If either class is missing, the model predicts the smoothed
    fraction of positive examples.
    """
    examples = sample_labelled_docs(docs, labels, max_examples)
    features = examples.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    deduped = features.groupBy("doc_id", "label").agg(
        F.max("statistics").alias("statistics")
    )
    sample = (
        deduped.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    return fit_rule_ensemble(
        {name: sample[name].to_numpy() for name in STATISTICS},
        sample["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's `doc_id`, `statistics` and quality `score` (0 to 1) from the compiled rules.

    The score depends only on the text. Null text is treated as empty. Duplicate rows and rows with a null ID are
    scored normally, and other columns are ignored.
    """
    features = docs.select("doc_id", text_statistics("text").alias("statistics"))
    return features.withColumn("score", model.probability(col("statistics")))
