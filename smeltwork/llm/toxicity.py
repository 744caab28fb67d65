"""Toxicity scoring with multiple-instance learning: sentence-level scores are learned from document-level labels.

A document is a bag of sentences. The probability that a sentence is toxic increases with the weights of its *cues*
(word and stem features), and is 0 if it has none. Documents are scored with a leaky noisy-OR: one is toxic if any
sentence is, or for a reason that no cue explains (the leak). Length alone therefore never makes a document toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, exp, greatest, lit, log, when

from smeltwork.llm.arrays import (
    run_start_mask,
    to_list_array,
    offsets_to_parent_indices,
    mix64,
    to_struct_array,
)
from smeltwork.llm.frames import sample_labelled_docs, iter_row_blocks, make_text_udf
from smeltwork.llm.words import ALPHANUMERIC, TokenizedTexts, byte_class
from smeltwork.operators.batches import Batch

MAX_EXAMPLES = 50_000
MAX_CUES = 4096
THRESHOLD = 0.5
_SENTENCE_END = byte_class(rb"[.!?\n]")
# Prefix lengths used as stems, since inflected forms of a word share a prefix.
_STEM_BYTES = (4, 6, 8)
# Baseline log-odds to which a sentence's cue weights are added.
_BIAS = -4.0
# G-statistic thresholds for a cue to become a candidate, and to stay significant across a million comparisons.
_CUE_SIGNIFICANCE_THRESHOLD = 6.63
_STRONG_EVIDENCE_THRESHOLD = 20.0
# Strength of the L2 penalty that pulls each weight towards its count-based prior.
_PRIOR_PRECISION = 0.1
_TRAINING_STEPS = 300


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature ids, covering each word and its stems."""
    parts = [
        (np.arange(len(words.starts)), words.hashes()),
        *map(words.stems, _STEM_BYTES),
    ]
    word_idx, feature_ids = map(np.concatenate, zip(*parts))
    return word_idx, feature_ids.view(np.int64)


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that a sentence is non-toxic. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class _CueSentences:
    """Sentences containing a cue: their source `row` and byte offsets, plus the distinct (`sentence`, `cue`) pairs."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cues: np.ndarray) -> _CueSentences:
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        word_idx, feature_ids = _extract_features(words)
        cue_idx = pc.index_in(feature_ids, pa.array(cues)).fill_null(-1).to_numpy()
        word_idx = word_idx[cue_idx >= 0]
        cue_idx = cue_idx[cue_idx >= 0]
        stride = len(cues) + 1
        ends = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_SENTENCE_END), bool)
        )
        end_idx, cue_idx = np.divmod(
            np.unique(np.searchsorted(ends, words.starts[word_idx]) * stride + cue_idx),
            stride,
        )
        end_idx, sentence_idx = np.unique(end_idx, return_inverse=True)
        start = words.starts[np.searchsorted(words.starts, ends[end_idx - 1])]
        row = np.searchsorted(words.text_starts, start, side="right") - 1
        return cls(
            row,
            start - words.text_starts[row],
            ends[end_idx] - words.text_starts[row],
            sentence_idx,
            cue_idx,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A leaky noisy-OR model: the cues' feature ids, their weights, and the leak hazard."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return each text's `score` and the `sentences` that score at or above the threshold."""
        matches = _CueSentences.of(texts, self.cues)
        hazards = _hazard(np.bincount(matches.sentence, self.weights[matches.cue]))
        scores = -np.expm1(-hazards)
        row, start, end, scores = (
            arr[scores >= threshold]
            for arr in (matches.row, matches.start, matches.end, scores)
        )
        snippets = [
            texts[r].as_buffer()[lo:hi].to_pybytes()
            for r, lo, hi in zip(row, start, end)
        ]
        sentences = to_struct_array(
            start=start, end=end, score=scores, text=pa.array(snippets, pa.string())
        )
        total_hazard = self.leak + np.bincount(matches.row, hazards, len(texts))
        return to_struct_array(
            score=-np.expm1(-total_hazard),
            sentences=to_list_array(sentences, row, len(texts)),
        )

    def function(
        self, threshold: float = THRESHOLD
    ) -> Callable[[Column | str], Column]:
        """Wrap `judge` in a UDF."""
        return_type = "struct<score: double, sentences: array<struct<start: long, end: long, score: double, text: string>>>"
        return make_text_udf(partial(self.judge, threshold=threshold), return_type)


def _minhash_bucket_bits(words: TokenizedTexts) -> np.ndarray:
    """Assign each text one of 64 bits by its word-trigram MinHash, so near-duplicates usually get the same bit."""
    hashes = words.hashes()
    min_hashes = np.full(len(words.counts), ~np.uint64(0))
    np.minimum.at(
        min_hashes,
        offsets_to_parent_indices(words.bounds)[2:],
        mix64(hashes[:-2] + hashes[1:-1] + hashes[2:]),
    )
    return (np.uint64(1) << min_hashes % 64).view(np.int64)


def _count_features(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield partial counts per block and `feature`.

    `n` counts the examples with the feature, `hits` counts the toxic ones, and `families` is a bitmask of the toxic
    examples' MinHash buckets.
    """
    for block, texts in iter_row_blocks(batches, "text"):
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        labels = block["label"].to_numpy()
        word_idx, feature_ids = _extract_features(words)
        encoded = pa.array(feature_ids).dictionary_encode()
        pairs = np.sort(
            offsets_to_parent_indices(words.bounds)[word_idx] << 32
            | encoded.indices.to_numpy()
        )
        row, code = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
        hits = np.bincount(code, labels[row]).astype(np.int64)
        bucket_masks = np.zeros(len(encoded.dictionary), np.int64)
        np.bitwise_or.at(
            bucket_masks, code, (_minhash_bucket_bits(words) * labels)[row]
        )
        yield pa.record_batch(
            {
                "feature": encoded.dictionary,
                "hits": hits,
                "n": np.bincount(code),
                "families": bucket_masks,
            }
        )


def _select_candidate_cues(
    examples: DataFrame, base_rate: float, max_cues: int
) -> pa.Table:
    """Select the features whose toxicity rate most significantly exceeds `base_rate`, with their `prior` weights."""
    counts = (
        examples.select("text", "label")
        .mapInArrow(_count_features, "feature long, hits long, n long, families long")
        .groupBy("feature")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("n").alias("n"),
            bit_count(bit_or("families")).alias("families"),
        )
    )
    hits, n = col("hits"), col("n")
    # Count duplicates of a toxic document once; otherwise each of its rare words would look like a cue.
    g_stat = (col("families") / greatest(hits, lit(1))) * sum(
        when(
            observed > 0, 2 * observed * log(observed / (n * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in ((hits, base_rate), (n - hits, 1 - base_rate))
    )
    # Most documents containing a true cue should be toxic, regardless of the base rate.
    candidates = counts.filter(
        (col("families") > 1)
        & (hits > n * (1 + base_rate) / 2)
        & (g_stat >= _CUE_SIGNIFICANCE_THRESHOLD)
    )
    confidence = 1 / (1 + exp((_STRONG_EVIDENCE_THRESHOLD - g_stat) / 2))
    prior = confidence * (log((hits + 1) / (n - hits + 1)) - _BIAS)
    return (
        candidates.orderBy(g_stat.desc(), "feature")
        .limit(max_cues)
        .select("feature", prior.alias("prior"))
        .toArrow()
    )


def _build_cue_bags(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    """Encode each text as its distinct per-sentence sets of `cues`, with the number of `sentences` for each set."""
    matches = _CueSentences.of(texts, cues)
    bags = [Counter() for _ in range(len(texts))]
    for row, sentence_cues in zip(
        matches.row,
        to_list_array(matches.cue, matches.sentence, len(matches.row)).to_pylist(),
    ):
        bags[row][tuple(sentence_cues)] += 1
    instance_type = pa.struct(
        [("cues", pa.list_(pa.int32())), ("sentences", pa.int32())]
    )
    return pa.array([sorted(bag.items()) for bag in bags], pa.list_(instance_type))


def _fit_noisy_or(
    bags: pa.Table, priors: np.ndarray, leak: float
) -> tuple[np.ndarray, float]:
    """Fit MAP estimates of the non-negative cue weights and the leak to the bag labels, using Rprop.

    Without the priors, a few cues would explain every example, and cues that only co-occur with them would be lost.
    """
    is_toxic = bags["label"].to_numpy() == 1
    bag_counts = bags["count"].to_numpy()
    instances = bags["bag"].combine_chunks()
    bag_idx = np.asarray(pc.list_parent_indices(instances))
    sentence_counts = instances.flatten().field("sentences").to_numpy()
    cues = instances.flatten().field("cues")
    instance_idx = np.asarray(pc.list_parent_indices(cues))
    cue_idx = cues.flatten().to_numpy()

    params = np.append(priors, np.log(leak))
    step_sizes = np.full_like(params, 0.1)
    prev_grad = np.zeros_like(params)
    for _ in range(_TRAINING_STEPS):
        evidence = np.bincount(instance_idx, params[cue_idx], len(bag_idx))
        leak = np.exp(params[-1])
        hazard = leak + np.bincount(
            bag_idx, sentence_counts * _hazard(evidence), len(is_toxic)
        )
        bag_grad = bag_counts * np.where(
            is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1
        )
        instance_grad = (
            bag_grad[bag_idx] * sentence_counts / (1 + np.exp(-_BIAS - evidence))
        )
        cue_grad = np.bincount(
            cue_idx, instance_grad[instance_idx], len(priors)
        ) + _PRIOR_PRECISION * (params[:-1] - priors)
        # A pseudocount of 0.5 unexplained toxic examples keeps the leak positive.
        grad = np.append(cue_grad, bag_grad.sum() * leak - 0.5)
        step_sizes = (
            step_sizes
            * np.select([grad * prev_grad > 0, grad * prev_grad < 0], [1.2, 0.5], 1)
        ).clip(max=0.5)
        params = params - np.sign(grad) * step_sizes
        prev_grad = grad
        params[:-1] = params[:-1].clip(min=0)
    return params[:-1], float(np.exp(params[-1]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Train a sentence-level toxicity model from document `text` and a 0/1 `label`, joined on `doc_id`.

    Uses at most `max_examples` labelled documents, without truncation. Spark counts all their words and stems and keeps
    the `max_cues` most significant; only bags of those cues are passed to the optimiser. Null labels are ignored. If
    either class is missing, the model scores every text at the smoothed toxicity rate, or 0 with no toxic examples.
    """
    examples = sample_labelled_docs(docs, labels, max_examples)
    label_counts = dict(examples.groupBy("label").count().collect())
    num_toxic = label_counts.get(1, 0)
    num_clean = label_counts.get(0, 0)
    leak = -np.log1p(-num_toxic / (num_toxic + num_clean + 0.5))
    if not num_toxic or not num_clean:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), leak)
    candidates = _select_candidate_cues(
        examples, num_toxic / (num_toxic + num_clean), max_cues
    )
    cues = candidates["feature"].to_numpy()
    bag = make_text_udf(
        partial(_build_cue_bags, cues=cues),
        "array<struct<cues: array<int>, sentences: int>>",
    )("text")
    bags = examples.select("label", bag.alias("bag")).groupBy("label", "bag").count()
    weights, leak = _fit_noisy_or(
        bags.orderBy("label", "bag").toArrow(), candidates["prior"].to_numpy(), leak / 2
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, its `score` from 0 to 1, and the `sentences` that individually meet the threshold.

    Sentences are split on `.`, `!`, `?` and newlines. Each has byte offsets (`start` inclusive, `end` exclusive), a
    `score` and its `text`. Scores depend only on the text, which is never truncated. Null or empty text gets the leak
    probability. Duplicate rows and rows with a null id are scored normally, and other columns are ignored.
    """
    return docs.select(
        "doc_id", model.function(threshold)("text").alias("judged")
    ).select("doc_id", "judged.*")


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that score below the threshold, keeping all columns."""
    return docs.filter(model.function(threshold)("text").score < threshold)
