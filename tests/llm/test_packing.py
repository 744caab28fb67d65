import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from smeltwork.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from smeltwork.llm.packing import assemble_sequences, pack_sequences
from smeltwork.llm.tokens import TOKEN_ID_DTYPE, TokenizerConfig, tokenize_documents
from tests.compare import rows
from tests.llm.corpora import documents, prose, with_clashing_columns


def optimal_bin_count(lengths, capacity):
    @cache
    def find_min_bins(index, loads):
        if index == len(lengths):
            return len(loads)
        next_states = [
            (*loads[:i], load + lengths[index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            find_min_bins(index + 1, tuple(sorted(state)))
            for state in next_states
            if max(state) <= capacity
        )

    return find_min_bins(0, ())


def assert_packed(bins, lengths, capacity):
    assert sorted(length for bin_lengths in bins for length in bin_lengths) == sorted(
        lengths
    )
    assert all(0 < sum(bin_lengths) <= capacity for bin_lengths in bins)


def assert_gapless(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=11), st.integers(0, 60)
)
def test_full_search_is_optimal_and_truncated_search_is_no_worse_than_best_fit(
    lengths, max_steps
):
    full_result = complete_bins(lengths, 30, 10**7)
    truncated_result = complete_bins(lengths, 30, max_steps)
    assert_packed(full_result, lengths, 30)
    assert_packed(truncated_result, lengths, 30)
    assert (
        bin_count_lower_bound(lengths, 30)
        <= len(full_result)
        == optimal_bin_count(lengths, 30)
    )
    assert len(truncated_result) <= len(best_fit_decreasing(lengths, 30))


def test_bin_completion_beats_best_fit_on_exact_triples():
    rng = random.Random(3)
    pairs = [(rng.randint(380, 490), rng.randint(251, 259)) for _ in range(12)]
    lengths = [length for a, b in pairs for length in (a, b, 1000 - a - b)]
    assert (
        len(complete_bins(lengths, 1000, 10**6))
        == 12
        < len(best_fit_decreasing(lengths, 1000))
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_packed_sequences(spark, file):
    config = TokenizerConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], file), by_word=file.startswith("word")
    )
    edge_case = "It's  ΣΑΣ\u00a0İ e\u0301 \u0301x <|endoftext|>a <|ENDOFTEXT|> 12,5\x1f\x0b😀 \u2003 's\0"
    symbols = [*map(chr, range(256)), *"aest '\u0301\u0338İẞ" * 9, "<|endoftext|>"]
    noise = "".join(random.Random(0).choices(symbols, k=20_000))
    texts = [
        None,
        "",
        " \n",
        "\u00a0",
        edge_case,
        noise,
        "a " * 63,
        "a " * 64,
        prose(1, 5000),
        "same",
        "same",
    ]
    packed_df = pack_sequences(
        tokenize_documents(with_clashing_columns(documents(spark, texts)), config, 64),
        64,
    )
    assert_gapless(packed_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for doc_id, piece, start, sequence_id, offset, length in rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    ):
        assert start == 64 * piece == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    tokenizer = Tokenizer.from_file(config.path)
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_sharded_packing_is_within_one_percent_of_lower_bound(spark):
    lengths = [
        min(512, 1 + int(length))
        for length in np.random.default_rng(0).lognormal(4.7, 0.8, 3000)
    ] + [90] * 1500
    chunks_df = with_clashing_columns(
        spark.createDataFrame([(n, -1) for n in lengths], "length long, offset long")
    )
    packed_df = pack_sequences(chunks_df, 512, shard_pieces=400)
    assert rows(packed_df, "length", "shard") == [
        (length, "mine") for length in sorted(lengths)
    ]
    assert assert_gapless(packed_df, 512) <= 1.01 * bin_count_lower_bound(lengths, 512)


def test_chunks_with_invalid_lengths_are_not_packed(spark):
    chunks_df = spark.createDataFrame([(None,), (0,), (9,), (8,)], "length int")
    assert rows(pack_sequences(chunks_df, 8), "length", "offset") == [
        (None, None),
        (0, None),
        (8, 0),
        (9, None),
    ]


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_sequences(
            tokenize_documents(documents(spark, []), TokenizerConfig.word_bpe())
        ).collect()
        == []
    )


def test_task_retries_do_not_drop_or_duplicate_chunks(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    chunks_df = spark.range(0, 300, 1, 3).selectExpr("id", "id % 60 + 1 AS length")
    packed_df = pack_sequences(
        chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema), 64
    )
    assert rows(packed_df) == rows(pack_sequences(chunks_df, 64))
