"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from smeltwork.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)
from smeltwork.llm.frames import iter_row_blocks, iter_text_blocks
from smeltwork.llm.words import NOT_SPACE, TokenizedTexts
from smeltwork.operators.batches import Batch

SEQUENCE_TOKENS = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")
# Each distinct word is encoded once per block of this size.
_BLOCK_BYTES = 40 << 20
_ENCODE_BATCH_SIZE = 512
# Split a word into its leading Latin letters and the rest, unless another letter or combining mark might follow them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_LETTER_PREFIX_PATTERN = rf"(?s)^(?P<run>[{_LETTERS}]+)(?P<rest>$|[!-@].*)"


@dataclass(frozen=True)
class TokenizerConfig:
    """The path of a `tokenizers` file and the end-of-document token id.

    Set `by_word` only if the tokenizer lowercases, drops whitespace and encodes each run of letters independently. Each
    distinct word in a block is then encoded only once, which produces the same ids many times faster.
    """

    path: str
    end_id: int = 0
    by_word: bool = False

    @classmethod
    def word_bpe(cls, directory: str | None = None) -> TokenizerConfig:
        """Return the config for the lowercasing BPE with end-of-word markers in `directory` (default TOKENIZER_DIR)."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
            by_word=True,
        )


def _encode_deduplicated(
    values: pa.Array, encode: Callable[[str], list[int]]
) -> pa.Array:
    """Encode strings as a binary column of token ids, calling `encode` once per distinct string."""
    dict_array = values.dictionary_encode()
    encoded_batches = []
    for offset in range(0, len(dict_array.dictionary) + 1, _ENCODE_BATCH_SIZE):
        batch = np.asarray(dict_array.dictionary.slice(offset, _ENCODE_BATCH_SIZE))
        ids = pa.array(list(map(encode, batch)), pa.list_(pa.uint32()))
        encoded_batches.append(
            to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
        )
    return pa.concat_arrays(encoded_batches).take(dict_array.indices)


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated token ids and per-text offsets for each block of texts."""
    for block in iter_text_blocks(texts):
        encoded = [
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in block.to_pylist()
        ]
        yield np.concatenate(
            [np.array(ids, TOKEN_ID_DTYPE) for ids in encoded]
        ), sizes_to_offsets([len(ids) for ids in encoded])


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the same output as `_encode_full_texts`, encoding each distinct word once.

    Plain runs of letters skip the expensive normalization and pre-tokenization steps.
    """
    word_blocks = (
        TokenizedTexts.of(block, NOT_SPACE, lower=False)
        for block in iter_text_blocks(texts)
    )
    spellings, word_offsets_by_block = zip(
        *((words.spellings(), words.bounds) for words in word_blocks)
    )
    spellings = pa.chunked_array(spellings).dictionary_encode().combine_chunks()
    distinct_words = spellings.dictionary.cast(pa.string())
    prefix, rest = pc.extract_regex(distinct_words, _LETTER_PREFIX_PATTERN).flatten()

    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    letters = re.findall(f"[{_LETTERS}]", bytes(range(256)).decode("latin-1"))
    char_map = {ord(char): pre_tokenize(normalize(char))[0][0] for char in letters}
    tokenize = tokenizer.model.tokenize

    def encode_prefix(text: str) -> list[int]:
        return [
            token.id
            for token in tokenize(text if text.isascii() else text.translate(char_map))
        ]

    prefix_ids = _encode_deduplicated(
        pc.utf8_lower(prefix.fill_null("")), encode_prefix
    )
    rest_ids = _encode_deduplicated(
        rest.fill_null(distinct_words),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )
    ids_by_word = pc.binary_join_element_wise(prefix_ids, rest_ids, b"")
    word_indices = spellings.indices
    for word_offsets in word_offsets_by_block:
        data, byte_offsets = get_bytes_and_offsets(
            ids_by_word.take(word_indices[: word_offsets[-1]])
        )
        word_indices = word_indices[word_offsets[-1] :]
        yield data.view(TOKEN_ID_DTYPE), byte_offsets[
            word_offsets
        ] // TOKEN_ID_DTYPE.itemsize


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    end_id: int,
    max_tokens: int,
) -> Batch:
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_tokens)
    rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[rows] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], end_id), sizes_to_offsets(piece_lengths)
            ),
        }
    )


def tokenize_documents(
    docs: DataFrame, config: TokenizerConfig, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append the end-of-document id, and split it into pieces of at most `max_tokens` ids.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (packed little-endian uint32). Null or empty text gives one piece with only the end-of-document id. Duplicate
    rows and rows with a null id are encoded like any other, and other columns are ignored.
    """
    tokenizer_json = Path(config.path).read_text(encoding="utf-8")
    encode = _encode_by_word if config.by_word else _encode_full_texts

    def tokenize_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
        tokenizer = None
        for block, texts in iter_row_blocks(batches, "text", _BLOCK_BYTES):
            tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json)
            doc_ids = block["doc_id"]
            tokenizer.no_truncation()
            tokenizer.no_padding()
            for ids, offsets in encode(tokenizer, texts):
                yield _split_into_pieces(
                    doc_ids, ids, offsets, config.end_id, max_tokens
                )
                doc_ids = doc_ids[len(offsets) - 1 :]

    doc_id_ddl = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    return docs.select("doc_id", "text").mapInArrow(
        tokenize_batches,
        f"{doc_id_ddl}, piece int, start long, length long, ids binary",
    )
