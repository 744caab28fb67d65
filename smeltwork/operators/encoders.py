"""Compute text embeddings on the executors with a pluggable encoder."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from smeltwork.functions.vectors import EMBEDDING_DIM
from smeltwork.operators.batches import from_matrix, normalize_rows

# Returns a matrix with one row per text.
EncodeFn = Callable[[Sequence[str]], np.ndarray]

BATCH_SIZE = 64
# A task emits its vectors once it has buffered about this many.
MAX_BUFFERED_VECTORS = 512
SENTENCE_MODEL = "all-MiniLM-L6-v2"
WORD_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Encoder:
    """A lazily loaded text encoder. Embeddings are comparable only if their encoders have the same `name`.

    Each task calls the encoder once, which runs `load` and returns the encoding function.
    """

    name: str
    load: Callable[[], EncodeFn] = field(repr=False)

    def __call__(self) -> EncodeFn:
        return self.load()


def _worker_cached_encoder(name: str, load: Callable[[], EncodeFn]) -> Encoder:
    """Create an encoder whose model is cached across tasks in the same Python worker."""

    def get_or_load() -> EncodeFn:
        # Each task deserializes its own copy of this module's globals, so cache models in a worker-local module.
        model_cache = vars(
            sys.modules.setdefault("smeltwork_models", ModuleType("smeltwork_models"))
        )
        if name not in model_cache:
            model_cache[name] = load()
        return model_cache[name]

    return Encoder(name, get_or_load)


def hashing_encoder(dim: int = EMBEDDING_DIM, algorithm: str = "md5") -> Encoder:
    """Create a feature hashing encoder. It needs no model and captures word overlap, not semantic similarity.

    The first eight hex digits of a word's digest select a bucket. An even ninth digit adds 1 to it, an odd one -1.
    """

    def load() -> EncodeFn:
        @lru_cache(WORD_CACHE_SIZE)
        def hash_to_signed_bucket(word: str) -> int:
            digest = hashlib.new(
                algorithm, word.encode(), usedforsecurity=False
            ).hexdigest()
            return int(digest[:8], 16) % dim * 2 + int(digest[8], 16) % 2

        def encode(texts: Sequence[str]) -> np.ndarray:
            words = [text.split() for text in texts]
            buckets = np.fromiter(
                map(hash_to_signed_bucket, chain.from_iterable(words)), dtype=np.int64
            )
            buckets += np.repeat(np.arange(len(texts)) * dim * 2, list(map(len, words)))
            counts = np.bincount(buckets, minlength=len(texts) * dim * 2).reshape(
                len(texts), dim, 2
            )
            return counts[..., 0] - counts[..., 1]

        return encode

    return Encoder(f"hashing:{algorithm}:{dim}", load)


HASHING_ENCODER = hashing_encoder()


def sentence_transformer_encoder(model: str = SENTENCE_MODEL) -> Encoder:
    """Create an encoder from a model name or path. Executors need the optional sentence-transformers package.

    To avoid truncation, long texts are recursively halved until each part fits, and the parts' embeddings are pooled.
    """

    def load() -> EncodeFn:
        from sentence_transformers import SentenceTransformer

        transformer = SentenceTransformer(model)

        def split_to_fit(text: str) -> list[tuple[str, int]]:
            n_tokens = len(
                transformer.tokenizer(text, truncation=False, verbose=False)[
                    "input_ids"
                ]
            )
            if n_tokens <= transformer.max_seq_length or len(text) < 2:
                return [(text, n_tokens)]
            space_idx = text.rfind(" ", len(text) // 4 + 1, len(text) // 2 + 1)
            split_idx = space_idx if space_idx > 0 else len(text) // 2
            return split_to_fit(text[:split_idx]) + split_to_fit(text[split_idx:])

        def encode(texts: Sequence[str]) -> np.ndarray:
            windows = list(map(split_to_fit, texts))
            parts, token_counts = zip(*chain.from_iterable(windows))
            vectors = transformer.encode(
                list(parts), batch_size=len(texts), show_progress_bar=False
            )
            return np.add.reduceat(
                vectors * np.array(token_counts)[:, None],
                np.cumsum([0, *map(len, windows[:-1])]),
            )

        return encode

    return _worker_cached_encoder(f"sentence-transformers:{model}", load)


def onnx_encoder(model_path: str, max_tokens: int = 256) -> Encoder:
    """A pretrained model in an ONNX file that the executors can open, with its `tokenizer.json` beside it.

    Token vectors are pooled. A text beyond `max_tokens` is read in several windows, so none of it is lost.
    """

    def load() -> EncodeFn:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(
            str(Path(model_path).with_name("tokenizer.json"))
        )
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model_path, options)

        def sum_token_embeddings(windows: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array(list(map(len, windows)))
            mask = (np.arange(max(lengths.max(), 1)) < lengths[:, None]).astype(
                np.int64
            )
            input_ids = np.zeros_like(mask)
            input_ids[mask > 0] = list(chain.from_iterable(windows))
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(mask),
            }
            token_embeddings = session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]
            return np.einsum("wt,wtd->wd", mask, token_embeddings)

        def encode(texts: Sequence[str]) -> np.ndarray:
            windows = [
                [part.ids for part in (enc, *enc.overflowing)]
                for enc in map(tokenizer.encode, texts)
            ]
            sums = np.vstack(
                [
                    sum_token_embeddings(batch)
                    for batch in batched(chain.from_iterable(windows), len(texts))
                ]
            )
            return np.add.reduceat(sums, np.cumsum([0, *map(len, windows[:-1])]))

        return encode

    return _worker_cached_encoder(f"onnx:{model_path}:{max_tokens}", load)


def pretrained_encoder(model: str) -> Encoder:
    """Return an ONNX encoder for a `.onnx` file, otherwise a sentence-transformers encoder."""
    return (
        onnx_encoder(model)
        if model.endswith(".onnx")
        else sentence_transformer_encoder(model)
    )


def embed_text(
    df: DataFrame,
    encoder: Encoder = HASHING_ENCODER,
    column: str = "chunk_text",
    batch_size: int = BATCH_SIZE,
    element_type: str = "float",
) -> DataFrame:
    """Append the L2-normalized `embedding` of a text column. Zero vectors stay zero; nulls encode as empty strings."""
    buffer_size = batch_size * max(MAX_BUFFERED_VECTORS // batch_size, 1)

    @arrow_udf(f"array<{element_type}>")
    def embed(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder()
        for texts in text_batches:
            for offset in range(0, len(texts), buffer_size):
                block = texts.slice(offset, buffer_size).fill_null("").to_pylist()
                vectors = normalize_rows(
                    np.vstack(
                        [encode(batch) for batch in batched(block, batch_size)],
                        dtype=np.float64,
                    )
                )
                yield from_matrix(
                    vectors.astype(np.float32) if element_type == "float" else vectors
                )

    return df.withColumn("embedding", embed(column))
