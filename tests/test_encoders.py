"""Test text encoders using synthetic texts and a small stub in place of the pretrained model."""

import sys
import weakref
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer, models, pre_tokenizers

from smeltwork.operators import encoders
from smeltwork.operators.batches import normalize_rows
from smeltwork.operators.word_vectors import train_word_vectors
from smeltwork.plans.documents import layers, queries
from smeltwork.plans.retrieval.text_search import (
    retrieve_passages,
    search_stored_embeddings,
)
from smeltwork.sources.tables import read_table
from tests import samples
from tests.compare import assert_same_frames, rows


def make_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, chunk_text string")


def test_embeddings_are_independent_of_batch_size_and_partitioning(spark):
    texts_df = make_texts_df(
        spark, [None, " ", *(samples.prose(40, seed) for seed in range(100))]
    )
    embeddings_df = encoders.embed_text(texts_df.coalesce(1))
    assert_same_frames(
        encoders.embed_text(texts_df.repartition(5), batch_size=7), embeddings_df
    )
    norms = np.linalg.norm(
        [vector for _, vector in rows(embeddings_df, "id", "embedding")], axis=1
    )
    np.testing.assert_allclose(norms, [0, 0] + [1] * 100, atol=1e-6)


def test_encoder_loads_once_per_task_and_batch_size_is_capped_at_64(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load():
        load_count.add(1)
        return lambda texts: np.array([[len(texts), 1]] * len(texts))

    encoder = encoders.Encoder("counting", load)
    vectors = rows(
        encoders.embed_text(make_texts_df(spark, ["x"] * 150).coalesce(1), encoder),
        "embedding",
    )
    assert [round(size / scale) for ((size, scale),) in vectors] == [22] * 22 + [
        64
    ] * 128
    assert load_count.value == 1


def test_embeddings_are_emitted_incrementally_to_bound_memory(spark):
    def load():
        batch_refs = []

        def encode(texts):
            retained_count = sum(len(ref()) for ref in batch_refs if ref() is not None)
            vectors = np.array([[retained_count, 1]] * len(texts))
            batch_refs.append(weakref.ref(vectors))
            return vectors

        return encode

    embeddings_df = encoders.embed_text(
        make_texts_df(spark, ["x"] * 3000).coalesce(1),
        encoders.Encoder("watching", load),
    )
    retained_counts = [
        round(count / scale) for ((count, scale),) in rows(embeddings_df, "embedding")
    ]
    assert len(retained_counts) == 3000 and max(retained_counts) <= 512


def test_retrieval_raises_on_embedding_dimension_mismatch(spark):
    chunks_df = spark.createDataFrame(
        [("a", "cats purr"), ("b", "dogs bark")], "chunk_id string, chunk_text string"
    )
    questions_df = spark.createDataFrame(
        [(1, "dogs")], "question_id long, question_text string"
    )
    low_dim_encoder = encoders.hashing_encoder(dim=50)
    embeddings_df = encoders.embed_text(chunks_df, low_dim_encoder)
    assert rows(
        retrieve_passages(questions_df, embeddings_df, low_dim_encoder, k=1), "chunk_id"
    ) == [("b",)]
    with pytest.raises(Exception, match="different dimensions"):
        retrieve_passages(questions_df, embeddings_df).collect()


def message(*fields):
    """Serialize (field number, value) pairs as a protobuf message. Values may be small integers, strings or bytes."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(field_number * 8 + 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture
def onnx_model(tmp_path):
    """Write an ONNX model that one-hot encodes the tokens `unknown`, `cat` and `dog`, and return its path."""
    tokenizer = Tokenizer(
        models.WordLevel({"unknown": 0, "cat": 1, "dog": 2}, unk_token="unknown")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def make_value_info(name, element_type):
        return message((1, name), (2, message((1, message((1, element_type))))))

    float32, int64 = 1, 7
    weights = message(
        (1, 3),
        (1, 3),
        (2, float32),
        (8, "weights"),
        (9, np.eye(3, dtype="<f4").tobytes()),
    )
    gather_node = message(
        (1, "weights"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
    )
    io_fields = (11, make_value_info("input_ids", int64)), (
        12,
        make_value_info("tokens", float32),
    )
    graph = message((1, gather_node), (2, "lookup"), (5, weights), *io_fields)
    (tmp_path / "model.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    return str(tmp_path / "model.onnx")


def test_onnx_encoder_ignores_padding_and_does_not_truncate_long_texts(onnx_model):
    encode = encoders.onnx_encoder(onnx_model, max_tokens=4)()
    assert encode(["cat " * 9 + "dog", "", "dog fish"]).tolist() == [
        [0, 9, 1],
        [0, 0, 0],
        [1, 0, 1],
    ]


def test_chunks_are_embedded_with_configured_sentence_model(
    spark, tmp_path, configure, onnx_model
):
    configure(queries.SENTENCE_MODEL_SETTING, onnx_model)
    input_dir = samples.write_tables(
        tmp_path,
        pdf_pages=[samples.make_page("a.pdf", 1, "cat cat cat dog dog dog dog")],
    )
    (chunk,) = queries.sentence_model_embeddings(spark, input_dir).collect()
    assert chunk.embedding == pytest.approx([0, 0.6, 0.8])


def test_missing_sentence_model_raises_without_fallback(spark, odd_dir):
    with pytest.raises(LookupError, match=queries.SENTENCE_MODEL_SETTING):
        queries.sentence_model_embeddings(spark, odd_dir)


def test_sentence_transformer_loads_once_and_does_not_truncate_long_texts(monkeypatch):
    loaded_models = []

    def encode(texts, **_):
        return np.array(
            [
                np.mean(
                    [[word == "cat", word == "dog"] for word in text.split()[:4]], 0
                )
                for text in texts
            ]
        )

    def make_fake_transformer(name):
        loaded_models.append(name)
        return SimpleNamespace(
            encode=encode,
            max_seq_length=4,
            tokenizer=lambda text, **_: {"input_ids": text.split()},
        )

    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=make_fake_transformer),
    )
    for _ in range(2):
        deserialized_encoder = cloudpickle.loads(
            cloudpickle.dumps(encoders.pretrained_encoder("some-model"))
        )
        np.testing.assert_allclose(
            deserialized_encoder()(["cat " * 9 + "dog", "dog"]), [[9, 1], [0, 1]]
        )
    assert loaded_models == ["some-model"]


def test_stored_embeddings_require_matching_encoder_and_survive_failed_migration(
    spark, store
):
    layers.write_chunks(
        store,
        samples.make_dataframe(
            spark, "pdf_pages", [samples.make_page("a.pdf", 1, "dogs bark")]
        ),
    )
    layers.build_embeddings(store)
    questions_df = spark.createDataFrame(
        [(1, "dogs")], "question_id long, question_text string"
    )
    old_encoder = encoders.HASHING_ENCODER
    new_encoder = encoders.hashing_encoder(algorithm="sha256")
    with pytest.raises(Exception, match="division by zero"):
        layers.migrate_embeddings(
            store, encoders.Encoder(new_encoder.name, lambda: 1 / 0)
        )
    for matching, mismatched in (
        (old_encoder, new_encoder),
        (new_encoder, old_encoder),
    ):
        assert rows(
            search_stored_embeddings(store, questions_df, matching), "chunk_id", "score"
        ) == [("a.pdf_1_0", 0.707107)]
        with pytest.raises(ValueError, match=f"come from {matching.name}"):
            search_stored_embeddings(store, questions_df, mismatched)
        layers.migrate_embeddings(store, new_encoder)


def test_rare_terms_in_large_vocabulary_affect_embedding(spark):
    corpus = [
        " ".join(f"term{(100 * doc_id + n) % 60_000}" for n in range(200))
        for doc_id in range(600)
    ]
    texts_df = make_texts_df(spark, [*corpus, "term7 hapax", "?!"]).coalesce(2)
    encode = train_word_vectors(texts_df, dimensions=4).encoder()()
    rare_terms = [f"term{n}" for n in range(9990, 10_000)] + ["hapax"]
    baseline, *with_rare_terms = normalize_rows(
        encode(["term1", *(f"term1 {term}" for term in rare_terms)])
    )
    assert all(np.abs(vector - baseline).max() > 1e-6 for vector in with_rare_terms)
    assert encode(["?!"]).any()


def test_trained_encoder_returns_unit_vectors_for_edge_case_chunks(spark, odd_dir):
    chunks = queries.corpus_trained_encoder(spark, odd_dir).toPandas()
    np.testing.assert_allclose(
        np.linalg.norm(np.stack(chunks.embedding), axis=1), 1, atol=1e-6
    )


def test_trained_encoder_matches_unseen_texts_by_topic_without_word_overlap(spark):
    rng = np.random.default_rng(0)
    topics = [[f"topic{topic}word{word}" for word in range(40)] for topic in range(8)]
    corpus = [
        " ".join([*rng.choice(topics[i % 8], 12), "the", "of"]) for i in range(800)
    ]
    encode = train_word_vectors(make_texts_df(spark, corpus), dimensions=8).encoder()()
    left, right = (
        normalize_rows(encode([" ".join(words[offset::2][:5]) for words in topics]))
        for offset in (0, 1)
    )
    np.testing.assert_allclose(left @ right.T, np.eye(8), atol=0.1)


def test_chunk_embeddings_cluster_by_document(spark, data_dir):
    chunks = (
        queries.corpus_trained_encoder(spark, data_dir)
        .toPandas()
        .drop_duplicates("chunk_text")
    )
    vectors = np.stack(chunks.embedding)
    filenames = chunks.filename.to_numpy()
    same_document = filenames[:, None] == filenames
    same_page = same_document & (
        chunks.page_number.to_numpy()[:, None] == chunks.page_number.to_numpy()
    )
    nearest_on_other_page = np.where(same_page, -1, vectors @ vectors.T).argmax(axis=1)
    assert (
        filenames[nearest_on_other_page] == filenames
    ).mean() > 4 * same_document.mean()


def test_loaded_encoder_matches_trained_encoder(spark, odd_dir, store):
    chunks_df = layers.write_chunks(store, read_table(spark, odd_dir, "pdf_pages"))
    trained_encoder = layers.train_encoder(store)
    assert_same_frames(
        encoders.embed_text(chunks_df, layers.load_encoder(store)),
        encoders.embed_text(chunks_df, trained_encoder),
    )
