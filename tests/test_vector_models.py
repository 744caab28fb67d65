"""Check approximate search, IVF indexing, PCA and the relevance model against brute-force NumPy results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from smeltwork.operators import approximate_search
from smeltwork.operators.search import Search
from smeltwork.operators.vectors import filter_valid_embeddings
from smeltwork.plans.retrieval import feedback, index, queries
from smeltwork.sources.tables import read_table
from tests import samples
from tests.compare import assert_same_frames, rows


@pytest.fixture(params=["large", "tiny", "odd beyond limits"])
def folder(request, data_root, tiny_dir, odd_dir):
    if request.param == "odd beyond limits":
        request.getfixturevalue("beyond_limits")
    return {"large": str(data_root / "sf0.1"), "tiny": tiny_dir}.get(
        request.param, odd_dir
    )


def unit(vectors):
    return vectors.div(np.linalg.norm(vectors, axis=1), axis=0)


def unit_vectors(folder, table_name, key):
    """Return the valid 384-dimensional embeddings, L2-normalized, one per row and sorted by key."""
    table = pd.read_parquet(f"{folder}/{table_name}.parquet")
    table = table.drop_duplicates(table.columns[0])
    table = table[
        [
            v is not None and len(v) == 384 and np.isfinite(v).all() and v.any()
            for v in table.embedding
        ]
    ]
    return unit(
        pd.DataFrame(np.stack(table.embedding), table[key], dtype=float)
    ).sort_index()


def assert_approximate_top_k(hits, scores, k):
    """Assert that each query has `k` correctly ranked hits with exact scores, and that overall recall@k is high."""
    hits = (
        hits.toPandas()
        .set_axis(["asker", "hit_rank", "found", "score"], axis=1)
        .sort_values("hit_rank")
    )
    assert set(hits.asker) == set(scores.index)
    in_top_k = []
    for query_id, query_hits in hits.groupby("asker"):
        exact_scores = scores.loc[query_id].dropna().round(6)
        assert (
            list(query_hits.hit_rank) == list(range(1, min(k, len(exact_scores)) + 1))
            and query_hits.found.is_unique
        )
        assert list(zip(-query_hits.score, query_hits.found)) == sorted(
            zip(-exact_scores[query_hits.found], query_hits.found)
        )
        in_top_k.extend(query_hits.score >= exact_scores.nlargest(k).min())
    assert np.mean(in_top_k) >= 0.88


def document_question_scores(folder):
    return (
        unit_vectors(folder, "document_questions", "ask_id")
        @ unit_vectors(folder, "chunk_vectors", "chunk_id").T
    )


def test_search_returns_k_hits_when_probed_cells_are_too_small(spark, tiny_dir):
    questions_df, chunks_df = (
        filter_valid_embeddings(read_table(spark, tiny_dir, name))
        for name in ("questions", "chunk_vectors")
    )
    hits = approximate_search.approximate_top_k(
        Search("question_id"), questions_df, chunks_df, 12, recall=0
    )
    assert rows(hits.groupBy("question_id").count()) == rows(
        questions_df.select("question_id", lit(12))
    )


def test_search_maintains_recall_on_unclustered_vectors(spark):
    questions, chunks = (
        pd.DataFrame(vectors)
        for vectors in np.split(
            np.random.default_rng(0).normal(size=(1900, 384)), [400]
        )
    )
    dfs = [
        spark.createDataFrame(
            list(enumerate(vectors.to_numpy().tolist())),
            f"{key} long, embedding array<double>",
        )
        for key, vectors in (("ask_id", questions), ("chunk_id", chunks))
    ]
    hits = approximate_search.approximate_top_k(Search("ask_id"), *dfs, 5)
    assert_approximate_top_k(hits, unit(questions) @ unit(chunks).T, 5)


def test_row_outside_initial_sample_updates_centroids(spark, monkeypatch):
    monkeypatch.setattr(
        approximate_search, "pick_rows", lambda df, *_: df.where("id < 50")
    )
    corpus_df = spark.range(100).selectExpr(
        "id", "array(cos(id), sin(id), if(id = 99, 9D, 0D)) AS embedding"
    )
    (centroids,) = approximate_search.Codebook.train(corpus_df, "id", 100).levels
    assert np.count_nonzero(centroids[:, 2]) == 1


def test_ivf_index_converges_with_no_empty_cells(spark, folder, store):
    result = index.build_ivf_index(store, read_table(spark, folder, "chunk_vectors"))
    result = result.toPandas().set_index("chunk_id").sort_index()
    vectors = unit_vectors(folder, "chunk_vectors", "chunk_id")
    assert list(result.index) == list(vectors.index) and set(result.cell) == set(
        range(16)
    )

    centroids = vectors.groupby(result.cell).mean().to_numpy()
    distances = np.column_stack(
        [np.square(vectors - centroid).sum(axis=1) for centroid in centroids]
    )
    np.testing.assert_allclose(
        result.sq_distance, distances[np.arange(len(result)), result.cell], atol=1e-12
    )
    assert np.mean(result.sq_distance <= distances.min(axis=1) + 1e-12) >= 0.98
    assert (
        result.cell.groupby([vector.tobytes() for vector in vectors.to_numpy()])
        .nunique()
        .max()
        == 1
    )
    np.testing.assert_allclose(
        [centroid for _, centroid in rows(store.read(index.CELL_CENTROIDS))],
        centroids,
        atol=1e-12,
    )


@pytest.mark.parametrize("different", [1, 3, 16])
def test_many_duplicate_vectors_leave_no_empty_cells(spark, store, different):
    chunks = [
        samples.make_chunk_vector(
            "a.pdf", 1, i, samples.vector(i if i < different else 0)
        )
        for i in range(300)
    ]
    result = index.build_ivf_index(
        store, samples.make_dataframe(spark, "chunk_vectors", chunks)
    )
    assert sorted(n for _, n in rows(result.groupBy("cell").count())) == [1] * (
        different - 1
    ) + [301 - different]


def test_ivf_index_is_independent_of_partitioning(spark, data_dir, store):
    chunks_df = read_table(spark, data_dir, "chunk_vectors")
    repartitioned_result = index.build_ivf_index(
        store.beside("again"), chunks_df.repartition(7)
    )
    assert_same_frames(repartitioned_result, index.build_ivf_index(store, chunks_df))


def test_projection_maximizes_explained_variance(spark, folder):
    result = (
        queries.reduce_vector_dimensions(spark, folder)
        .toPandas()
        .set_index("chunk_id")
        .sort_index()
    )
    vectors = unit_vectors(folder, "chunk_vectors", "chunk_id")
    centered = (vectors - vectors.mean()).to_numpy()
    expected = centered @ np.linalg.svd(centered, full_matrices=False).Vh[:32].T
    reduced = np.stack(result.reduced)
    np.testing.assert_allclose(
        reduced * np.sign((reduced * expected).sum(axis=0)), expected, atol=1e-6
    )
    np.testing.assert_allclose(result.kept, np.square(expected).sum(axis=1), atol=6e-7)
    np.testing.assert_allclose(
        result.kept + result.lost, np.square(centered).sum(axis=1), atol=1.1e-6
    )


def test_questions_and_chunks_use_same_projection(spark, odd_dir, store):
    chunks_df, questions_df = (
        read_table(spark, odd_dir, name) for name in ("chunk_vectors", "questions")
    )
    index.fit_projection(store, chunks_df)
    matching_dfs = (
        chunks_df.where("chunk_id = 'a.pdf_1_0'"),
        questions_df.where("question_id = 0"),
    )
    assert_same_frames(
        *(index.project(store, df).select("kept", "reduced") for df in matching_dfs)
    )


def area_under_curve(scores, relevant):
    positives = relevant.sum()
    negatives = (~relevant).sum()
    return (scores.rank()[relevant].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_relevance_model_ranks_and_is_calibrated_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    result = queries.relevance_model(spark, folder).toPandas().sort_values("label_id")
    scores = (
        unit_vectors(folder, "questions", "question_id")
        @ unit_vectors(folder, "chunk_vectors", "chunk_id").T
    )
    labels = (
        pd.read_parquet(f"{folder}/relevance_labels.parquet")
        .dropna()
        .query("label_id % 5 == 0")
    )
    labels = labels[
        labels.question_id.isin(scores.index) & labels.chunk_id.isin(scores.columns)
    ]
    assert list(result.label_id) == sorted(labels.label_id)
    assert list(result.cosine) == [
        round(scores.at[pair], 6) for pair in zip(result.question_id, result.chunk_id)
    ]
    assert result.probability.between(0, 1).all()
    assert (
        area_under_curve(result.probability, result.relevant)
        >= area_under_curve(result.cosine, result.relevant) - 0.01
    )
    assert result.probability.mean() == pytest.approx(result.relevant.mean(), abs=0.05)


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    labels = [
        (
            label | {"relevant": not label["relevant"]}
            if label["label_id"] % 5 == 0
            else label
        )
        for label in samples.edge_case_labels()
        if label["relevant"] is not None
    ]
    flipped_dir = samples.write_tables(
        tmp_path,
        relevance_labels=labels,
        questions=samples.edge_case_questions(),
        chunk_vectors=samples.edge_case_chunk_vectors(),
    )
    assert_same_frames(
        *(
            queries.relevance_model(spark, folder).drop("relevant")
            for folder in (flipped_dir, odd_dir)
        )
    )


def test_single_class_labels_yield_smoothed_prior(spark, store):
    train_df = spark.createDataFrame(
        [(0.1, 9, True), (0.9, 9, True)],
        "score double, word_count int, relevant boolean",
    )
    feedback.train_relevance(store, train_df)
    np.testing.assert_allclose(
        rows(feedback.predict_relevance(store, train_df), "probability"),
        [[0.75], [0.75]],
    )
