"""Tests for physical query plans, data skew handling and task retries."""

import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    desc,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    struct,
)

from smeltwork.operators import folding, partitioning
from smeltwork.operators.chunking import chunk_pages
from smeltwork.operators.quantiles import exact_quantiles, ranked_values
from smeltwork.operators.regression import design_matrix
from smeltwork.operators.scoring import COSINE
from smeltwork.operators.search import Search
from smeltwork.plans.retrieval import feedback
from smeltwork.plans.tabular import layers, statistics
from smeltwork.plans.tabular.file_audits import fit_site_models
from smeltwork.plans.tabular.profiles import rollup_cohorts
from smeltwork.plans.tabular.records import LAYOUT, bronze_to_gold
from smeltwork.session import ROWS_PER_TASK, TILE_ROWS
from smeltwork.sources import csv_files
from smeltwork.sources.pdf_files import scan_documents
from smeltwork.sources.tables import SCHEMAS, read_table
from smeltwork.streaming import papers
from tests import samples
from tests.compare import assert_same_frames, rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    return spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id % 101) AS key")


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_cleaning_pushes_down_filters_without_shuffles_or_python_udfs(
    spark, data_dir, plan_of
):
    plan = plan_of(
        bronze_to_gold(read_table(spark, data_dir, "person_records")), "formatted"
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert re.search(
        r"PushedFilters:.*IsNotNull\(age\).*LessThanOrEqual\(height,90.0\)", plan
    )


def test_chunking_tokenizes_each_page_once_without_shuffle(spark, data_dir, plan_of):
    plan = plan_of(chunk_pages(read_table(spark, data_dir, "pdf_pages")))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_extract_all") == 1 and "*(1) Generate" in plan


def test_dataset_filter_prunes_partitions(spark, odd_dir, store, plan_of):
    gold = store.write(
        layers.GOLD, bronze_to_gold(read_table(spark, odd_dir, "person_records"))
    )
    assert re.search(r"PartitionFilters: \[.*= 2\)", plan_of(gold.where("t = 2")))


def test_files_are_listed_on_executors(spark, tmp_path, plan_of):
    landing = samples.make_landing(spark, tmp_path, {"a.pdf": b"", "b/c.pdf": b"x"})
    assert "LocalTableScan" not in plan_of(scan_documents(landing)) + plan_of(
        landing.files()
    )


def test_load_bronze_reads_each_file_once(spark, store, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    read_split = csv_files._read_split
    monkeypatch.setattr(
        csv_files, "_read_split", lambda *args: read_count.add(1) or read_split(*args)
    )
    landing = samples.make_landing(
        spark,
        tmp_path,
        {f"dataset{t}.csv": samples.csv_text(range(3)) for t in range(5)},
    )
    assert (
        layers.load_bronze(
            store, csv_files.CsvFiles.from_landing(landing, LAYOUT)
        ).count()
        == 15
    )
    assert read_count.value == 5


def test_fit_site_models_scans_files_once(spark, data_dir, plan_of):
    assert (
        plan_of(fit_site_models(read_table(spark, data_dir, "dataset_files"))).count(
            "FileScan"
        )
        == 1
    )


def test_rollup_counts_distinct_persons_without_per_cohort_expansion(spark, plan_of):
    # Synthetic records; education and sex change between visits for person "a".
    visits = [
        ("a", "MSc", "M", "2023-01-05"),
        ("a", "Dr", "F", "2023-02-05"),
        ("b", "MSc", "F", "2023-02-30"),
    ]
    records = spark.createDataFrame(
        visits * 2, "person_id string, edu string, sex string, rec_date string"
    )
    numeric_columns = {
        field.column: lit(50.0) for field in LAYOUT.fields if field.numeric
    }
    cohorts = rollup_cohorts(records.withColumns(numeric_columns))
    assert not re.search(
        r"Keys \[\d+\]: \[person_id.*(edu|sex)_group", plan_of(cohorts, "formatted")
    )
    counts = {row[:3]: (row.n_rows, row.n_persons) for row in cohorts.collect()}
    assert counts["all", "all", "all"] == (6, 2) and counts["2023", "all", "all"] == (
        4,
        1,
    )
    assert counts["all", "MSc", "all"] == counts["all", "all", "not_M"] == (4, 2)
    assert (
        counts["unknown", "MSc", "not_M"] == counts["2023-02", "other", "all"] == (2, 1)
    )
    assert len(counts) == 3 * 4 + 7 + 8


def test_read_vectors_for_questions_prunes_partitions(spark, data_dir, store, plan_of):
    chunks = read_table(spark, data_dir, "chunk_vectors")
    papers.write_bucketed_vectors(store, chunks)
    vectors = papers.read_vectors_for_questions(
        store, chunks.select(F.min("filename").alias("filename"))
    )
    assert (
        re.search(r"PartitionFilters: \[[^]]*shelf", plan_of(vectors))
        and 0 < vectors.count() < chunks.count() / 3
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, configure):
    configure("spark.smeltwork.broadcastBytes", 100_000)
    keys = skewed.select("key").distinct()
    assert partitioning.fits_broadcast(
        keys.withColumn("notes", array(struct(lit("short"))))
    )
    assert not partitioning.fits_broadcast(
        keys.withColumn("notes", array(struct(repeat(lit("long"), 300))))
    )
    assert not partitioning.fits_broadcast(
        keys.withColumn("vector", array_repeat(lit(0.5), 384))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, beyond_limits, how):
    lookup = spark.range(100).selectExpr("id DIV 2 AS key", "id AS value")
    assert rows(partitioning.lookup_join(skewed, lookup, ["key"], how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_skewed_key_is_split_across_partitions(spark, skewed, beyond_limits, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    joined = partitioning.lookup_join(skewed, spark.range(101).toDF("key"), ["key"])
    totals = partitioning.running_totals(
        skewed, ["key"], [desc("id")], {"so_far": col("id")}
    )
    assert rows(totals) == rows(
        skewed.select(
            "*", F.sum("id").over(Window.partitionBy("key").orderBy(desc("id")))
        )
    )
    for result in (joined, totals.where("so_far >= 0")):
        assert max_partition_rows(result) < 5 * ROWS_PER_TASK.of(spark)


@pytest.mark.parametrize(("key", "listed"), [("id % 3", 1), ("nullif(id % 2, 0)", 10)])
def test_unlisted_and_null_skewed_keys_are_salted(
    spark, beyond_limits, configure, monkeypatch, key, listed
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 64)
    monkeypatch.setattr(partitioning, "MAX_LISTED_KEYS", listed)
    df = spark.range(6000).selectExpr("id", f"{key} AS key")
    lookup = spark.range(2).selectExpr("id AS key", "7 AS value")
    joined = partitioning.lookup_join(df, lookup, ["key"], "left")
    assert rows(joined) == rows(df.join(lookup, "key", "left"))
    assert max_partition_rows(joined) < 5 * ROWS_PER_TASK.of(spark)


def test_skew_detection_runs_only_when_per_key_bound_exceeds_limit(
    skewed, beyond_limits
):
    failing_df = skewed.where(raise_error("counted").isNull())
    add_salt_count = partitioning.make_salt_count_transform(
        failing_df, ["key"], 3030, "slices", most_per_key=3030
    )
    assert rows(add_salt_count(skewed).select("slices").distinct()) == [(1,)]
    add_salt_count = partitioning.make_salt_count_transform(
        skewed, ["key"], 200, "slices", most_per_key=3030
    )
    assert rows(add_salt_count(skewed).select("slices").distinct()) == [(1,), (16,)]


def make_labeled_corpus(spark):
    """Return labels, questions and chunks with null keys, duplicate rows and an updated relevance label."""
    base_labels = [
        (1, 1, "a", True),
        (2, 1, "a", False),
        (3, 1, "a", None),
        (4, 1, "b", True),
        (5, 2, "a", True),
    ]
    edge_cases = [
        (6, None, "a", True),
        (7, 1, None, True),
        (8, 1, "unknown", True),
        (9, 3, "a", True),
        (10, 2, "c", False),
    ]
    labels = spark.createDataFrame(
        (base_labels + edge_cases) * 2, SCHEMAS["relevance_labels"]
    )
    near, far = [1.0] * 384, [1.0] + [0.0] * 383
    questions = [(1, near), (2, near), (3, None), (None, near)]
    chunks = [
        ("a", 1, near),
        ("b", None, far),
        ("c", 1, far),
        ("c", 1, far),
        (None, 1, near),
    ]
    return (
        labels,
        spark.createDataFrame(questions, "question_id long, embedding array<float>"),
        spark.createDataFrame(
            chunks, "chunk_id string, word_count int, embedding array<float>"
        ),
    )


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK.default, 2])
def test_ranking_metrics_on_edge_cases_are_unaffected_by_skew_handling(
    spark, configure, rows_per_task
):
    configure(ROWS_PER_TASK.key, rows_per_task)
    labels, questions, chunks = make_labeled_corpus(spark)
    expected = [(1, 2, 1, 0.2, 0.5, 0.5), (2, 3, 1, 0.2, 1.0, 1.0)]
    assert rows(feedback.evaluate_ranking(labels, questions, chunks)) == expected
    assert rows(feedback.evaluate_ranking(labels.limit(0), questions, chunks)) == []


def test_labels_for_few_questions_are_shuffled_once_by_question_and_chunk(
    spark, plan_of, monkeypatch
):
    plans, materialize = [], partitioning.materialize

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(partitioning, "materialize", materialize_spy)
    feedback.evaluate_ranking(*make_labeled_corpus(spark))
    assert (
        len(re.findall(r"hashpartitioning\(question_id#\d+L, chunk_id", "".join(plans)))
        == 1
    )


def test_search_splits_large_document_across_tiles(spark, odd_dir, beyond_limits):
    max_tile_rows = 2 * TILE_ROWS.of(spark)

    def prepare(block):
        if len(block) > max_tile_rows:
            raise ValueError(f"a tile of {len(block)} rows")
        return COSINE.prepare(block)

    search = Search(
        "ask_id", within="filename", scorer=COSINE._replace(prepare=prepare)
    )
    questions, chunks = (
        read_table(spark, odd_dir, name)
        for name in ("document_questions", "chunk_vectors")
    )
    assert chunks.where("filename = 'long.pdf'").count() > 3 * max_tile_rows
    assert (
        search.top_k(
            questions.distinct().where("filename = 'long.pdf'"), chunks, 5
        ).count()
        == 60 * 5
    )


def test_exact_quantiles_sort_only_small_subset_of_large_group(spark, either_plan):
    df = spark.range(200_001).selectExpr(
        "int(id < 7) AS key",
        "exp(hash(id) / 2e8) AS spread",
        "double(id % 3) AS tied",
        "if(id % 9 = 0, id / 7, NULL) AS rare",
    )
    columns = ["spread", "tied", "rare"]
    probabilities = {"lowest": 0.0, "q1": 0.25, "odd": 0.777, "highest": 1.0}
    expected = df.toPandas().groupby("key").quantile(list(probabilities.values()))
    actual = exact_quantiles(df, ["key"], columns, probabilities).collect()
    assert len(actual) == 6
    for key, column, _, *quantiles in actual:
        np.testing.assert_allclose(quantiles, expected.loc[key, column], rtol=1e-12)
    assert ranked_values(df, ["key"], ["spread"], [0.5]).count() < 2000


def test_aggregates_are_correct_with_early_flush_and_tree_merge(
    skewed, beyond_limits, monkeypatch
):
    monkeypatch.setattr(folding, "MAX_HELD_NUMBERS", 4)
    monkeypatch.setattr(folding, "MERGE_FAN_IN", 3)
    agg_funcs = (
        lambda batch: design_matrix(batch, ["id"]),
        folding.add_up,
        folding.add_up,
    )
    summaries = folding.summarize_by_key(skewed, ["key"], *agg_funcs).collect()
    expected = rows(skewed.groupBy("key").agg(count("*"), F.sum("id")))
    assert (
        sorted((key, n, np.frombuffer(summary)[1]) for key, n, summary in summaries)
        == expected
    )
    assert list(folding.summarize_table(skewed.repartition(7), *agg_funcs)) == [
        6000,
        sum(range(6000)),
    ]


def test_task_retries_do_not_change_results(spark, data_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    records = read_table(spark, data_dir, "person_records")
    flaky_df = records.repartition(4).mapInArrow(fail_first_attempt, records.schema)
    assert_same_frames(
        statistics.summarize_records(flaky_df), statistics.summarize_records(records)
    )
