"""Synthetic data and injected errors follow their distributions and are reproducible under any partitioning."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, count_distinct, lit

from smeltwork.functions.draws import RandomStreams
from smeltwork.plans.steps import queries as steps
from smeltwork.plans.tabular import queries, synthetic
from smeltwork.plans.tabular.records import NUMERIC_COLUMNS, VALID_RANGES
from tests.compare import assert_same_frames, rows


def assert_mean(values, mean, variance):
    assert abs(np.mean(values) - mean) <= 5 * np.sqrt(variance / len(values))


def assert_planted_noise(people):
    signal = (
        10
        + 0.15 * people.age
        - 0.3 * people.height
        + 0.2 * people.weight
        + 0.0005 * people.total_money
    )
    signal += (
        -0.1 * people.avgbpm
        + 1.5 * (people.edu == "Ba")
        + 2.8 * (people.edu == "MSc")
        + 3 * (people.sex == "M")
    )
    noise = (people.y - signal) / np.sqrt(people.t)
    assert_mean(noise, 0, 1)
    assert_mean(noise**2, 1, 2)
    assert_mean(noise**4, 3, 96)


@pytest.fixture
def records(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/person_records.parquet")
        .set_index("record_id")
        .sort_index()
    )


def test_clean_datasets_match_expected_distributions(spark, data_dir, records):
    people = queries.synth_clean_datasets(spark, data_dir).toPandas()
    for t, size in records.t.value_counts().items():
        assert sorted(people[people.t == t].row_no) == list(range(1, size + 1))
    assert len(people) == len(records) and people.notna().all(axis=None)

    people["day"] = [
        (day - date(2023, 1, 1)).days - 30 * (t - 1)
        for day, t in zip(people.rec_date, people.t)
    ]
    for column, (low, high) in (VALID_RANGES | {"day": (0, 29)}).items():
        assert set(people[column]) == set(range(low, high + 1))
        assert_mean(people[column], (low + high) / 2, (high - low + 1) ** 2 / 12)
    assert people.total_money.between(0, 100_000, "left").all()
    assert_mean(people.total_money, 50_000, 1e10 / 12)
    for level in ("MSc", "Ba", "PhD"):
        assert_mean(people.edu == level, 1 / 3, 2 / 9)
    assert_mean(people.sex == "M", 1 / 2, 1 / 4)
    correlations = people[[*VALID_RANGES, "total_money", "day"]].corr() - np.eye(6)
    assert correlations.abs().max(axis=None) < 5 / np.sqrt(len(people))
    assert people.person_id.is_unique
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", person_id)
        for person_id in people.person_id
    )
    assert_planted_noise(people)


def test_target_generated_for_existing_rows_follows_linear_model(spark, data_dir):
    assert_planted_noise(steps.synth_target(spark, data_dir).toPandas())


def test_datasets_are_reproducible_across_blocks_and_differ_by_seed(spark):
    sizes = spark.createDataFrame([(1, 20_001), (2, 1), (3, 0)], "t int, n_rows long")
    people = synthetic.generate_clean_datasets(sizes)
    assert rows(people.groupBy("t").agg(count_distinct("row_no"), count("*"))) == [
        (1, 20_001, 20_001),
        (2, 1, 1),
    ]
    assert_same_frames(synthetic.generate_clean_datasets(sizes.repartition(2)), people)
    assert_same_frames(synthetic.generate_features(sizes), people.drop("y"))
    assert (
        synthetic.generate_clean_datasets(sizes, seed=7)
        .select("y")
        .intersect(people.select("y"))
        .isEmpty()
    )


def test_random_dataset_sizes_are_within_range(spark):
    sizes = dict(rows(synthetic.generate_dataset_sizes(spark)))
    assert list(sizes) == list(range(1, 21))
    assert (
        all(500 <= size <= 1000 for size in sizes.values())
        and len(set(sizes.values())) > 10
    )


def test_nulls_are_injected_independently(spark, data_dir, records):
    result = (
        queries.inject_missing_cells(spark, data_dir)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    for column in NUMERIC_COLUMNS:
        null_mask = np.array([column in columns for columns in result.blanked])
        assert_mean(null_mask, 0.03, 0.03 * 0.97)
        pd.testing.assert_series_equal(result[column], records[column].mask(null_mask))
    assert_mean(result.blanked.map(len) > 0, 1 - 0.97**6, 0.97**6 * (1 - 0.97**6))
    assert all(
        list(names) == [name for name in NUMERIC_COLUMNS if name in names]
        for names in result.blanked
    )


def test_outliers_replace_only_sampled_heights(spark, data_dir, records):
    result = (
        queries.inject_height_outliers(spark, data_dir)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    assert (
        result.groupby("t").injected.sum().to_dict()
        == (records.t.value_counts() // 100).clip(lower=1).to_dict()
    )
    pd.testing.assert_series_equal(
        result.height[~result.injected], records.height[~result.injected]
    )


def test_null_and_outlier_injection_select_same_cells_when_chained(spark, data_dir):
    chained_df = steps.inject_outliers(spark, data_dir)
    for query, marker_col in (
        (queries.inject_missing_cells, "blanked"),
        (queries.inject_height_outliers, "injected"),
    ):
        assert rows(chained_df, "record_id", marker_col) == rows(
            query(spark, data_dir), "record_id", marker_col
        )
    assert chained_df.where("injected AND height IS NULL").isEmpty()


def test_outlier_injection_samples_exactly_one_percent_under_skew(spark, either_plan):
    people = spark.range(300_000).selectExpr(
        "id", "CASE WHEN id < 99 THEN 1 WHEN id < 2199 THEN 2 ELSE 3 END AS t"
    )
    result = synthetic.spoil_heights(
        people.withColumn("height", lit(None).cast("double")), RandomStreams(["id"])
    )
    outliers = result.where("injected").toPandas()
    assert outliers.t.value_counts().to_dict() == {1: 1, 2: 21, 3: 2978}
    assert set(outliers.height) == {*range(10), *range(91, 220)}
    assert_mean(outliers.id < 150_000, 1 / 2, 1 / 4)
    assert_mean(
        outliers.height,
        np.mean(synthetic.OUTLIER_HEIGHTS),
        np.var(synthetic.OUTLIER_HEIGHTS),
    )


@pytest.mark.parametrize("spoil", [synthetic.blank_cells, synthetic.spoil_heights])
def test_error_injection_is_independent_of_partitioning(spark, data_dir, spoil):
    records_df = queries.read_records(spark, data_dir)
    rng = RandomStreams(["record_id"])
    assert_same_frames(spoil(records_df.repartition(7), rng), spoil(records_df, rng))


def test_dirty_datasets_differ_from_clean_only_by_injected_errors(
    spark, data_dir, records
):
    clean, dirty = (
        query(spark, data_dir).toPandas().set_index(["t", "row_no"]).sort_index()
        for query in (queries.synth_clean_datasets, queries.synth_dirty_datasets)
    )
    overwritten = dirty.notna() & (dirty != clean)
    assert list(overwritten.columns[overwritten.any()]) == ["height"]
    assert overwritten.height.sum() == pytest.approx(
        (records.t.value_counts() // 100).clip(lower=1).sum(), abs=4
    )
    assert_mean(
        dirty[list(NUMERIC_COLUMNS)].isna().to_numpy().ravel(), 0.03, 0.03 * 0.97
    )
