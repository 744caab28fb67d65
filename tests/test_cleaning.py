import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from smeltwork.functions.dates import utc_date
from smeltwork.functions.vectors import l2_normalize, vector_status
from smeltwork.operators import cleaning, reports
from smeltwork.plans.tabular.features import standardize_features
from smeltwork.plans.tabular.records import (
    FLAGS,
    GOLD_COLUMNS,
    bronze_to_gold,
    to_gold,
    to_silver,
)
from tests import samples
from tests.compare import rows


def silver(spark, *record_overrides):
    records = [
        samples.make_measurement(i, **overrides)
        for i, overrides in enumerate(record_overrides)
    ]
    return to_silver(samples.make_dataframe(spark, "person_records", records))


def test_height_bounds_are_inclusive(spark):
    assert rows(
        silver(spark, *({"height": h} for h in (9.0, 10.0, 90.0, 91.0))), "height"
    ) == [(10.0,), (90.0,)]


def test_drops_null_and_nan_but_keeps_empty_strings(spark):
    silver_df = silver(
        spark, {"y": None}, {"age": math.nan}, {"person_id": None}, {"person_id": ""}
    )
    assert rows(silver_df, "person_id") == [("",)]


def test_category_flags_require_exact_match(spark):
    silver_df = silver(
        spark,
        {"edu": "msc", "sex": "m"},
        {"edu": "Ba", "sex": "M"},
        {"edu": "Ba ", "sex": "F"},
    )
    assert rows(silver_df, *FLAGS) == [(0, 0, 0, 0), (0, 0, 0, 0), (0, 1, 0, 1)]


def test_gold_is_numeric_without_metadata(spark):
    gold_df = to_gold(cleaning.add_ingestion_time(silver(spark, {})))
    assert gold_df.dtypes == [
        ("t", "int"),
        *((name, "double") for name in GOLD_COLUMNS),
    ]


def test_constant_feature_standardizes_to_zero_regardless_of_partitioning(spark):
    records = [
        samples.make_measurement(i, t=1 + i % 9, weight=70.1, sex="M")
        for i in range(900)
    ]
    gold_df = bronze_to_gold(
        samples.make_dataframe(spark, "person_records", records)
    ).repartition(7, "record_id")
    assert set(
        rows(standardize_features(gold_df).selectExpr("scaled[2]", "scaled[8]"))
    ) == {(0.0, 0.0)}


def test_malformed_date_returns_nulls_unless_strict(spark):
    dates_df = spark.createDataFrame(
        [("2024-02-29",), ("2023-13-40",), ("2023-1-5",), (None,)], "day string"
    )
    assert rows(cleaning.extract_date_parts(dates_df, "day", "month", "year")) == [
        (None, None)
    ] * 3 + [(2, 2024)]
    with pytest.raises(Exception, match="Malformed date in day: 2023-1"):
        cleaning.extract_date_parts(
            dates_df, "day", "month", "year", strict=True
        ).collect()


def test_invalid_cast_raises_only_in_strict_mode(spark):
    strings_df = spark.createDataFrame([("1.5",), ("many",)], "x string")
    assert rows(cleaning.cast_double(strings_df, strict=False)) == [(None,), (1.5,)]
    with pytest.raises(Exception, match="many"):
        cleaning.cast_double(strings_df).collect()


def test_timestamps_use_utc_regardless_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    ingested_at = datetime(2024, 3, 1, 1, 30, tzinfo=timezone(timedelta(hours=2)))
    string_df, timestamp_df = (
        cleaning.add_ingestion_time(spark.range(1), ingested_at, as_text)
        for as_text in (True, False)
    )
    assert string_df.first().ingestion_ts == "2024-02-29T23:30:00.000000"
    assert timestamp_df.select(utc_date("ingestion_ts")).first()[0] == date(2024, 2, 29)


def test_layer_counts_include_empty_datasets_and_retention_rounds_half_to_even(spark):
    bronze_df = spark.range(32).withColumn("t", lit(1))
    layers = {"bronze": bronze_df, "silver": bronze_df.filter("id = 0")}
    counts_df = reports.layer_counts(
        layers, keys=spark.createDataFrame([(2,)], "t int")
    )
    assert rows(reports.add_retention_pct(counts_df)) == [
        (1, 32, 1, 3.12),
        (2, 0, 0, None),
    ]
    assert rows(reports.layer_counts(layers, by=[])) == [(32, 1)]


def test_vectors_are_normalized_and_status_reports_first_failed_check(spark):
    vectors = [
        [3.0, -4.0],
        [0.0, 0.0],
        [],
        [2.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [math.nan],
        [None, 0.0],
        None,
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    statuses, normalized = zip(
        *df.select(vector_status(col("v"), 2), l2_normalize(col("v"))).collect()
    )
    assert statuses == (
        "ok",
        "zero",
        "zero",
        "wrong_dim",
        "invalid",
        "invalid",
        "invalid",
        "invalid",
        "missing",
    )
    assert normalized[:4] == ([0.6, -0.8], [0.0, 0.0], [], [1.0])
