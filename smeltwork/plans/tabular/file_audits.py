"""Source file audits for data providers. Inputs have a `file_path` and the full file content in `csv_text`."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    when,
)

from smeltwork.functions.csv_text import (
    first_line,
    compatible_type_mask,
    narrowest_type,
    split_fields,
    strip_line_ending,
)
from smeltwork.functions.numbers import is_number
from smeltwork.operators import factors
from smeltwork.operators.cleaning import any_missing
from smeltwork.operators.regression import (
    count_and_factorize,
    rounded_mse,
    with_factor_columns,
)
from smeltwork.plans.tabular.records import (
    FEATURES,
    LAYOUT,
    TARGET,
    DEFAULT_HEIGHT_BOUNDS,
    encode_categories,
)
from smeltwork.sources.csv_files import CsvFiles, CsvLayout, field_text


def _with_site(df: DataFrame) -> DataFrame:
    """Add a `site` column containing the parent directory of `file_path`."""
    return df.withColumn("site", regexp_extract("file_path", r"(?s)\A(.*)/", 1))


def classify_files(files: DataFrame, layout: CsvLayout = LAYOUT) -> DataFrame:
    """Assign each file a `status` and set `clash` for duplicate dataset numbers within a directory."""
    status = (
        when(col("t").isNull(), "ignored")
        .when(col("size_bytes") == 0, "empty")
        .when(layout.accepts(split_fields(first_line(col("csv_text")))), "ok")
        .otherwise("bad_header")
    )
    # Filenames with the same dataset number differ only in leading zeros, so a window partition has at most nine files.
    normalized_path = when(
        col("t").isNotNull(),
        regexp_replace("file_path", r"dataset0*([0-9]+\.csv)\z", "dataset$1"),
    )
    duplicate_window = Window.partitionBy("t", coalesce(normalized_path, "file_path"))
    return (
        files.withColumn("t", layout.dataset_number(col("file_path")))
        .withColumn("size_bytes", octet_length("csv_text").cast("long"))
        .select("file_path", "t", "size_bytes", status.alias("status"))
        .withColumn("clash", count("*").over(duplicate_window) > 1)
    )


def infer_file_schemas(files: DataFrame, layout: CsvLayout = LAYOUT) -> DataFrame:
    """Infer the narrowest compatible type for each column of each dataset file, even if its header is invalid."""
    csv_files = CsvFiles.from_texts(files, layout)
    join_keys = ["file_path", "position"]
    column_stats = (
        csv_files.blocks.select("file_path", explode_outer("lines").alias("line"))
        .select(
            "file_path",
            posexplode(split_fields(strip_line_ending(col("line")))).alias(
                "position", "value"
            ),
        )
        .filter(col("value") != "")
        .groupBy(*join_keys)
        .agg(
            bit_and(compatible_type_mask(col("value"))).alias("types"),
            count("*").alias("n_values"),
        )
    )
    column_names = csv_files.headers.select(
        "file_path", posexplode_outer("header").alias("position", "column_name")
    )
    return column_names.join(column_stats, join_keys, "left").select(
        "file_path",
        (col("position") + 1).alias("column_no"),
        "column_name",
        narrowest_type(col("types")).alias("inferred_type"),
        coalesce("n_values", lit(0)).alias("n_values"),
    )


def find_malformed_lines(files: DataFrame, layout: CsvLayout = LAYOUT) -> DataFrame:
    """Return malformed lines from accepted files, each with its line number and first validation error."""
    numeric_fields = [
        field_text(index) for index, field in enumerate(layout.fields) if field.numeric
    ]
    reason = (
        when(col("values") == col("header"), "repeated_header")
        .when(size("values") < len(layout.fields), "too_few_fields")
        .when(size("values") > len(layout.fields), "too_many_fields")
        .when(
            reduce(
                operator.or_,
                ((text != "") & ~is_number(text) for text in numeric_fields),
            ),
            "bad_number",
        )
    )
    line_no = col("first_line_no") + col("offset")
    return (
        CsvFiles.from_texts(files, layout)
        .split_lines()
        .select(
            "file_path",
            line_no.alias("line_no"),
            reason.alias("reason"),
            col("line").alias("line_text"),
        )
        .filter(col("reason").isNotNull())
    )


def fit_site_models(files: DataFrame) -> DataFrame:
    """Fit one regression over all datasets in each landing directory to find providers of noisy or incomplete data."""
    # Insert a sentinel row of empty fields after each header so that files and rows can be counted in a single pass.
    with_sentinels = files.withColumn(
        "csv_text", regexp_replace("csv_text", r"\A[^\n]+", "$0\n,")
    )
    is_sentinel = (col("first_line_no") + col("offset") == 2).alias("is_file")
    rows = _with_site(CsvFiles.from_texts(with_sentinels, LAYOUT).rows(is_sentinel))
    encoded = encode_categories(
        rows.withColumn("is_gold", ~any_missing(rows) & DEFAULT_HEIGHT_BOUNDS.admit())
    )
    count_conditions = {"n_files": col("is_file"), "n_bronze": ~col("is_file")}
    site_factors = count_and_factorize(
        encoded, ["site"], FEATURES, TARGET, col("is_gold"), **count_conditions
    )
    fits = with_factor_columns(
        site_factors, lambda factor: (factors.least_squares(factor).sse,), "sse double"
    )
    mse = when(col("n") > 0, rounded_mse("sse")).alias("mse")
    return fits.select("site", *count_conditions, col("n").alias("n_gold"), mse)
