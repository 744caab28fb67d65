"""Tabular workflow with schema inference, for files that have no declared schema.

The layer schemas are built from the union of all header names. Each row records its source file's `layout` (the
sorted, comma-separated header names), and only those columns are used to clean the row and fit its model.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    lower,
    size,
    sort_array,
    transform,
    when,
)

from smeltwork.functions.numbers import is_number, parse_number
from smeltwork.operators import cleaning
from smeltwork.operators.regression import (
    INTERCEPT,
    grouped_ols,
    add_residual_variance,
    add_training_mse,
)
from smeltwork.operators.reports import layer_counts
from smeltwork.plans.tabular import layers, records
from smeltwork.plans.tabular.records import (
    LAYOUT,
    TARGET,
    DEFAULT_HEIGHT_BOUNDS,
    HeightBounds,
)
from smeltwork.plans.tabular.statistics import write_stats
from smeltwork.sources.csv_files import CsvField, CsvFiles, CsvLayout
from smeltwork.sources.landing import Landing
from smeltwork.sources.store import Store, repartition_for_write

# Headers required for cleaning, and headers that are never used directly as features.
REQUIRED_COLUMNS = ("Height", "Edu", "Sex", "date", "Y")
NON_FEATURE_COLUMNS = ("Edu", "Sex", "date", "Person_ID", "Month", "Year", "Y")
# A directory with more distinct header names than this is rejected instead of merged into one table.
MAX_COLUMNS = 1000
# `columns` lists the table columns present in the row's source file.
_GROUP_KEYS = ("t", "layout", "columns")


@dataclass(frozen=True)
class DynamicLayout(CsvLayout):
    """Accepts any header that has the required columns and only non-empty, case-insensitively unique names."""

    def accepts(self, header: Column) -> Column:
        distinct_names = array_remove(
            array_distinct(transform(header, lambda name: lower(name))), ""
        )
        return (size(distinct_names) == size(header)) & (
            size(array_except(lit(list(REQUIRED_COLUMNS)), header)) == 0
        )


def infer_fields(files: CsvFiles) -> tuple[CsvField, ...]:
    """Infer a field for each name in the accepted headers. A field is numeric unless any file has other text in it."""
    header_names = files.parts.filter(col("positions").isNotNull()).select(
        explode("header").alias("header")
    )
    cells = (
        files.split_lines()
        .select(inline(arrays_zip("header", "values")))
        .dropna()
        .filter("values != ''")
    )
    inferred_types = (
        cells.unionByName(header_names, allowMissingColumns=True)
        .groupBy("header")
        .agg(count_if(~is_number(col("values"))) == 0)
        .take(MAX_COLUMNS + 1)
    )
    if len(inferred_types) > MAX_COLUMNS:
        raise ValueError(f"The headers have more than {MAX_COLUMNS} different names.")
    known_columns = {field.header: field.column for field in LAYOUT.fields}
    used_names = {
        *known_columns.values(),
        *_GROUP_KEYS,
        *records.METADATA,
        *records.FLAGS,
        INTERCEPT,
    }

    def assign_column_name(header: str) -> str:
        base_name = re.sub("[^a-z0-9]+", "_", header.lower()).strip("_") or "column"
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        used_names.add(
            name := known_columns.get(header)
            or next(name for name in candidates if name not in used_names)
        )
        return name

    return tuple(
        CsvField(header, assign_column_name(header), is_numeric)
        for header, is_numeric in sorted(inferred_types)
    )


def _as_number(field: CsvField) -> Column:
    return col(field.column) if field.numeric else parse_number(col(field.column))


def _layout_columns(fields: tuple[CsvField, ...]) -> tuple[Column, Column]:
    """Build the `layout` and `columns` expressions from the `header` column."""
    source_cols = array(
        *(
            when(array_contains("header", field.header), field.column)
            for field in fields
        )
    )
    return array_join(sort_array("header"), ",").alias("layout"), array_compact(
        source_cols
    ).alias("columns")


def _load_bronze(
    store: Store, files: CsvFiles
) -> tuple[DataFrame, tuple[CsvField, ...]]:
    with files.read_once() as cached_files:
        layout = replace(cached_files.layout, fields=infer_fields(cached_files))
        layers.record_intake(store, cached_files)
        parts = layout.bind(cached_files.parts, col("csv_text")).select(
            "*", *_layout_columns(layout.fields)
        )
        rows = CsvFiles(layout, parts).rows(col("layout"), col("columns"))
        return (
            store.write(
                layers.BRONZE,
                layers.add_ingestion_metadata(repartition_for_write(rows, "t")),
            ),
            layout.fields,
        )


def _to_silver(
    bronze: DataFrame, fields: tuple[CsvField, ...], heights: HeightBounds
) -> DataFrame:
    def is_missing(field: CsvField) -> Column:
        value = col(field.column)
        is_nan = isnan(value) if field.numeric else value == "NaN"
        return array_contains("columns", field.column) & (value.isNull() | is_nan)

    (height,) = (_as_number(field) for field in fields if field.header == "Height")
    valid_rows = bronze.filter(
        ~array_contains(array(*map(is_missing, fields)), True)
        & height.between(*heights)
    )
    typed_rows = valid_rows.withColumns(
        {name: col(name).cast("string") for name in ("edu", "sex")}
    )
    return cleaning.extract_date_parts(
        records.encode_categories(typed_rows), "rec_date", "rec_month", "rec_year"
    )


def _compute_statistics(
    bronze: DataFrame, gold: DataFrame, groups: DataFrame
) -> DataFrame:
    feature_cols = [name for name in gold.columns if name not in (*_GROUP_KEYS, TARGET)]
    numeric_cols = [name for name in feature_cols if name not in records.FLAGS]
    # Zero-fill columns absent from a layout, since constant columns do not affect that layout's fit.
    zero_filled_cols = {
        name: when(array_contains("columns", name), col(name)).otherwise(0.0)
        for name in numeric_cols
    }
    models = add_training_mse(
        grouped_ols(
            gold.withColumns(zero_filled_cols), ["t", "layout"], TARGET, feature_cols
        )
    )
    n_features = size(array_intersect("columns", lit(numeric_cols))) + len(
        records.FLAGS
    )
    fits = (
        layer_counts({"bronze": bronze, "gold": gold}, _GROUP_KEYS, keys=groups)
        .join(
            models.select("t", "layout", col("n").alias("n_fitted"), "mse"),
            ["t", "layout"],
            "left",
        )
        .withColumns(
            {
                "n_features": n_features,
                "n": col("n_gold"),
                "n_fitted": coalesce("n_fitted", lit(0)),
            }
        )
    )
    stats = add_residual_variance(fits, col("n_features"))
    return stats.select(
        "t",
        "layout",
        "n_features",
        "n_bronze",
        "n_gold",
        "n_fitted",
        "mse",
        "var_estimate",
    )


def refine_inferred(
    store: Store,
    landing: Landing,
    heights: HeightBounds = DEFAULT_HEIGHT_BOUNDS,
    per_dataset: bool = False,
    exports: bool = False,
) -> DataFrame:
    """Overwrite the layers and return the stored statistics, with one row per dataset and layout.

    Non-numeric feature values are preserved in bronze and silver but become null in gold, which excludes their rows
    from the fit. Fails before modifying any table if no file is accepted.
    """
    bronze, fields = _load_bronze(
        store, CsvFiles.from_landing(landing, DynamicLayout(LAYOUT.fields, exports))
    )
    silver = store.write(layers.SILVER, _to_silver(bronze, fields, heights))
    gold_fields = (
        field
        for field in fields
        if field.header not in NON_FEATURE_COLUMNS or field.column == TARGET
    )
    model_inputs = silver.select(
        *_GROUP_KEYS,
        *(_as_number(field).alias(field.column) for field in gold_fields),
        *records.FLAGS,
    )
    gold = store.write(
        layers.GOLD, cleaning.cast_double(model_inputs, exclude=_GROUP_KEYS)
    )
    layers.publish_layers(store, per_dataset)
    groups = (
        store.read(layers.INTAKE)
        .filter("accepted")
        .select("t", *_layout_columns(fields))
    )
    return write_stats(store, _compute_statistics(bronze, gold, groups))
