"""Distribution profiling for the measurements, per dataset and over time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    substring,
    when,
    xxhash64,
)

from smeltwork.functions.dates import parse_iso_date
from smeltwork.operators.cleaning import any_missing, nans_to_nulls
from smeltwork.operators.partitioning import lookup_join, materialize, running_totals
from smeltwork.operators.quantiles import approximate_quantiles, exact_quantiles
from smeltwork.plans.tabular.periods import pair_adjacent_periods
from smeltwork.plans.tabular.records import (
    EDU_LEVELS,
    NUMERIC_COLUMNS,
    DEFAULT_HEIGHT_BOUNDS,
    clean,
    is_known_person,
)

IQR_MULTIPLIER = 1.5
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and standard deviation for each numeric column, before and after cleaning."""
    is_gold = ~any_missing(bronze) & DEFAULT_HEIGHT_BOUNDS.admit()
    layers = when(is_gold, lit(["bronze", "gold"])).otherwise(lit(["bronze"]))
    profile_sql = (
        "struct(count({0}) AS n_values, count(*) - count({0}) AS n_missing, min({0}) AS min_value, "
        "max({0}) AS max_value, avg({0}) AS mean_value, stddev_samp({0}) AS std_value)"
    )
    profiles = create_map(
        *(
            expr
            for name in NUMERIC_COLUMNS
            for expr in (lit(name), F.expr(profile_sql.format(name)))
        )
    )
    return (
        nans_to_nulls(bronze.withColumn("layer", explode(layers)), NUMERIC_COLUMNS)
        .groupBy("t", "layer")
        .agg(profiles.alias("profiles"))
        .groupBy("t")
        .agg(
            map_from_entries(collect_list(struct("layer", "profiles"))).alias(
                "by_layer"
            )
        )
        .withColumn("layer", explode(lit(["bronze", "gold"])))
        .withColumn("column_name", explode(lit(list(NUMERIC_COLUMNS))))
        .withColumn("profile", F.expr("by_layer[layer][column_name]"))
        .select("t", "layer", "column_name", "profile.*")
        .fillna(0, ["n_values", "n_missing"])
    )


def count_iqr_outliers(bronze: DataFrame) -> DataFrame:
    """Compute exact quartiles per dataset and column, and count the values outside the IQR fences."""
    values = nans_to_nulls(bronze.select("t", *NUMERIC_COLUMNS), NUMERIC_COLUMNS)
    quartiles = materialize(
        exact_quantiles(values, ["t"], NUMERIC_COLUMNS, {"q1": 0.25, "q3": 0.75})
    )
    iqr_margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = (
        quartiles.groupBy("t")
        .pivot("column_name", list(NUMERIC_COLUMNS))
        .agg(
            F.max(col("q1") - iqr_margin).alias("low"),
            F.max(col("q3") + iqr_margin).alias("high"),
        )
    )
    outlier_sql = "struct('{0}' AS column_name, count_if({0} < {0}_low) AS n_low, count_if({0} > {0}_high) AS n_high)"
    outlier_counts = (
        lookup_join(values, fences, ["t"])
        .groupBy("t")
        .agg(
            array(
                *(F.expr(outlier_sql.format(name)) for name in NUMERIC_COLUMNS)
            ).alias("counts")
        )
        .select("t", inline("counts"))
    )
    return quartiles.join(outlier_counts, ["t", "column_name"])


def estimate_quantiles(
    bronze: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each numeric column per dataset in a single pass using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = approximate_quantiles(
        nans_to_nulls(bronze, NUMERIC_COLUMNS),
        ["t"],
        NUMERIC_COLUMNS,
        probabilities,
        QUANTILE_ACCURACY,
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    return quantiles.select("*", exploded_estimates).select(
        "t", "column_name", "pct", "n_values", "estimate"
    )


def estimate_distinct_persons(bronze: DataFrame) -> DataFrame:
    """Estimate per-dataset and cumulative distinct person counts using HyperLogLog, without shuffling IDs."""
    person_hash = when(is_known_person(), xxhash64("person_id"))
    cumulative_window = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return (
        bronze.groupBy("t")
        .agg(
            count(person_hash).alias("n_rows"),
            hll_sketch_agg(person_hash, SKETCH_BITS).alias("sketch"),
        )
        .select(
            "t",
            "n_rows",
            hll_sketch_estimate("sketch").alias("persons"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "persons_so_far"
            ),
        )
    )


def rollup_cohorts(bronze: DataFrame) -> DataFrame:
    """Aggregate clean rows by month or year, education and sex, with all subtotals and exact distinct person counts.

    A *cell* is an (education, sex) pair. Each person's cells in a period are encoded as a bitmask, and persons
    are counted per bitmask. This avoids exploding person-level rows into cohorts: only these counts and the
    per-cell totals are exploded, and their size grows only with the number of periods.
    """
    cohort_keys = ["period_label", "edu_group", "sex_group"]
    cells = list(product([*EDU_LEVELS, "other"], ["M", "not_M"]))
    edu = when(col("edu").isin(*EDU_LEVELS), col("edu")).otherwise("other")
    sex = when(col("sex") == "M", "M").otherwise("not_M")
    cell_mask = coalesce(
        *(
            when((edu == cell[0]) & (sex == cell[1]), 1 << index)
            for index, cell in enumerate(cells)
        )
    )
    cohort_masks = Counter()
    for index, (edu_group, sex_group) in enumerate(cells):
        cohort_masks.update(
            dict.fromkeys(product([edu_group, "all"], [sex_group, "all"]), 1 << index)
        )
    groups = array(
        *(struct(*map(lit, group), lit(mask)) for group, mask in cohort_masks.items())
    )

    def group_by_cohort(cell_aggregates: DataFrame) -> GroupedData:
        exploded = cell_aggregates.select(
            "*", inline(groups).alias("edu_group", "sex_group", "members")
        )
        return exploded.filter(col("cells").bitwiseAND(col("members")) != 0).groupBy(
            *cohort_keys
        )

    date_labels = array(
        substring("rec_date", 1, 7), substring("rec_date", 1, 4), lit("all")
    )
    periods = when(parse_iso_date(col("rec_date")).isNotNull(), date_labels).otherwise(
        lit(["unknown", "all"])
    )
    rows = (
        clean(bronze)
        .withColumn("cells", cell_mask)
        .withColumn("period_label", explode(periods))
    )
    cell_totals = rows.groupBy("period_label", "cells").agg(
        count("*").alias("n_rows"),
        F.sum("y").alias("y"),
        F.sum("total_money").alias("total_money"),
    )
    person_counts = (
        rows.groupBy("person_id", "period_label")
        .agg(bit_or("cells").alias("cells"))
        .groupBy("period_label", "cells")
        .agg(count("*").alias("n_persons"))
    )
    return group_by_cohort(
        cell_totals.unionByName(person_counts, allowMissingColumns=True)
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_persons").alias("n_persons"),
        (F.sum("y") / F.sum("n_rows")).alias("mean_y"),
        (F.sum("total_money") / F.sum("n_rows")).alias("mean_money"),
    )


def compute_distribution_drift(gold: DataFrame) -> DataFrame:
    """Compute the drift in each column's mean and empirical CDF relative to the previous dataset.

    `max_gap` is the exact two-sample Kolmogorov-Smirnov distance.
    """
    period_pairs = pair_adjacent_periods(gold.groupBy("t").agg(count("*").alias("n")))
    pair_window = Window.partitionBy("later_t")
    is_later = col("t") == col("later_t")

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    period_pairs = period_pairs.withColumns(
        {
            "n_later": sum_if(is_later, "n").over(pair_window),
            "n_prev": sum_if(~is_later, "n").over(pair_window),
        }
    )
    values = gold.unpivot(
        "t", list(NUMERIC_COLUMNS), "column_name", "value"
    ).withColumn("one", lit(1))
    value_counts = (
        lookup_join(values, period_pairs.drop("n"), ["t"])
        .groupBy("later_t", "prev_t", "n_later", "n_prev", "column_name", "value")
        .agg(
            sum_if(is_later, "one").alias("later"),
            sum_if(~is_later, "one").alias("prev"),
        )
    )
    sum_columns = {"later_so_far": col("later"), "prev_so_far": col("prev")}
    return (
        running_totals(
            value_counts, ["later_t", "column_name"], [col("value")], sum_columns
        )
        .groupBy(col("later_t").alias("t"), "column_name", "prev_t")
        .agg(
            F.expr(
                "sum(value * later) / sum(later) - sum(value * prev) / sum(prev) AS mean_shift"
            ),
            F.expr(
                "max(abs(later_so_far / n_later - prev_so_far / n_prev)) AS max_gap"
            ),
        )
    )
