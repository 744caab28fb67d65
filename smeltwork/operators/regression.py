"""Single-pass linear regression per group, for any number and size of groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    rint,
    when,
)

from smeltwork.functions.numbers import round_half_even
from smeltwork.operators import factors
from smeltwork.operators.batches import Batch, pack_rows, to_matrix, with_batch_columns
from smeltwork.operators.cleaning import drop_missing
from smeltwork.operators.folding import summarize_by_key, merge_summaries

INTERCEPT = "intercept"
MSE_DECIMALS = 4


def design_matrix(batch: Batch, columns: Sequence[str]) -> np.ndarray:
    """Build a design matrix with an intercept column of ones followed by the given batch columns."""
    return np.column_stack(
        [
            np.ones(len(batch)),
            *(np.asarray(batch[name], dtype=np.float64) for name in columns),
        ]
    )


def factorize(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    weight: Column | None = None,
) -> DataFrame:
    """Compute each group's row count `n` and triangular factor `summary`, ignoring rows with missing values."""
    columns = [*features, target]
    is_weighted = weight is not None

    def build_matrix(batch: Batch) -> np.ndarray:
        matrix = design_matrix(batch, columns)
        return (
            matrix * np.sqrt(batch["_weight"].to_numpy())[:, None]
            if is_weighted
            else matrix
        )

    valid_df = drop_missing(df, columns).select(
        *by, *columns, *([weight.alias("_weight")] if is_weighted else [])
    )
    return summarize_by_key(valid_df, by, build_matrix, factors.compress, factors.merge)


def count_and_factorize(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    fitted: Column,
    previous_df: DataFrame | None = None,
    **count_conditions: Column,
) -> DataFrame:
    """Apply `factorize` to rows matching `fitted`, counting matches for each of `count_conditions` in the same pass.

    Groups with no fitted rows have `n` = 0 and an all-zero factor. A prior result in `previous_df` is merged in.
    """
    conditions = {**count_conditions, "n": fitted}
    flags = [
        coalesce(condition, lit(False)).alias(f"_{name}")
        for name, condition in conditions.items()
    ]
    masked_values = [
        when(fitted, col(name)).otherwise(0).alias(name) for name in [*features, target]
    ]
    input_df = df.select(*by, *flags, *masked_values)
    columns = input_df.columns[len(by) :]
    count_cols = list(conditions)
    n_flags = len(conditions)

    # The last flag is also the intercept column, so excluded rows are all zeros and do not affect the factor.
    def reduce(matrix: np.ndarray) -> np.ndarray:
        return np.r_[
            matrix[:, :n_flags].sum(axis=0), factors.compress(matrix[:, n_flags - 1 :])
        ]

    def merge(summaries: np.ndarray) -> np.ndarray:
        return np.r_[
            summaries[:, :n_flags].sum(axis=0), factors.merge(summaries[:, n_flags:])
        ]

    def unpack(batch: Batch) -> list:
        summaries = to_matrix(batch["summary"])
        return [
            *summaries[:, :n_flags].astype(np.int64).T,
            pack_rows(summaries[:, n_flags:]),
        ]

    def repack(batch: Batch) -> list:
        return [
            pack_rows(
                np.column_stack(
                    [*(batch[name] for name in count_cols), to_matrix(batch["summary"])]
                )
            )
        ]

    initial = (
        None
        if previous_df is None
        else with_batch_columns(previous_df, repack, "summary binary")
    )
    agg_df = summarize_by_key(
        input_df,
        by,
        lambda batch: design_matrix(batch, columns)[:, 1:],
        reduce,
        merge,
        initial,
    )
    return with_batch_columns(
        agg_df,
        unpack,
        "".join(f"{name} bigint, " for name in conditions) + "summary binary",
    )


def merge_factors(factors_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up factors to a coarser grouping without rescanning the source rows."""
    return merge_summaries(factors_df, by, factors.merge)


def with_factor_columns(
    factors_df: DataFrame, compute: Callable[[np.ndarray], tuple], schema: str
) -> DataFrame:
    """Replace `summary` with the columns that `compute` derives from each factor, declared in the DDL `schema`."""

    def compute_batch(batch: Batch) -> list[tuple]:
        return list(
            zip(
                *(
                    compute(factors.unflatten(summary))
                    for summary in to_matrix(batch["summary"])
                )
            )
        )

    return with_batch_columns(factors_df, compute_batch, schema, drop=["summary"])


def fit_models(factors_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a least-squares model with an intercept from each factor.

    Adds the design matrix `rank`, `is_unique`, the residual and total sums of squares `sse` and `sst`,
    the flattened `whitener`, and three structs keyed by term: `coefficients`, `means`, and `unit_errors`
    (standard errors assuming unit noise variance). A feature that is collinear with the intercept and
    preceding features is dropped and has a null coefficient.
    """
    terms = [INTERCEPT, *features]

    def solve(factor: np.ndarray) -> tuple:
        fit = factors.least_squares(factor)
        unit_errors = np.linalg.norm(fit.whitener, axis=1)
        return (
            len(fit.kept),
            len(fit.kept) == len(terms),
            fit.sse,
            factors.centred_norms(factor)[-1] ** 2,
            fit.whitener.ravel(),
            {terms[j]: fit.coefficients[j] for j in fit.kept},
            dict(zip(terms, factors.column_means(factor))),
            {terms[j]: unit_errors[j] for j in fit.kept},
        )

    term_struct = "struct<" + ", ".join(f"`{term}`: double" for term in terms) + ">"
    schema = (
        "rank int, is_unique boolean, sse double, sst double, whitener array<double>, "
        f"coefficients {term_struct}, means {term_struct}, unit_errors {term_struct}"
    )
    return with_factor_columns(factors_df, solve, schema)


def grouped_ols(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    features: Sequence[str] | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Fit one model per group with `fit_models`. Features default to all columns except `by` and `target`."""
    features = features or [name for name in df.columns if name not in {*by, target}]
    return fit_models(factorize(df, by, features, target, weight), features)


def rounded_mse(sse_col: str) -> Column:
    """Return the mean squared error, `sse_col` divided by `n`, rounded to four decimals."""
    return round_half_even(col(sse_col) / col("n"), MSE_DECIMALS)


def add_training_mse(models: DataFrame) -> DataFrame:
    """Add `mse`, the mean squared error on the training rows."""
    return models.withColumn("mse", rounded_mse("sse"))


def add_residual_variance(models: DataFrame, n_params: Column | int) -> DataFrame:
    """Add `var_estimate`, the reported `mse` corrected for degrees of freedom, or null if `n <= n_params`.

    Pass the number of features, or the `rank` column for an estimate that is unbiased for any design matrix.
    """
    scale = 10.0**MSE_DECIMALS
    residual_dof = col("n") - n_params
    # Scale the MSE to an integer first so that ties stay exact and round half to even.
    estimate = rint(rint(col("mse") * scale) * col("n") / residual_dof) / scale
    return models.withColumn("var_estimate", when(residual_dof > 0, estimate))


def prediction(features: Sequence[str]) -> Column:
    """Return the predicted value for a row joined to its model's `coefficients`."""
    products = (f"coalesce(coefficients.`{name}`, 0D) * `{name}`" for name in features)
    return expr(" + ".join([f"coefficients.{INTERCEPT}", *products]))


def leverage(features: Sequence[str]) -> Column:
    """Return the leverage (hat matrix diagonal) for a row joined to its model's `whitener`."""
    row = ["1D", *(f"`{name}`" for name in features)]
    whitened = (
        " + ".join(f"{row[i]} * whitener[{i * len(row) + j}]" for i in range(j + 1))
        for j in range(len(row))
    )
    # A single long sum would make codegen emit a method too large for the JVM to compile.
    return aggregate(array(*map(expr, whitened)), lit(0.0), lambda acc, x: acc + x * x)


def explode_terms(features: Sequence[str], **struct_cols: str) -> Column:
    """Return a generator expression that unpivots the named struct columns into one row per `term`."""

    def build_term_struct(term: str) -> Column:
        fields_sql = "".join(
            f", {struct_col}.`{term}` AS {name}"
            for name, struct_col in struct_cols.items()
        )
        return expr(f"struct('{term}' AS term{fields_sql})")

    return inline(array(*map(build_term_struct, [INTERCEPT, *features])))


def assemble_features(
    df: DataFrame, target: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Assemble all columns except `target` and `keep` into a `features` array, in schema order."""
    feature_cols = [
        col(name).cast("double") for name in df.columns if name not in {*keep, target}
    ]
    return df.select(*keep, target, array(*feature_cols).alias("features"))
