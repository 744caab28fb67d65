"""Per-group Huber regression using a damped Newton method.

Each iteration needs only a fixed-size summary of the current residuals. Groups that fit in one task
are solved in memory, batch by batch over a single copy of their rows. Larger groups are solved
together, with one distributed pass per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from smeltwork.operators import factors
from smeltwork.operators.batches import Batch, to_matrix, with_batch_columns
from smeltwork.operators.folding import summarize_by_key
from smeltwork.operators.partitioning import (
    cached,
    materialize,
    broadcast_or_salted_join,
)
from smeltwork.operators.regression import design_matrix, factorize, with_factor_columns
from smeltwork.session import ROWS_PER_TASK

# The solver stops when a step's predicted loss reduction falls below this fraction of the loss.
RELATIVE_GAIN_TOLERANCE = 1e-12
MAX_STEPS = 500
FIRST_DAMPING, MIN_DAMPING = 0.1, 1e-8
SOLVER_STATE_SCHEMA = (
    "model array<double>, loss double, trial array<double>, gain double, damping double"
)
RESULT_SCHEMA = "model array<double>, loss double"


class SolverState(NamedTuple):
    """The best `model` so far with its `loss`, and the next `trial` with its predicted loss reduction, `gain`.

    Outliers contribute nothing to the Hessian, so `damping` includes them at a fraction of their iteratively
    reweighted least squares (IRLS) weight. At 1 a step never increases the loss; near 0 it is a Newton step.
    """

    model: np.ndarray
    loss: float
    trial: np.ndarray
    gain: float
    damping: float


def _init_state(factor: np.ndarray) -> SolverState:
    """Initialize the solver at the least-squares solution."""
    coefficients = factors.least_squares(factor).coefficients
    return SolverState(
        coefficients, np.finfo(float).max, coefficients, math.inf, FIRST_DAMPING
    )


def _summarize(rows: np.ndarray) -> np.ndarray:
    """Reduce rows of `[1, features, residual, threshold]` to the inlier factor, weighted outlier factor and loss."""
    abs_resid = np.abs(rows[:, -2])
    threshold = rows[:, -1]
    is_outlier = abs_resid > threshold
    clipped = np.minimum(abs_resid, threshold)
    outliers = (
        rows[is_outlier, :-1]
        * np.sqrt(threshold[is_outlier] / abs_resid[is_outlier])[:, None]
    )
    return np.r_[
        factors.compress(rows[~is_outlier, :-1]),
        factors.compress(outliers),
        clipped @ (abs_resid - clipped / 2),
    ]


def _merge_summaries(summaries: np.ndarray) -> np.ndarray:
    inliers, outliers = np.hsplit(summaries[:, :-1], 2)
    return np.r_[
        factors.merge(inliers), factors.merge(outliers), summaries[:, -1].sum()
    ]


def _update_state(search: SolverState, summary: np.ndarray) -> SolverState:
    """Accept the trial and propose the next step, or backtrack if the loss did not decrease."""
    model = np.asarray(search.model)
    trial = np.asarray(search.trial)
    loss = summary[-1]
    if loss >= search.loss:
        return SolverState(
            model,
            search.loss,
            model + (trial - model) / 4,
            search.gain / 4,
            min(search.damping * 10, 1.0),
        )
    inliers, outliers = map(factors.unflatten, np.split(summary[:-1], 2))
    scale = math.sqrt(search.damping)
    system = factors.triangular_factor(
        np.vstack([inliers, outliers * np.r_[np.full(len(trial), scale), 1 / scale]])
    )
    step = factors.least_squares(system).coefficients
    gain = float(np.sum(np.square(system[:, :-1] @ step))) / 2
    return SolverState(
        trial, loss, trial + step, gain, max(search.damping / 10, MIN_DAMPING)
    )


def _fit_groups_in_memory(
    rows: DataFrame, by: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    def summarize_block(
        block: np.ndarray, thresholds: np.ndarray, trial: np.ndarray
    ) -> np.ndarray:
        design = block[:, :-1]
        return _summarize(
            np.column_stack([design, block[:, -1] - design @ trial, thresholds])
        )

    def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in filter(len, batches):
            group_key = batch.select(list(by)).slice(0, 1)
            # Copy the thresholds, since a view would keep the entire batch in memory.
            blocks.append(
                (
                    design_matrix(batch, [*features, target]),
                    np.array(batch["_threshold"]),
                )
            )
        state = _init_state(
            factors.triangular_factor(
                np.vstack([factors.triangular_factor(block) for block, _ in blocks])
            )
        )
        for _ in range(MAX_STEPS):
            state = _update_state(
                state,
                _merge_summaries(
                    np.array([summarize_block(*block, state.trial) for block in blocks])
                ),
            )
            if not state.gain > RELATIVE_GAIN_TOLERANCE * state.loss:
                break
        else:
            raise RuntimeError(
                f"A Huber fit had not converged after {MAX_STEPS} steps."
            )
        yield group_key.append_column("model", pa.array([state.model])).append_column(
            "loss", pa.array([state.loss])
        )

    schema = StructType(
        [rows.schema[key] for key in by] + StructType.fromDDL(RESULT_SCHEMA).fields
    )
    return rows.groupBy(*by).applyInArrow(fit_group, schema)


def _fit_groups_distributed(
    rows: DataFrame, by: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    prediction_sql = " + ".join(
        [
            "trial[0]",
            *(f"trial[{j}] * `{name}`" for j, name in enumerate(features, start=1)),
        ]
    )
    is_active = col("gain") > RELATIVE_GAIN_TOLERANCE * col("loss")
    columns = [*features, "_residual", "_threshold"]

    def update_states(batch: Batch) -> list[tuple]:
        states = (
            SolverState(**row) for row in batch.select(SolverState._fields).to_pylist()
        )
        return list(zip(*map(_update_state, states, to_matrix(batch["summary"]))))

    with cached(rows):
        states_df = with_factor_columns(
            factorize(rows, by, features, target), _init_state, SOLVER_STATE_SCHEMA
        )
        states_df = materialize(states_df.drop("n"))
        for _ in range(MAX_STEPS):
            active_df = states_df.filter(is_active)
            if active_df.isEmpty():
                break
            joined_df = broadcast_or_salted_join(
                rows, active_df.select(*by, "trial"), by
            )
            residuals = joined_df.withColumn(
                "_residual", col(target) - expr(prediction_sql)
            ).select(*by, *columns)
            summaries = summarize_by_key(
                residuals,
                by,
                lambda batch: design_matrix(batch, columns),
                _summarize,
                _merge_summaries,
            )
            updated_df = with_batch_columns(
                summaries.join(active_df, list(by)),
                update_states,
                SOLVER_STATE_SCHEMA,
                ["n", "summary"],
            )
            states_df = materialize(
                updated_df.unionByName(states_df.filter(~is_active)).hint("rebalance")
            )
        else:
            if not states_df.filter(is_active).isEmpty():
                raise RuntimeError(
                    f"A Huber fit had not converged after {MAX_STEPS} steps."
                )
    return states_df.select(*by, "model", "loss")


def grouped_huber(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    threshold: Column,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a Huber regression for each group with at least `min_rows` rows. Rows must have no missing values.

    Returns `n`, the minimized `mean_loss`, `intercept` and `coefficients`. The loss is half the squared
    residual up to `threshold`, and linear beyond it.
    """
    input_df = df.select(*by, *features, target, threshold.alias("_threshold"))
    group_sizes = materialize(
        input_df.groupBy(*by).agg(count("*").alias("n")).filter(col("n") >= min_rows)
    )
    input_df = broadcast_or_salted_join(input_df, group_sizes, by)
    is_large = col("n") > ROWS_PER_TASK.of(df.sparkSession)
    models = _fit_groups_in_memory(
        input_df.filter(~is_large), [*by, "n"], features, target
    )
    if not group_sizes.filter(is_large).isEmpty():
        models = models.unionByName(
            _fit_groups_distributed(
                input_df.filter(is_large), by, features, target
            ).join(group_sizes, list(by))
        )
    return models.select(
        *by,
        "n",
        (col("loss") / col("n")).alias("mean_loss"),
        col("model")[0].alias("intercept"),
        F.slice("model", 2, len(features)).alias("coefficients"),
    )
