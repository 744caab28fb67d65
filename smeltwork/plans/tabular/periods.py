"""Helpers for comparing each dataset with earlier periods.

Each dataset covers 30 days, so a table with one row per dataset grows with the number of periods,
not the number of measurements. Only these small tables are sorted in a single partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, inline, lag, lead, struct

from smeltwork.operators import factors
from smeltwork.operators.batches import Batch, pack_rows, to_matrix


def pair_adjacent_periods(datasets: DataFrame) -> DataFrame:
    """Pair each dataset with the previous one, taking one row per `t` and returning two rows per pair.

    `later_t` and `prev_t` identify the pair. `t` and the remaining columns come from the input row.
    """
    period_window = Window.orderBy("t")
    previous_pair = struct(
        col("t").alias("later_t"), lag("t").over(period_window).alias("prev_t")
    )
    next_pair = struct(
        lead("t").over(period_window).alias("later_t"), col("t").alias("prev_t")
    )
    return (
        datasets.withColumn("_comparisons", array(previous_pair, next_pair))
        .select(*datasets.columns, inline("_comparisons"))
        .filter(col("later_t").isNotNull() & col("prev_t").isNotNull())
    )


def merge_prior_period_factors(period_factors: DataFrame) -> DataFrame:
    """Given one factor per `t`, return the merged factor of all prior datasets for each dataset except the first."""

    def accumulate(batches: Iterable[Batch]) -> Iterator[Batch]:
        n_prior_rows, prior_factors = 0, []
        for batch in batches:
            for t, n_rows, summary in zip(
                batch["t"], batch["n"].to_pylist(), to_matrix(batch["summary"])
            ):
                if prior_factors:
                    yield pa.record_batch(
                        [[t], [n_prior_rows], pack_rows(prior_factors)],
                        schema=batch.schema,
                    )
                n_prior_rows = n_prior_rows + n_rows
                prior_factors = [factors.merge(np.array([*prior_factors, summary]))]

    return (
        period_factors.repartition(1)
        .sortWithinPartitions("t")
        .mapInArrow(accumulate, period_factors.schema)
    )
