"""Validation and normalization of vectors stored in array columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    lit,
    size,
    sqrt,
    struct,
    transform,
    when,
)

EMBEDDING_DIM = 384


def is_finite_vector(vector: Column) -> Column:
    """Check whether the vector has no null, NaN or infinite elements."""
    # array_contains returns null instead of false when there is no match and the array contains a null.
    no_null_or_nan = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    no_infinity = (array_max(vector) < math.inf) & (array_min(vector) > -math.inf)
    return no_null_or_nan & coalesce(no_infinity, lit(True))


def is_zero_vector(vector: Column) -> Column:
    """Check whether the vector has no non-zero elements."""
    return coalesce((array_max(vector) == 0) & (array_min(vector) == 0), lit(True))


def vector_status(vector: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Return the first status that applies: `missing`, `invalid`, `zero`, `wrong_dim` or `ok`."""
    return (
        when(vector.isNull(), "missing")
        .when(~is_finite_vector(vector), "invalid")
        .when(is_zero_vector(vector), "zero")
        .when(size(vector) != dim, "wrong_dim")
        .otherwise("ok")
    )


def is_usable_vector(vector: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Check whether the vector is finite, non-zero and of dimension `dim`, so that cosine similarity is defined."""
    return (size(vector) == dim) & is_finite_vector(vector) & ~is_zero_vector(vector)


def _add_square(total: Column, element: Column) -> Column:
    return total + element.cast("double") * element


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length, returning doubles. A zero vector stays zero."""

    # Scale in the aggregate's finish function so that Spark does not recompute the sum of squares per element.
    def scale(sum_sq: Column) -> Column:
        return transform(
            vector,
            lambda element: when(sum_sq == 0, element).otherwise(
                element / sqrt(sum_sq)
            ),
        )

    return aggregate(vector, lit(0.0), _add_square, scale)


def to_embedding_struct(vector: Column) -> Column:
    """Build a struct of the vector as 32-bit floats (`embedding`) and its dimension (`dim`)."""
    return struct(
        vector.cast("array<float>").alias("embedding"), array_size(vector).alias("dim")
    )
