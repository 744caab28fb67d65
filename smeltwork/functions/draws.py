"""Deterministic random values derived from a seed, a stream name and the row key.

Unlike `rand(seed)`, these do not depend on partitioning or row order, so reruns and
task retries produce the same values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    cos,
    floor,
    lit,
    log1p,
    md5,
    regexp_replace,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


@dataclass(frozen=True)
class RandomStreams:
    """Named random streams for rows identified by the `key` columns. Streams with different names are independent."""

    key: Sequence[str]
    seed: int = DEFAULT_SEED

    def bits(self, name: str) -> Column:
        """Return 64 random bits as a signed integer."""
        return xxhash64(lit(f"{self.seed}:{name}"), *self.key)

    def uniform(self, name: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return (
            shiftrightunsigned(self.bits(name), 64 - _MANTISSA_BITS)
            * 2.0**-_MANTISSA_BITS
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer between `low` and `high`, inclusive."""
        return floor(self.uniform(name) * (high - low + 1)) + low

    def choice(self, name: str, values: Sequence[object]) -> Column:
        """Return one of `values`, chosen uniformly at random."""
        return lit(list(values))[self.integer(name, 0, len(values) - 1).cast("int")]

    def normal(self, name: str) -> Column:
        """Return a standard normal double, using the Box-Muller transform."""
        radius = sqrt(-2 * log1p(-self.uniform(f"{name}:radius")))
        return radius * cos(2 * math.pi * self.uniform(f"{name}:angle"))

    def uuid(self, name: str) -> Column:
        """Return a deterministic UUID in version 4 format."""
        digest = md5(concat_ws(":", lit(f"{self.seed}:{name}"), *self.key))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )
