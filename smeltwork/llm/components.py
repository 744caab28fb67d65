"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from smeltwork.llm.frames import settle
from smeltwork.operators.batches import Batch
from smeltwork.session import ROWS_PER_TASK


def _to_star_edges(batches: list[Batch]) -> Batch:
    """Rewrite the edges so that each node points to the smallest node in its component, preserving connectivity."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )


def _contract_edges(batches: Iterable[Batch], limit: int) -> Iterator[Batch]:
    """Contract a partition's edges into stars, flushing the buffer whenever it exceeds `limit` edges."""
    buffer: list[Batch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > limit:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to the smallest ID in its component, `root`. `edges` has two columns of non-null IDs.

    Each iteration contracts the edges within each partition into stars, then applies pointer jumping. Both steps
    shorten paths geometrically, so even long chains converge in a few iterations. A node's edges are never collected
    into an adjacency list.
    """
    limit = ROWS_PER_TASK.of(edges.sparkSession)
    edges = settle(
        edges.toDF("node", "root").select(
            col("node").cast("long"), col("root").cast("long")
        )
    )
    while True:
        n_tasks = max(1, math.ceil(edges.count() / limit))
        stars = settle(
            edges.coalesce(n_tasks).mapInArrow(
                partial(_contract_edges, limit=limit), "node long, root long"
            )
        )
        min_roots = stars.groupBy("node").agg(
            F.min("root").alias("own"), count("*").alias("roots")
        )
        grandparents = min_roots.select(
            col("node").alias("root"), col("own").alias("above")
        )
        joined = settle(
            stars.join(min_roots, "node").join(grandparents, "root", "left")
        )
        if not joined.filter("roots > 1 OR above IS NOT NULL").count():
            return stars
        # Keep only the smallest root of each node, and connect its other roots to that one instead.
        node = when(col("root") == col("own"), col("node")).otherwise(col("own"))
        endpoints = node, coalesce("above", "root")
        oriented_edges = joined.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
        edges = oriented_edges.filter("node != root").distinct()
