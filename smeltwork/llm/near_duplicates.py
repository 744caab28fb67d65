"""Near-duplicate detection with an LSH forest, based on Bawa, Condie and Ganesan, "LSH Forest" (2005).

Each tree sorts the documents by a label of MinHash values. Similar documents share long label prefixes, so they sort
close together. A *region* is a run of labels with a common prefix. Its depth is adaptive: it starts at `min_depth` and
increases until the region is small. Regions generate candidate pairs, which are verified against full shingle sets.
Documents in regions that had to be split also use the exact search in `crowds`, so extra depth does not reduce recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    size,
    struct,
)

from smeltwork.llm import crowds
from smeltwork.llm.arrays import to_binary_array, get_bytes_and_offsets
from smeltwork.llm.components import connected_components
from smeltwork.llm.frames import document_key, settle
from smeltwork.llm.minhash import MINHASH_DTYPE, shingle_set, sketch
from smeltwork.operators.batches import Batch


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters.

    A pair with similarity s is missed by every tree with probability (1 - s^`min_depth`)^`trees`: 3e-6 at 0.8, and
    below 1e-11 at 0.9. `region_size` controls how work is split between the forest and the exact search.
    """

    trees: int = 24
    min_depth: int = 4
    max_depth: int = 12
    region_size: int = 8

    def leaves(self, batches: Iterable[Batch]) -> Iterator[Batch]:
        """Emit one row per document and tree, with a `label` prefixed by the tree index and a 1-bit MinHash sketch."""
        for batch in filter(len, batches):
            minhashes = (
                get_bytes_and_offsets(batch["signature"])[0]
                .view(MINHASH_DTYPE)
                .reshape(len(batch), -1)
            )
            offsets = np.arange(len(batch) + 1)
            bits = np.packbits(minhashes & 1, axis=1)
            base_batch = batch.select(["doc_id"]).append_column(
                "bits", to_binary_array(bits.ravel(), offsets * bits.shape[1])
            )
            for tree, labels in enumerate(np.split(minhashes, self.trees, axis=1)):
                labels = (
                    np.insert(labels, 0, tree, axis=1)
                    .astype(MINHASH_DTYPE)
                    .ravel()
                    .view(np.uint16)
                )
                yield base_batch.append_column(
                    "label", to_binary_array(labels, offsets * (self.max_depth + 1))
                )

    def neighbours(self, batches: Iterable[Batch], percent: int) -> Iterator[Batch]:
        """Emit same-region candidate pairs and their `depth` from sorted leaves. `crowded` leaves also self-pair."""
        n_bits = self.trees * self.max_depth
        p_mismatch = (1 - percent / 100) / 2
        # Six standard deviations above the expected Hamming distance of a pair at the similarity threshold.
        max_hamming = n_bits * p_mismatch + 6 * math.sqrt(
            n_bits * p_mismatch * (1 - p_mismatch)
        )
        for batch in filter(len, batches):
            ids = batch["doc_id"].to_numpy()
            labels = (
                get_bytes_and_offsets(batch["label"])[0]
                .view(MINHASH_DTYPE)
                .reshape(len(ids), -1)
            )
            bits = get_bytes_and_offsets(batch["bits"])[0].reshape(len(ids), -1)
            prefix_len = np.append(
                -1,
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
                - 1,
            )
            depth = np.full(len(ids), self.min_depth, dtype=np.int32)
            for level in range(self.min_depth, self.max_depth):
                node = np.cumsum(prefix_len < level)
                depth[np.bincount(node)[node] > self.region_size] = level + 1
            # The first and last nodes may span batch boundaries, so treat them as dense.
            node = np.cumsum(prefix_len < self.min_depth)
            is_dense = (
                (np.bincount(node)[node] > self.region_size)
                | (node == 1)
                | (node == node[-1])
            )
            region = np.cumsum(prefix_len < depth)
            for gap in range(min(self.region_size, len(ids))):
                left = np.flatnonzero(
                    region[gap:] == region[: len(ids) - gap] if gap else is_dense
                )
                left = left[
                    np.bitwise_count(bits[left] ^ bits[left + gap]).sum(axis=1)
                    <= max_hamming
                ]
                yield pa.record_batch(
                    {
                        "doc_id": ids[left],
                        "other": ids[left + gap],
                        "depth": depth[left],
                        "crowded": is_dense[left],
                    }
                )


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Deduplicate `pairs` (two ID columns) and keep those whose full shingle sets meet the Jaccard threshold."""
    ordered = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    joined = (
        settle(ordered.distinct())
        .join(shingles.toDF("a", "of_a"), "a")
        .join(shingles.toDF("b", "of_b"), "b")
    )
    overlap = size(array_intersect("of_a", "of_b")).cast("long")
    total_size = size("of_a").cast("long") + size("of_b")
    return joined.filter(overlap * (100 + percent) >= total_size * percent).select(
        "a", "b"
    )


def _cluster_representatives(
    docs: DataFrame,
    representatives: DataFrame,
    width: int,
    percent: int,
    forest: LSHForestConfig,
) -> DataFrame:
    """Return the connected components of the representative documents, one document per distinct shingle set."""
    lsh_pairs = settle(
        representatives.select("key.doc_id", "signature")
        .mapInArrow(forest.leaves, "doc_id long, bits binary, label binary")
        .repartitionByRange("label", "doc_id")
        .sortWithinPartitions("label", "doc_id")
        .mapInArrow(
            partial(forest.neighbours, percent=percent),
            "doc_id long, other long, depth int, crowded boolean",
        )
    )
    sparse_pairs = lsh_pairs.filter("NOT crowded").select("doc_id", "other")
    rank_key = struct(col("doc_id") != col("other"), "depth", "other")
    dense_pairs = settle(
        lsh_pairs.filter("crowded")
        .groupBy("doc_id")
        .agg(F.max(rank_key).other.alias("other"))
    )

    candidate_ids = (
        sparse_pairs.union(dense_pairs)
        .select(explode(array("doc_id", "other")).alias("doc_id"))
        .distinct()
    )
    candidate_docs = docs.join(
        candidate_ids.hint("shuffle_hash"), "doc_id", "semi"
    ).distinct()
    shingles = settle(
        candidate_docs.select("doc_id", shingle_set("text", width).alias("shingles"))
    )
    prefixes = crowds.explode_prefix_shingles(
        shingles.join(dense_pairs, "doc_id", "semi"), percent
    )

    candidates = sparse_pairs.union(dense_pairs).union(
        crowds.pair_with_representatives(prefixes, percent)
    )
    components = connected_components(
        _verify_candidate_pairs(candidates, shingles, percent)
    )
    cross_edges = settle(
        _verify_candidate_pairs(
            crowds.pairs_across_components(prefixes, components, percent),
            shingles,
            percent,
        )
    )
    return (
        connected_components(components.union(cross_edges))
        if cross_edges.count()
        else components
    )


def _assign_components(
    docs: DataFrame, width: int, percent: int, forest: LSHForestConfig
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `component_id`."""
    docs = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    sketch_col = sketch("text", width, forest.trees * forest.max_depth).alias("sketch")
    sketches = settle(
        docs.select(document_key().alias("key"), sketch_col).select("key", "sketch.*")
    )
    is_valid = (col("n_shingles") > 0) & col("key.doc_id").isNotNull()
    deduped = (
        sketches.filter(is_valid)
        .groupBy("fingerprint")
        .agg(F.min(struct("key", "signature")).alias("first"))
    )
    representatives = settle(deduped.select("fingerprint", "first.*"))
    components = _cluster_representatives(docs, representatives, width, percent, forest)
    with_roots = representatives.select(
        "fingerprint", col("key.doc_id").alias("node")
    ).join(components, "node", "left")
    component_ids = settle(
        with_roots.select("fingerprint", coalesce("root", "node").alias("component_id"))
    )
    assigned = (
        sketches.filter(is_valid)
        .join(component_ids, "fingerprint")
        .select("key", "n_shingles", "component_id")
    )
    return assigned.union(
        sketches.filter(~is_valid).select("key", "n_shingles", "key.doc_id")
    )


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least `percent` on `width`-word shingles.

    Returns each row's `doc_id`, `n_shingles`, `component_id` (the minimum ID in its cluster) and `kept`, which is true
    for that minimum ID. The threshold is inclusive. Documents with identical shingle sets are merged first and add no
    further cost. Null text or text with no words never matches. Rows with a null ID never match either; they get a
    null component and are kept. Duplicate rows each get a result, and texts that share an ID may inherit each other's
    matches. Other columns are ignored. Empty input produces empty output.
    """
    clustered = _assign_components(docs, width, percent, forest).select(
        "key.doc_id", "n_shingles", "component_id"
    )
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def remove_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns, deduplicated by ID and text."""
    retained_keys = (
        _assign_components(docs, width, percent, forest)
        .filter("key.doc_id <=> component_id")
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(
        document_key().cast(retained_keys.schema["key"].dataType).alias("key"),
        struct("*").alias("row"),
    )
    return (
        keyed_docs.join(retained_keys.hint("shuffle_hash"), "key", "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
