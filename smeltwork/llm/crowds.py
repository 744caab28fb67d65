"""Exact candidate generation for dense regions of an LSH forest, where comparing all neighbours is infeasible.

This is the prefix filter of Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). With each
set's shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Documents that
only share boilerplate have rare prefixes and produce no candidates. Near duplicates all match each other, so they are
first linked through a representative, and only pairs from different components are generated after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from smeltwork.llm.frames import settle


def explode_prefix_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix `shingle`, with its `doc_id`, set size `n` and inclusive suffix length `left`."""
    versioned = shingle_sets.select(
        "doc_id",
        F.hash("shingles").alias("version"),
        size("shingles").alias("n"),
        "shingles",
    )
    exploded = versioned.select(
        "doc_id", "version", col("n").cast("long"), explode("shingles").alias("shingle")
    )
    shared_counts = settle(exploded.groupBy("shingle").count().filter("count > 1"))
    sorted_shingles = sort_array(
        collect_list(struct("count", "shingle"))
    ).shingle.alias("shingles")
    ordered = (
        exploded.join(shared_counts, "shingle")
        .groupBy("doc_id", "version", "n")
        .agg(sorted_shingles)
    )
    prefix_length = size("shingles") - ceil(col("n") * percent / 100).cast("int") + 1
    prefix = posexplode(F.slice("shingles", 1, greatest(prefix_length, lit(0)))).alias(
        "place", "shingle"
    )
    prefixes = ordered.select("doc_id", "n", size("shingles").alias("shared"), prefix)
    return settle(
        prefixes.select(
            "shingle", "doc_id", "n", (col("shared") - col("place")).alias("left")
        )
    )


def _index_prefix_rows(prefixes: DataFrame, percent: int) -> DataFrame:
    """Filter to the indexing prefix, used for the smaller set of a pair, and rename non-key columns to `other_*`."""
    indexed = prefixes.filter(col("left") * (100 + percent) >= 2 * percent * col("n"))
    return indexed.withColumnsRenamed(
        {name: f"other_{name}" for name in prefixes.columns if name != "shingle"}
    )


def _passes_positional_filter(percent: int) -> Column:
    """Check whether two sets would meet the similarity threshold if all their remaining shingles matched."""
    return least("left", "other_left").cast("long") * (100 + percent) >= percent * (
        col("n") + col("other_n")
    )


def pair_with_representatives(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair each prefix row with its shingle's representative: the set with the smallest fraction of rarer shingles."""
    sort_key = struct(
        col("other_left") / col("other_n"), "other_left", "other_n", "other_doc_id"
    )
    representatives = (
        _index_prefix_rows(prefixes, percent)
        .groupBy("shingle")
        .agg(F.max(sort_key).alias("typical"))
    )
    joined = prefixes.join(
        settle(representatives.select("shingle", "typical.*")), "shingle"
    )
    return joined.filter(_passes_positional_filter(percent)).select(
        "doc_id", "other_doc_id"
    )


def pairs_across_components(
    prefixes: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Return candidate pairs that pass the prefix and positional filters and are not yet connected in `components`."""
    joined = prefixes.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    prefixes = settle(joined.withColumn("root", coalesce("root", "doc_id")))
    indexed = _index_prefix_rows(prefixes, percent)
    best_case = F.max("other_left").alias("other_left"), F.min("other_n").alias(
        "other_n"
    )
    can_match = (col("other_n") <= col("n")) & _passes_positional_filter(percent)
    candidates = (
        prefixes.join(
            settle(indexed.groupBy("shingle", "other_root").agg(*best_case)), "shingle"
        )
        .filter((col("root") != col("other_root")) & can_match)
        .drop("other_left", "other_n")
    )
    return (
        settle(candidates)
        .join(indexed, ["shingle", "other_root"])
        .filter(can_match)
        .select("doc_id", "other_doc_id")
    )
