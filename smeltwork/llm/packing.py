"""Bin-pack document pieces into as few training sequences as possible, without splitting them further."""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from smeltwork.llm.arrays import sizes_to_offsets, offsets_to_parent_indices
from smeltwork.llm.bin_completion import complete_bins
from smeltwork.llm.frames import settle
from smeltwork.llm.tokens import SEQUENCE_TOKENS

SHARD_PIECES = 16_384
STEPS_PER_PIECE = 40
_MIN_SEARCH_STEPS = 20_000


def _pack_shards(
    pieces: DataFrame, shards: range, capacity: int, steps_per_piece: int
) -> DataFrame:
    """Hash-partition pieces (`serial`, `length`) into shards and pack each. `loose` flags its shortest sequence."""

    def pack_shard(shard_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "ascending"), ("serial", "ascending")])
        lengths = table["length"].to_numpy()
        bins = complete_bins(
            lengths.tolist(),
            capacity,
            max(_MIN_SEARCH_STEPS, steps_per_piece * len(lengths)),
        )
        slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_offsets = sizes_to_offsets([len(b) for b in bins])
        bin_ids = offsets_to_parent_indices(bin_offsets)
        token_offsets = sizes_to_offsets(slot_sizes)
        # Pieces of equal length are interchangeable, so assign the nth piece to the nth slot of that length.
        slot_order = np.argsort(slot_sizes, kind="stable")
        return pa.table(
            {
                "serial": table["serial"],
                "length": lengths,
                "sequence_id": (shard_key[0].as_py() << 32) + bin_ids[slot_order],
                "offset": (token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]])[
                    slot_order
                ],
                "loose": bin_ids[slot_order]
                == np.diff(token_offsets[bin_offsets]).argmin(),
            }
        )

    sharded = pieces.select(
        "serial",
        "length",
        (shards.start + pmod(xxhash64("serial"), len(shards))).alias("shard"),
    )
    schema = "serial long, length long, sequence_id long, offset long, loose boolean"
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, forming contiguous sequences of at most `capacity` tokens.

    Pieces are hash-partitioned into shards of about `shard_pieces`, so each shard reflects the corpus's length
    distribution and is packed independently by bin completion. The shortest sequences from all shards are then
    repacked together in a second pass.

    Packing uses only `length`; other columns are joined back, and existing `sequence_id` and `offset` columns are
    replaced. Duplicate rows are packed separately, and ties are broken by input order. A piece whose length is null,
    below 1 or above `capacity` gets a null `sequence_id` and `offset`. Empty input produces empty output.
    """
    indexed_cols = monotonically_increasing_id().alias("serial"), struct("*").alias(
        "row"
    )
    indexed = settle(pieces.drop("sequence_id", "offset").select(*indexed_cols))
    lengths = indexed.select("serial", col("row.length").cast("long").alias("length"))
    lengths = settle(lengths.filter(col("length").between(1, capacity)))
    shards = range(max(1, math.ceil(lengths.count() / shard_pieces)))
    packed = _pack_shards(lengths, shards, capacity, steps_per_piece)
    if len(shards) > 1:
        packed = settle(packed)
        to_repack = packed.filter("loose")
        repack_shards = range(
            len(shards), len(shards) + math.ceil(to_repack.count() / shard_pieces)
        )
        packed = packed.filter("NOT loose").union(
            _pack_shards(to_repack, repack_shards, capacity, steps_per_piece)
        )
    return indexed.join(packed.hint("shuffle_hash"), "serial", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the `doc_ids` and `offsets` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
