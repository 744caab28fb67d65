"""Incremental embedding updates from page revisions. Unchanged chunks are neither re-encoded nor rewritten."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from smeltwork.functions.text import ChunkShape
from smeltwork.operators.chunking import PAGE_KEY, chunk_pages
from smeltwork.operators.encoders import HASHING_ENCODER, Encoder, embed_text
from smeltwork.operators.partitioning import (
    latest_per_key,
    materialize,
    broadcast_or_salted_join,
    spread,
)
from smeltwork.plans.documents.layers import validate_encoder
from smeltwork.sources.keyed import KeyedTable
from smeltwork.sources.store import Store, Table

REVISABLE_EMBEDDINGS = Table(
    "revisable_embeddings",
    "Chunks with their vectors and their last change since the first load",
    "gold",
)
_DELETED = "deleted"


@dataclass(frozen=True)
class RevisableEmbeddings:
    """An incrementally updated embedding table in a given store."""

    store: Store
    encoder: Encoder = HASHING_ENCODER
    shape: ChunkShape = ChunkShape()

    @property
    def stored(self) -> KeyedTable:
        """The underlying table, including tombstones for deleted chunks. It should be compacted periodically."""
        return KeyedTable(self.store, REVISABLE_EMBEDDINGS, ("chunk_id",))

    def read(self) -> DataFrame:
        """Return the current chunks, excluding tombstones. `change_kind` is `kept`, `changed` or `new`."""
        return self.stored.read().filter(col("change_kind") != _DELETED)

    def load(self, pages: DataFrame) -> None:
        """Overwrite the table with the chunks and embeddings of the given pages."""
        embeddings = embed_text(chunk_pages(spread(pages), self.shape), self.encoder)
        self.stored.write(
            embeddings.withColumn("change_kind", lit("kept")), encoder=self.encoder.name
        )

    def revise(self, revisions: DataFrame) -> None:
        """Insert, update and delete chunks to match each page's latest revision. Idempotent: a rerun writes nothing."""
        validate_encoder(self.store, self.stored.table, self.encoder)
        latest_pages = materialize(
            latest_per_key(revisions, PAGE_KEY, ["revised_at", "revision_id"])
        )
        incoming = chunk_pages(latest_pages, self.shape)
        versions = broadcast_or_salted_join(
            self.stored.versions(),
            latest_pages.select(*PAGE_KEY),
            PAGE_KEY,
            "left_semi",
        )
        current = self.stored.latest(versions).filter(col("change_kind") != _DELETED)
        existing = current.select(
            "chunk_id",
            struct(*incoming.columns).alias("earlier"),
            "embedding",
            "change_kind",
        )
        has_changed = ~struct(*incoming.columns).eqNullSafe(col("earlier"))
        changes = materialize(
            incoming.join(existing, "chunk_id", "full").filter(has_changed)
        )

        text = col("chunk_text")
        change_kind = col("change_kind")
        needs_embedding = text.isNotNull() & ~text.eqNullSafe(col("earlier.chunk_text"))
        text_changes = embed_text(changes.filter(needs_embedding), self.encoder)
        text_changes = text_changes.withColumn(
            "change_kind", when(change_kind != "new", "changed").otherwise("new")
        )
        metadata_changes_and_deletes = changes.filter(~needs_embedding).withColumns(
            {
                "embedding": when(text.isNotNull(), col("embedding")),
                "change_kind": when(text.isNotNull(), change_kind).otherwise(_DELETED),
            }
        )
        self.stored.upsert(
            text_changes.unionByName(metadata_changes_and_deletes).drop("earlier")
        )
