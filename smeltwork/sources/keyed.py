"""Merge-on-read tables with upserts by key, whose cost scales with the change rather than the table.

Partition 0 holds the last full write. Change n appends rows that may replace existing ones as partition n, and rows
whose keys are known to be new as partition -n. Partitions <= 0 therefore hold only the first version of each key, so
only the positive partitions need deduplication. Reads return the latest row per key. `compact` merges the changes into
partition 0 and is the only step that rewrites the table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from smeltwork.operators.partitioning import latest_per_key, broadcast_or_salted_join
from smeltwork.sources.store import Store, Table, repartition_for_write

CHANGE_COLUMN = "change_no"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one current row per value of `keys`. Use a soft-delete column to delete rows."""

    store: Store
    description: Table
    keys: tuple[str, ...]

    @property
    def table(self) -> Table:
        """The physical table, which includes superseded rows."""
        return replace(
            self.description,
            partition_by=(CHANGE_COLUMN, *self.description.partition_by),
        )

    def versions(self) -> DataFrame:
        """Return all row versions. If only some keys are needed, filter the result before calling `latest`."""
        return self.store.read(self.table)

    def last_change(self) -> int:
        """Return the latest change number, or 0 if nothing has changed since the last full write."""
        return max(map(abs, self.store.partition_numbers(self.table)), default=0)

    def most_versions(self) -> int:
        """Return the maximum possible number of versions per key: one from the last full write plus one per change."""
        return 1 + self.last_change()

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest row per key in `versions`."""
        return latest_per_key(versions, self.keys, [CHANGE_COLUMN]).drop(CHANGE_COLUMN)

    def read(self) -> DataFrame:
        """Return all current rows. Base rows are not shuffled if the updates are small enough to broadcast."""
        versions = self.versions()
        base = versions.filter(col(CHANGE_COLUMN) <= 0).drop(CHANGE_COLUMN)
        changes = versions.filter(col(CHANGE_COLUMN) > 0)
        unchanged = broadcast_or_salted_join(
            base, changes.select(*self.keys), self.keys, "left_anti", most_per_key=1
        )
        return unchanged.unionByName(self.latest(changes))

    def write(self, rows: DataFrame, **metadata: object) -> None:
        """Overwrite the table with `rows`, which must have unique keys."""
        self.store.write(self.table, self._numbered(rows, lit(0)), **metadata)

    def upsert(self, rows: DataFrame, is_new: str | None = None) -> None:
        """Upsert `rows`, which must have unique keys, without reading or modifying existing files.

        `is_new` names a boolean column that may be true only for keys not yet in the table. It is not stored.
        """
        change_no = self.last_change() + 1
        signed_change_no = (
            when(col(is_new), -change_no).otherwise(change_no)
            if is_new
            else lit(change_no)
        )
        self.store.overwrite_partitions(
            self.table, self._numbered(rows, signed_change_no)
        )

    def compact(self) -> None:
        """Rewrite the table without its superseded rows."""
        self.write(self.read(), **self.store.note(self.table))

    def _numbered(self, rows: DataFrame, change_no: Column) -> DataFrame:
        return repartition_for_write(rows, *self.description.partition_by).withColumn(
            CHANGE_COLUMN, change_no
        )
