"""External tables in the session catalog, stored under one root directory.

Writes alternate between two directories per table, so the last committed version stays readable
until the next is complete. A write is committed by a metadata file that records the schema and the
run that produced the data. That file is written last, so partial writes are ignored, and it lets a
new application recover the tables even if the catalog is not persistent.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from contextlib import AbstractContextManager, suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltwork.session import is_local, preferring, get_shared_dir
from smeltwork.sources import filesystem

METADATA_FILE = "_table.json"
_WRITE_SLOTS = ("even", "odd")


@dataclass(frozen=True)
class Table:
    """A table's catalog definition."""

    name: str
    comment: str
    quality: str | None = None
    partition_by: tuple[str, ...] = ()


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been written yet."""


def repartition_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance for a partitioned write, so small partitions get one file and skewed ones are split across tasks."""
    return df.hint("rebalance", *columns)


def _parallel_writers(table: Table, df: DataFrame) -> AbstractContextManager[None]:
    """Tune AQE so partitioned writes use all cores: limit coalescing and, in local mode, split large partitions."""
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB"}
    if is_local(df.sparkSession):
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "8MB"
    return preferring(df.sparkSession, settings if table.partition_by else {})


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Store:
    """A catalog namespace whose tables are stored in `root/<namespace>/<table>`.

    `run_id` identifies the run that writes through this store, so that it can be resumed. `options`
    describes the run's configuration; the same ID with different options counts as a different run.
    """

    spark: SparkSession
    root: str
    namespace: str
    format: str = "parquet"
    run_id: str | None = None
    options: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Return a new, empty store in the cluster's shared directory."""
        run_id = uuid.uuid4().hex
        return cls(
            spark, f"{get_shared_dir(spark)}/smeltwork", f"run_{run_id}", run_id=run_id
        )

    def beside(self, suffix: str) -> Store:
        """Return a copy of this store with `_<suffix>` appended to its namespace."""
        return replace(self, namespace=f"{self.namespace}_{suffix}")

    def folder(self, name: str) -> str:
        """Return the directory for a table or for other files that belong to this store."""
        return f"{self.root}/{self.namespace}/{name}"

    def full_name(self, name: str) -> str:
        """Return the quoted, namespace-qualified table name for use in SQL."""
        return f"`{self.namespace}`.`{name}`"

    def data_folder(self, table: Table) -> str:
        """Return the data directory of the table's current version."""
        return self._turn_folder(table, self.note(table).get("turn", 0))

    def write(
        self, table: Table, df: DataFrame, /, **extra_metadata: object
    ) -> DataFrame:
        """Create or replace the table, including its schema and partitions, and return the stored data.

        `extra_metadata` is committed with the data and is available through `note`. `df` may read from
        the table, and a failed write leaves the table unchanged.
        """
        previous_metadata = self.note(table)
        if not previous_metadata:
            filesystem.require_only_spark_output(
                self.spark, self.folder(table.name), also=_WRITE_SLOTS
            )
        version = previous_metadata.get("turn", -1) + 1
        data_dir = self._turn_folder(table, version)
        filesystem.require_only_spark_output(self.spark, data_dir, also=[METADATA_FILE])
        writer = (
            df.write.format(self.format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        with _parallel_writers(table, df):
            writer.save(data_dir, partitionBy=list(table.partition_by) or None)
        self._write_note(table, df.schema, version, extra_metadata)
        name = self.full_name(table.name)
        same_definition = (
            previous_metadata.get("schema"),
            previous_metadata.get("table"),
        ) == (df.schema.jsonValue(), repr(table))
        if (
            same_definition
            and not table.partition_by
            and self.spark.catalog.tableExists(name)
        ):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_literal(filesystem.qualified_path(self.spark, data_dir))}"
            )
            self.spark.catalog.refreshTable(name)
        else:
            self.register(table, df.schema, data_dir)
        return self.spark.table(name)

    def create(
        self, table: Table, schema: StructType, /, **extra_metadata: object
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(table):
            self._write_note(table, schema, 0, extra_metadata)
            self.register(table, schema, self._turn_folder(table, 0))

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic overwrite). `df` may read from the table."""
        if not self.exists(table):
            self.write(table, df)
            return
        name = self.full_name(table.name)
        with _parallel_writers(table, df):
            df.select(*self.spark.table(name).columns).write.insertInto(
                name, overwrite=True
            )

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Collection[int]
    ) -> None:
        """Replace the partitions in `values` with `df`, truncating those for which it has no rows."""
        (column,) = table.partition_by
        present_values = partition_values(df, column)
        self.overwrite_partitions(table, df)
        name = self.full_name(table.name)
        for value in set(values) - set(present_values):
            statement = f"INSERT OVERWRITE {name} PARTITION (`{column}` = {value:d}) BY NAME SELECT * FROM {{none}}"
            self.spark.sql(statement, none=df.drop(column).limit(0))

    def read(self, table: Table) -> DataFrame:
        """Refresh the table and return its current rows."""
        self._require(table)
        self.spark.catalog.refreshTable(self.full_name(table.name))
        return self.spark.table(self.full_name(table.name))

    def partition_numbers(self, table: Table) -> set[int]:
        """Return the integer values of the first partition column from the catalog, without scanning data files."""
        self._require(table)
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.full_name(table.name)}"
        ).collect()
        return {int(row.partition.split("/")[0].split("=")[1]) for row in partitions}

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, re-registering it if it is in storage but missing from the catalog."""
        if self.spark.catalog.tableExists(self.full_name(table.name)):
            return True
        metadata = self.note(table)
        if metadata:
            self.register(
                table,
                StructType.fromJson(metadata["schema"]),
                self._turn_folder(table, metadata["turn"]),
            )
        return bool(metadata)

    def quality(self, table: Table) -> str:
        """Return the table's `quality` property from the catalog."""
        return (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(table.name)} (quality)")
            .first()
            .value
        )

    def note(self, table: Table) -> dict:
        """Return the metadata of the latest committed version, or an empty dict if there is none."""
        candidates = [{}]
        for slot in range(len(_WRITE_SLOTS)):
            # Ignore truncated metadata left by an incomplete write.
            with suppress(json.JSONDecodeError):
                text = filesystem.read_text(
                    self.spark, f"{self._turn_folder(table, slot)}/{METADATA_FILE}"
                )
                candidates.append(json.loads(text or "{}"))
        return max(candidates, key=lambda metadata: metadata.get("turn", -1))

    def written_in_this_run(self, table: Table) -> bool:
        """Return whether the current version was committed with this store's `run_id` and `options`."""
        metadata = self.note(table)
        return self.run_id is not None and (
            metadata.get("run_id"),
            metadata.get("options"),
        ) == (self.run_id, self.options)

    def numbered_names(self, prefix: str) -> dict[int, str]:
        """Return the table names matching `<prefix>_<digits>`, keyed and sorted by their numeric suffix."""
        self._create_namespace()
        table_names: dict[int, str] = {}
        for row in self.spark.sql(f"SHOW TABLES IN `{self.namespace}`").collect():
            match = re.fullmatch(rf"{re.escape(prefix)}_([0-9]+)", row.tableName)
            if (
                match
                and not row.isTemporary
                and table_names.setdefault(int(match[1]), row.tableName)
                != row.tableName
            ):
                raise ValueError(
                    f"{table_names[int(match[1])]} and {row.tableName} claim the same number."
                )
        return dict(sorted(table_names.items()))

    def numbered_tables(self, prefix: str) -> dict[int, DataFrame]:
        """Read the tables listed by `numbered_names`, raising `MissingTableError` if there are none."""
        table_names = self.numbered_names(prefix)
        if not table_names:
            raise MissingTableError(
                f"There is no table named {prefix}_<number> in {self.namespace}."
            )
        return {
            number: self.spark.table(self.full_name(name))
            for number, name in table_names.items()
        }

    def unregister(self, name: str) -> None:
        """Drop an external table, keeping its files. Managed tables are rejected, as their data would be deleted."""
        full_name = self.full_name(name)
        if self.spark.catalog.tableExists(full_name):
            if self.spark.catalog.getTable(full_name).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{self.namespace}.{name} was not written through this store."
                )
            self.spark.sql(f"DROP TABLE {full_name}")

    def register(self, table: Table, schema: StructType, data_dir: str) -> None:
        """Register an external table over `data_dir`, replacing any catalog entry with the same name."""
        self._create_namespace()
        self.unregister(table.name)
        name = self.full_name(table.name)
        location = filesystem.qualified_path(self.spark, data_dir)
        filesystem.make_folder(self.spark, location)
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING {self.format}",
            "OPTIONS (partitionOverwriteMode 'dynamic')",
            f"LOCATION {_quote_literal(location)} COMMENT {_quote_literal(table.comment)}",
        ]
        if table.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
        if table.quality:
            clauses.append(f"TBLPROPERTIES (quality {_quote_literal(table.quality)})")
        self.spark.sql(" ".join(clauses))
        if table.partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _require(self, table: Table) -> None:
        if not self.exists(table):
            raise MissingTableError(
                f"The table {self.namespace}.{table.name} is absent. Run the job that writes it."
            )

    def _create_namespace(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION {_quote_literal(self.folder(''))}"
        )

    def _turn_folder(self, table: Table, version: int) -> str:
        return f"{self.folder(table.name)}/{_WRITE_SLOTS[version % len(_WRITE_SLOTS)]}"

    def _write_note(
        self, table: Table, schema: StructType, version: int, extra_metadata: dict
    ) -> None:
        commit_info = {"turn": version, "run_id": self.run_id, "options": self.options}
        metadata = (
            extra_metadata
            | commit_info
            | {"table": repr(table), "schema": schema.jsonValue()}
        )
        filesystem.write_text(
            self.spark,
            f"{self._turn_folder(table, version)}/{METADATA_FILE}",
            json.dumps(metadata),
        )


def partition_values(df: DataFrame, column: str) -> list[int]:
    """Return a partition column's sorted distinct values. With one value per directory, they are safe to collect."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
