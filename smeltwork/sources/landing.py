"""Landing directories for raw files, and archive tables that store such files as rows.

Spark's file sources list files in a single process and skip empty files and names that start with `.` or `_`. This
module lists and reads files on the executors through Arrow file systems, without skipping any.
"""

from __future__ import annotations

import math
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltwork.operators.partitioning import materialize
from smeltwork.session import preferring
from smeltwork.sources import filesystem

FILES_PER_BATCH = 50_000
MAX_FILES_PER_TASK = 1024
MIN_LISTING_TASKS = 16
# A task flushes its buffered rows once they exceed this size.
MAX_BUFFER_BYTES = 16 << 20
# Files are loaded whole and take about 3x their size in memory, so split one scan task's bytes across this many tasks.
READERS_PER_SCAN_TASK = 4
# File streams ignore files older than this. Use 100 years so that late files are never skipped.
MAX_FILE_AGE = "36500d"
_LISTING_SCHEMA = "name_on_disk string, file_size bigint"


def _max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure streams to pack hundreds of small files into each task, instead of one or a few dozen."""
    listing_tasks = max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
    settings = {
        "spark.sql.files.openCostInBytes": max(
            _max_partition_bytes(spark) // MAX_FILES_PER_TASK, 1
        ),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
    }
    return preferring(spark, settings)


def _arrow_uri(spark: SparkSession, directory: str) -> str:
    """Return the directory's URI for Arrow, mapping Hadoop's `s3a` scheme to `s3`."""
    return re.sub(r"\As3a:", "s3:", filesystem.full_uri(spark, directory))


@dataclass(frozen=True)
class Landing:
    """A directory tree of raw files. Listings contain the relative `file_path`, `file_size` and `name_on_disk`.

    With `escaped_names`, names on disk are percent-encoded, which lets `unpack_archive` write any name safely.
    """

    spark: SparkSession
    path: str
    escaped_names: bool = False

    def files(self, subfolders: bool = True) -> DataFrame:
        """List all files. One task lists the root directory, then subdirectories are listed in parallel."""
        entries = self._open_folders(
            self.spark.range(0, 1, 1, 1).selectExpr("''", "bigint(NULL)"),
            recursive=False,
        )
        if subfolders:
            repartitioned = entries.repartition(
                self.spark.sparkContext.defaultParallelism, "name_on_disk"
            )
            entries = self._open_folders(repartitioned, recursive=True)
        return self._named(entries.where(col("file_size").isNotNull()))

    def arrivals(self) -> DataFrame:
        """Return a streaming listing that emits each file once, except for those listed by `overlooked`."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=MAX_FILE_AGE
        )
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        stream = reader.load(
            self.path, "binaryFile", schema, recursiveFileLookup="true"
        )
        relative_start = (
            len(filesystem.absolute_path(self.spark, self.path).rstrip("/")) + 2
        )
        path = _percent_decode(
            regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
        )
        return self._named(
            stream.select(substr(path, lit(relative_start)), "length").toDF(
                "name_on_disk", "file_size"
            )
        )

    def overlooked(self, subfolders: bool = True) -> DataFrame:
        """List the empty and hidden files that Spark's streaming file source skips."""
        return self.files(subfolders).where((col("file_size") == 0) | is_hidden())

    def read(
        self,
        splits: DataFrame,
        size_bytes: Column,
        read_fn: Callable[[pa.NativeFile, dict], dict],
        columns_ddl: str,
    ) -> DataFrame:
        """Call `read_fn(file, row)` for each listing row, returning `file_path` and the columns in `columns_ddl`.

        `size_bytes` is the number of bytes read for each row, and is used to choose the number of tasks.
        """
        uri = _arrow_uri(self.spark, self.path)
        schema = StructType.fromDDL(f"file_path string, {columns_ddl}")
        arrow_schema = to_arrow_schema(schema)

        def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            rows, buffered_bytes = [], 0
            for split in (split for batch in batches for split in batch.to_pylist()):
                with file_system.open_input_file(
                    f"{root}/{split['name_on_disk']}"
                ) as file:
                    rows.append(split | read_fn(file, split))
                if (
                    buffered_bytes := buffered_bytes + split["bytes"]
                ) > MAX_BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        splits = materialize(splits.withColumn("bytes", size_bytes))
        num_splits, total_bytes = splits.agg(count("*"), F.sum("bytes")).first()
        required_tasks = math.ceil(
            num_splits / MAX_FILES_PER_TASK
            + READERS_PER_SCAN_TASK
            * (total_bytes or 0)
            / _max_partition_bytes(self.spark)
        )
        num_tasks = max(
            min(
                max(required_tasks, self.spark.sparkContext.defaultParallelism),
                num_splits,
            ),
            1,
        )
        return splits.repartition(num_tasks).mapInArrow(read_splits, schema)

    def _open_folders(self, entries: DataFrame, recursive: bool) -> DataFrame:
        """Expand each directory (an entry with a null size) into its contents."""
        uri = _arrow_uri(self.spark, self.path)
        schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

        def expand_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[str, int | None]]:
            file_system, root = FileSystem.from_uri(uri)
            for name, size in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                if size is not None:
                    yield name, size
                    continue
                for entry in file_system.get_file_info(
                    FileSelector(posixpath.join(root, name), recursive=recursive)
                ):
                    yield entry.path[len(root) :].lstrip("/"), (
                        entry.size if entry.type == FileType.File else None
                    )

        def list_directories(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(expand_entries(batches), FILES_PER_BATCH):
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

        return entries.toDF(*schema.names).mapInArrow(list_directories, _LISTING_SCHEMA)

    def _named(self, listing: DataFrame) -> DataFrame:
        name_on_disk = col("name_on_disk")
        return listing.withColumn(
            "file_path",
            _percent_decode(name_on_disk) if self.escaped_names else name_on_disk,
        )


def is_hidden() -> Column:
    """Return whether any component of a listed file's relative path starts with `.` or `_`."""
    return col("name_on_disk").rlike(r"(\A|/)[._]")


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _escape(path: str) -> str:
    """Percent-encode a relative path to prevent hidden names, path traversal and unsupported characters."""
    return re.sub(
        r"(?<![^/])[._/]|/\Z|_\Z",
        lambda match: f"%{ord(match[0]):02X}",
        quote(path, safe="/ ()"),
    )


def unpack_archive(
    archive: DataFrame, path_col: str, content_col: str, output_dir: str
) -> Landing:
    """Write each row of an archive table as a file under `output_dir`, from the executors.

    Task retries are idempotent. Start readers only after this function returns.
    """
    spark = archive.sparkSession
    filesystem.make_folder(spark, output_dir)
    uri = _arrow_uri(spark, output_dir)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            target_paths = [
                f"{root}/{_escape(path)}" for path in batch[path_col].to_pylist()
            ]
            for parent in set(map(posixpath.dirname, target_paths)):
                file_system.create_dir(parent)
            for target_path, data in zip(target_paths, batch[content_col]):
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(data.as_buffer())
            yield pa.record_batch({"files": [len(target_paths)]})

    files = archive.select(path_col, col(content_col).cast("binary"))
    files.mapInArrow(write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()
    return Landing(spark, output_dir, escaped_names=True)
