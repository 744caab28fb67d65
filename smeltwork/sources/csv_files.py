"""Numbered CSV datasets: file discovery, column mapping by header name, and export.

Spark's CSV reader maps fields by position, so a single read over files with different column orders
silently swaps values. This module parses each line against the header of its own file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from smeltwork.functions.csv_text import (
    first_line,
    matches_header,
    split_fields,
    split_records,
    strip_line_ending,
)
from smeltwork.functions.numbers import nan_to_null, parse_number
from smeltwork.operators.cleaning import as_optimization_barrier
from smeltwork.operators.partitioning import cached, spread
from smeltwork.session import ROWS_PER_FILE, WHOLE_FILE_BYTES
from smeltwork.sources import filesystem
from smeltwork.sources.landing import Landing
from smeltwork.sources.store import repartition_for_write

# Match dataset file paths and capture the dataset number, e.g. `site/dataset3.csv` and `t=3/part-0.csv`.
# Files in an export's hidden directories are excluded because they were never committed.
LANDING_PATH_PATTERN = r"(?:\A|/)dataset([0-9]{1,9})\.csv\z"
EXPORT_PATH_PATTERN = r"\A(?:[^._/][^/]*/)*t=([0-9]{1,9})/part-[^/]*\.csv\z"
LINES_PER_BLOCK = 1024
# A file's checksum combines the digests of fixed-size pages, so it is independent of split boundaries.
PAGE_BYTES = 1 << 20
_MIN_SPLIT_BYTES = 64
_LOOKAHEAD_BYTES = 1 << 12


@dataclass(frozen=True)
class CsvField:
    """A CSV field: its header name, its table column name, and whether it is numeric."""

    header: str
    column: str
    numeric: bool

    @property
    def type(self) -> str:
        """The column's SQL type."""
        return "double" if self.numeric else "string"


@dataclass(frozen=True)
class CsvLayout:
    """The required fields of a dataset file, in any order. Set `exports` to also match `export_datasets` output."""

    fields: tuple[CsvField, ...]
    exports: bool = False

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{field.column}` {field.type}" for field in self.fields)

    def dataset_number(self, path: Column) -> Column:
        """Extract the dataset number from a path, or return null if it is not a dataset file."""
        patterns = (
            [LANDING_PATH_PATTERN, EXPORT_PATH_PATTERN]
            if self.exports
            else [LANDING_PATH_PATTERN]
        )
        return coalesce(
            *(regexp_extract(path, pattern, 1).try_cast("int") for pattern in patterns)
        )

    def accepts(self, header: Column) -> Column:
        """Check whether a header contains exactly the expected fields."""
        return matches_header(header, [field.header for field in self.fields])

    def bind(self, files: DataFrame, text: Column) -> DataFrame:
        """Filter to dataset files and add `t`, the `header` parsed from `text`, and the field `positions`.

        `positions` is null if the header is rejected.
        """
        header = col("header")
        positions = array(
            *(
                array_position(header, field.header).cast("int") - 1
                for field in self.fields
            )
        )
        return (
            files.withColumns(
                {
                    "t": self.dataset_number(col("file_path")),
                    "header": split_fields(first_line(text)),
                }
            )
            .filter(col("t").isNotNull())
            .withColumn("positions", when(self.accepts(header), positions))
        )


def _find_line_end(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line feed at or after `position`, or the file size if there is none."""
    while position < file.size():
        chunk = file.read_at(_LOOKAHEAD_BYTES, position)
        if b"\n" in chunk:
            return position + chunk.index(b"\n")
        position += _LOOKAHEAD_BYTES
    return file.size()


def _read_split(file: pa.NativeFile, split: dict) -> dict:
    """Read the header and each line that follows a line feed in the split, and hash the pages starting in it."""
    start = split["start"]
    end = min(split["start"] + split["bytes"], file.size())
    content_start = _find_line_end(file, start) if start else 0
    content_end = _find_line_end(file, end)
    page_offsets = range(-(-start // PAGE_BYTES) * PAGE_BYTES, end, PAGE_BYTES)
    data = file.read_at(
        min(
            max(content_end, page_offsets[-1] + PAGE_BYTES if page_offsets else 0),
            file.size(),
        )
        - start,
        start,
    )
    header = file.read_at(_find_line_end(file, 0), 0) if start else b""
    digests = [
        (
            offset,
            hashlib.sha256(memoryview(data)[offset - start :][:PAGE_BYTES]).hexdigest(),
        )
        for offset in page_offsets
    ]
    return {
        "content": header + data[content_start - start : content_end - start],
        "pages": digests,
    }


def _checksum_pages(pages: Column) -> Column:
    return aggregate(
        pages, lit(0).cast("long"), lambda acc, page: acc.bitwiseXOR(xxhash64(page))
    )


def checksum(text: Column) -> Column:
    """Compute the checksum of a file's contents, or return null for an empty or missing file."""
    page_offsets = sequence(
        lit(0).cast("long"), octet_length(text) - 1, lit(PAGE_BYTES)
    )

    def checksum_bytes(data: Column) -> Column:
        def hash_page(start: Column) -> Column:
            return struct(
                start, sha2(substr(data, start.cast("int") + 1, lit(PAGE_BYTES)), 256)
            )

        return _checksum_pages(transform(page_offsets, hash_page))

    # The single-element array makes Spark encode the text once instead of once per page.
    return when(text != "", transform(array(text.cast("binary")), checksum_bytes)[0])


@dataclass(frozen=True)
class CsvFiles:
    """Non-empty dataset files, split into parts of bounded size.

    Each part has `file_path`, the columns added by `CsvLayout.bind`, a partial `checksum` of the file, and
    `csv_text`, which contains the file's header followed by a subset of its data lines.
    """

    layout: CsvLayout
    parts: DataFrame
    in_table: bool = False

    @classmethod
    def from_texts(cls, files: DataFrame, layout: CsvLayout) -> CsvFiles:
        """Create an instance from rows with a `file_path` and the full file contents in `csv_text`."""
        text = col("csv_text")
        parts = files.filter(text != "").select(
            "file_path", text, checksum(text).alias("checksum")
        )
        return cls(layout, layout.bind(parts, text), in_table=True)

    @classmethod
    def from_landing(
        cls, landing: Landing, layout: CsvLayout, listing: DataFrame | None = None
    ) -> CsvFiles:
        """Read a landing directory tree, or only the files in `listing`. Large files are read in parallel splits."""
        path = col("file_path")
        size = col("file_size")
        files = (landing.files() if listing is None else listing).filter(
            layout.dataset_number(path).isNotNull()
        )
        # Exported files may contain multiline records, so they are not splittable. `export_datasets` keeps them small.
        split_size = when(path.rlike(EXPORT_PATH_PATTERN), size)
        split_size = split_size.otherwise(
            max(WHOLE_FILE_BYTES.of(landing.spark), _MIN_SPLIT_BYTES)
        )
        splits = files.filter(size > 0).withColumn(
            "start", explode(sequence(lit(0).cast("long"), size - 1, split_size))
        )
        schema = "content binary, pages array<struct<start: bigint, digest: string>>"
        contents = landing.read(
            splits, least(split_size, size - col("start")), _read_split, schema
        )
        parts = contents.select(
            path, col("content").cast("string"), _checksum_pages(col("pages"))
        )
        return cls(
            layout,
            layout.bind(
                parts.toDF("file_path", "csv_text", "checksum"), col("csv_text")
            ),
        )

    @contextmanager
    def read_once(self) -> Iterator[CsvFiles]:
        """Yield a cached copy so that the source files are read only once within the context."""
        with cached(self.parts) as parts:
            yield replace(self, parts=parts)

    @property
    def headers(self) -> DataFrame:
        """One row per file, with its `checksum` and the columns added by `CsvLayout.bind`."""
        return self.parts.groupBy("file_path", "t", "header", "positions").agg(
            bit_xor("checksum").alias("checksum")
        )

    @property
    def blocks(self) -> DataFrame:
        """Blocks of data `lines`, each with a `first_line_no` relative to its part."""
        lines = F.split("csv_text", "\n")
        if self.layout.exports:
            lines = when(
                col("file_path").rlike(EXPORT_PATH_PATTERN),
                split_records(col("csv_text")),
            ).otherwise(lines)
        block_starts = sequence(
            lit(2), greatest(F.size("lines"), lit(2)), lit(LINES_PER_BLOCK)
        )
        blocks = (
            self.parts.withColumn("lines", lines)
            .withColumn("first_line_no", explode(block_starts))
            .withColumn(
                "lines", F.slice("lines", col("first_line_no"), LINES_PER_BLOCK)
            )
            .drop("csv_text", "checksum")
        )
        # Parts from a landing directory were already distributed across tasks on read.
        return spread(blocks) if self.in_table else blocks

    def intake(self) -> DataFrame:
        """Return one row per file with its `checksum`, its `header`, and whether the header is `accepted`."""
        return self.headers.withColumn("accepted", col("positions").isNotNull()).drop(
            "positions"
        )

    def lines(self) -> DataFrame:
        """Return each non-empty data `line` of accepted files, with its block's columns and `offset` in the block."""
        return (
            self.blocks.filter(col("positions").isNotNull())
            .select("*", posexplode_outer("lines").alias("offset", "line"))
            .filter(~col("line").isin("", "\r"))
            .withColumn("line", strip_line_ending(col("line")))
            .drop("lines")
        )

    def split_lines(self) -> DataFrame:
        """Return `lines` with each line's fields split into a `values` array."""
        return self.lines().withColumn(
            "values", as_optimization_barrier(split_fields(col("line")))
        )

    def rows(self, *extra_columns: Column) -> DataFrame:
        """Parse lines into typed rows and append `extra_columns`.

        Missing, empty and unparsable values become null. Surplus fields are dropped.
        """
        raw_values = {
            field: field_text(index) for index, field in enumerate(self.layout.fields)
        }
        numbers = struct(
            *(
                parse_number(text).alias(field.column)
                for field, text in raw_values.items()
                if field.numeric
            )
        )
        values = (
            (
                col("numbers")[field.column]
                if field.numeric
                else when(text != "", text)
            ).alias(field.column)
            for field, text in raw_values.items()
        )
        parsed = self.split_lines().withColumn(
            "numbers", as_optimization_barrier(numbers)
        )
        return parsed.select("file_path", "t", *values, *extra_columns)


def field_text(index: int) -> Column:
    """Return the raw text of layout field `index` in `CsvFiles.split_lines`, or null if the line is too short."""
    return expr(f"get(values, positions[{index}])")


def file_manifest(landing: Landing, layout: CsvLayout) -> DataFrame:
    """List the `t`, `file_path` and `size_bytes` of each dataset file without reading its contents."""
    dataset_number = layout.dataset_number(col("file_path")).alias("t")
    size = col("file_size").alias("size_bytes")
    return (
        landing.files()
        .select(dataset_number, "file_path", size)
        .filter(col("t").isNotNull())
    )


# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_EXPORT_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_datasets(df: DataFrame, layout: CsvLayout, folder: str) -> None:
    """Write CSV files with headers to one `t=<number>` partition per dataset, overwriting any previous export.

    Nulls, NaNs and empty strings become empty fields. Fails if `folder` contains anything other than Spark output.
    Records may span lines, so the files are not splittable; large datasets are written as multiple bounded files.
    """
    filesystem.require_only_spark_output(df.sparkSession, folder)

    def to_export_column(field: CsvField) -> Column:
        value = (
            nan_to_null(field.column)
            if field.numeric
            else nullif(col(field.column).cast("string"), lit(""))
        )
        return value.alias(field.header)

    writer = repartition_for_write(
        df.select("t", *map(to_export_column, layout.fields)), "t"
    ).write.partitionBy("t")
    writer = writer.options(
        partitionOverwriteMode="static",
        maxRecordsPerFile=ROWS_PER_FILE.of(df.sparkSession),
    )
    writer.csv(folder, mode="overwrite", **_EXPORT_DIALECT)


def read_export(spark: SparkSession, layout: CsvLayout, folder: str) -> DataFrame:
    """Read the output of `export_datasets`. Fails on a mismatched header or a malformed record."""
    schema = ", ".join(
        [*(f"`{field.header}` {field.type}" for field in layout.fields), "t int"]
    )
    # Multiline mode reads each file in full, but exported files are small, so no parallelism is lost.
    rows = spark.read.csv(
        folder,
        schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        **_EXPORT_DIALECT,
    )
    return rows.select(
        "t", *(col(field.header).alias(field.column) for field in layout.fields)
    )
