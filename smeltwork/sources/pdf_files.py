"""PDF discovery and page extraction on the executors, with a pluggable decoder."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltwork.sources.landing import Landing

# Returns the text of every page, including blank pages, or raises if the file is corrupt.
Decoder = Callable[[bytes], list[str]]

PAGE_SCHEMA = "filename string, size_bytes bigint, page_number int, total_pages int, raw_text string, error string"
PAGES_PER_BATCH = 2048

_CONTENT_STREAM = re.compile(
    rb"(?<!end)stream\r?\n(.*?)(?<=[\r\n])endstream", re.DOTALL
)
_SHOW_TEXT_OPERATOR = re.compile(
    rb"\(((?:[^\\)]++|\\.|\)(?!\s*Tj))*+)\)\s*Tj", re.DOTALL
)
_ESCAPE = re.compile(r"\\(?:([0-7]{1,3})|(.))", re.DOTALL)
# PDF string escape sequences that do not decode to the escaped character itself.
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "b": "\b", "f": "\f", "\n": ""}


def _unescape(match: re.Match[str]) -> str:
    octal, character = match.groups()
    return (
        chr(int(octal, 8) % 256)
        if octal
        else _CONTROL_ESCAPES.get(character, character)
    )


def decode_plain_pdf(data: bytes) -> list[str]:
    """Decode a plain PDF in which each page is a single uncompressed stream of Latin-1 lines."""
    if not data.startswith(b"%PDF-"):
        raise ValueError("the file does not start with %PDF-")
    if b"%%EOF" not in data:
        raise ValueError("the file ends before %%EOF")
    parts = _CONTENT_STREAM.split(data)
    if any(b"/Filter" in between_streams for between_streams in parts[::2]):
        raise ValueError("the file is compressed and needs a full decoder")
    pages = (
        b"\n".join(_SHOW_TEXT_OPERATOR.findall(stream)).decode("latin-1")
        for stream in parts[1::2]
    )
    return [_ESCAPE.sub(_unescape, page) for page in pages]


def decode_with_pymupdf(data: bytes) -> list[str]:
    """Decode an arbitrary PDF. Requires the optional PyMuPDF package on the executors."""
    import pymupdf

    with pymupdf.open(stream=data, filetype="pdf") as document:
        return [page.get_text() for page in document]


def is_paper(filename: Column) -> Column:
    """Return whether a file is in the top-level directory and has a lowercase `.pdf` extension."""
    return filename.endswith(".pdf") & ~filename.contains("/")


def read_papers(landing: Landing, listing: DataFrame) -> DataFrame:
    """Read the top-level PDFs in `listing` as `filename` and `file_bytes`."""
    pdf_listing = listing.where(is_paper(col("file_path")))
    files = landing.read(
        pdf_listing,
        col("file_size"),
        lambda file, _: {"file_bytes": file.read()},
        "file_bytes binary",
    )
    return files.withColumnRenamed("file_path", "filename")


def scan_documents(landing: Landing) -> DataFrame:
    """Read all top-level PDFs, including empty and hidden files, as `filename` and `file_bytes`."""
    return read_papers(landing, landing.files(subfolders=False))


def extract_pages(files: DataFrame, decoder: Decoder = decode_plain_pdf) -> DataFrame:
    """Return one row per page, numbered from 1, with its unstripped `raw_text`.

    A file with no pages yields one row with a null page number. So does a corrupt file, with `error` set.
    """
    schema = StructType.fromDDL(PAGE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_file(filename: str, data: bytes) -> list[tuple]:
        try:
            texts = decoder(data)
        except (ImportError, MemoryError):
            # These indicate an environment problem, not a corrupt file.
            raise
        except Exception as error:
            return [
                (
                    filename,
                    len(data),
                    None,
                    None,
                    None,
                    str(error) or type(error).__name__,
                )
            ]
        numbered_pages = list(enumerate(texts, start=1)) or [(None, None)]
        return [
            (filename, len(data), page_number, len(texts), text, None)
            for page_number, text in numbered_pages
        ]

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for filename, data in zip(batch["filename"], batch["file_bytes"])
            for page in decode_file(filename.as_py(), data.as_py())
        )
        for rows in batched(pages, PAGES_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return files.select("filename", "file_bytes").mapInArrow(decode_batches, schema)
