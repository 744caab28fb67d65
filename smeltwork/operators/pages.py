"""Page-level text cleaning. Each page is a row with `filename`, `page_number` and `raw_text`."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, regexp_extract, when

from smeltwork.functions.text import INLINE_SPACE_CLASS, WORD_PATTERN, strip_whitespace
from smeltwork.operators.partitioning import lookup_join

BIBLIOGRAPHY_HEADINGS = ("References", "Bibliography")


def clean_pages(pages: DataFrame) -> DataFrame:
    """Trim whitespace, drop blank pages and add `char_count`. Page numbers are preserved."""
    return (
        pages.filter(col("raw_text").rlike(WORD_PATTERN))
        .withColumn("raw_text", strip_whitespace("raw_text"))
        .withColumn("char_count", length("raw_text"))
    )


def trim_bibliography(
    pages: DataFrame, headings: Sequence[str] = BIBLIOGRAPHY_HEADINGS
) -> DataFrame:
    """Remove each document's last bibliography heading and everything after it.

    Headings are case-insensitive and must be on their own line. Using the last match avoids truncating
    at a table of contents. `was_cut` flags the page that contained the heading.
    """
    padding = f"[{INLINE_SPACE_CLASS}]*+"
    heading_pattern = (
        f"(?dim:^{padding}(?:{'|'.join(map(re.escape, headings))}){padding}$)"
    )
    last_heading_pages = (
        pages.filter(col("raw_text").rlike(heading_pattern))
        .groupBy("filename")
        .agg(F.max("page_number").alias("_last_page"))
    )
    text_before_heading = regexp_extract("raw_text", rf"(?s)\A(.*){heading_pattern}", 1)
    return (
        lookup_join(pages, last_heading_pages, ["filename"], "left")
        .filter(col("page_number") <= coalesce("_last_page", "page_number"))
        .withColumn("was_cut", col("page_number").eqNullSafe(col("_last_page")))
        .withColumn(
            "raw_text",
            when(col("was_cut"), text_before_heading).otherwise(col("raw_text")),
        )
        .select(*pages.columns, "was_cut")
    )
