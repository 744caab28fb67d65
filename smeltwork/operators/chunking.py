"""Split pages or whole documents into overlapping chunks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from smeltwork.functions.text import (
    ChunkShape,
    chunk_id,
    chunk_windows,
    join_words,
    word_tokenize,
)
from smeltwork.operators.cleaning import INGESTION_TIME
from smeltwork.operators.partitioning import running_totals

PAGE_KEY = ["filename", "page_number"]


def explode_chunks(
    df: DataFrame, text_col: str, keep: Sequence[str], config: ChunkShape = ChunkShape()
) -> DataFrame:
    """Explode a text column into one row per chunk, `keep` columns first. Word offsets are zero-based and inclusive."""
    # Slicing after the generator, not in a lambda, keeps the work linear in the length of the text.
    start = col("start_word")
    word_count = least(size("_words") - start, lit(config.size))
    return (
        df.select(*keep, word_tokenize(text_col).alias("_words"))
        .select(
            "*",
            posexplode(chunk_windows(size("_words"), config)).alias(
                "chunk_index", "start_word"
            ),
        )
        .select(
            *keep,
            "chunk_index",
            join_words("_words", start, word_count).alias("chunk_text"),
            word_count.alias("word_count"),
            start,
            (start + word_count - 1).alias("end_word"),
        )
    )


def chunk_pages(pages: DataFrame, config: ChunkShape = ChunkShape()) -> DataFrame:
    """Split each page into chunks without a shuffle, preserving its ingestion time if present."""
    ts_cols = [name for name in pages.columns if name == INGESTION_TIME]
    chunks = explode_chunks(
        pages, "raw_text", [*PAGE_KEY, "total_pages", *ts_cols], config
    )
    return chunks.select(
        chunk_id(*PAGE_KEY, "chunk_index").alias("chunk_id"),
        *chunks.drop(*ts_cols).columns,
        *ts_cols,
    )


def chunk_documents(pages: DataFrame, config: ChunkShape = ChunkShape()) -> DataFrame:
    """Chunk each document across page boundaries, recording the `first_page` and `last_page` of each chunk.

    No task needs a whole document. A running word count gives each page's offset, each page emits
    a fragment for every chunk it overlaps, and the fragments are then concatenated per chunk.
    """
    word_counts = pages.select(
        *PAGE_KEY, size(word_tokenize("raw_text")).alias("n_words")
    )
    page_spans = running_totals(
        word_counts, ["filename"], [col("page_number")], {"page_end": col("n_words")}
    )
    page_end = col("page_end")
    chunk_index = col("chunk_index")
    page_start = page_end - col("n_words")
    chunk_start = chunk_index * config.stride
    first_chunk = greatest(
        floor((page_start - config.size) / config.stride) + 1, lit(0)
    )
    fragment_start = greatest(chunk_start, page_start)
    fragment_length = least(chunk_start + config.size, page_end) - fragment_start
    fragment = struct(
        "page_number",
        join_words("words", fragment_start - page_start, fragment_length).alias("text"),
    )
    return (
        pages.join(page_spans.filter(col("n_words") > 0), PAGE_KEY)
        .withColumn("words", word_tokenize("raw_text"))
        .withColumn(
            "chunk_index",
            explode(sequence(first_chunk, floor((page_end - 1) / config.stride))),
        )
        .select(
            "filename",
            "chunk_index",
            fragment.alias("share"),
            fragment_length.alias("share_length"),
        )
        .groupBy("filename", "chunk_index")
        .agg(
            sort_array(collect_list("share")).alias("shares"),
            F.sum("share_length").alias("word_count"),
        )
        # Drop trailing chunks that contain only overlap: the previous chunk already reached the end of the document.
        .filter((chunk_index == 0) | (col("word_count") > config.overlap))
        .select(
            "filename",
            chunk_index.cast("int"),
            concat_ws(" ", "shares.text").alias("chunk_text"),
            chunk_start.alias("start_word"),
            (chunk_start + col("word_count") - 1).alias("end_word"),
            array_min("shares.page_number").alias("first_page"),
            array_max("shares.page_number").alias("last_page"),
        )
    )
