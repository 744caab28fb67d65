"""File audits, per-document counts and chunk size comparisons, all computed without generating chunks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline_outer,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from smeltwork.functions.text import (
    WORD_PATTERN,
    ChunkShape,
    chunk_count,
    strip_whitespace,
    word_tokenize,
)
from smeltwork.sources.pdf_files import (
    Decoder,
    decode_plain_pdf,
    is_paper,
    extract_pages,
)

CHUNK_SHAPE_GRID = tuple(
    ChunkShape(size, overlap) for size in (75, 150, 300) for overlap in (0, 30, 60)
)


def audit_files(files: DataFrame, decoder: Decoder = decode_plain_pdf) -> DataFrame:
    """Classify each file as `ignored`, `damaged`, `no_text` or `ok`, and count its pages."""
    should_extract = is_paper(col("filename"))
    is_decoded = col("total_pages").isNotNull()
    status = (
        when(~is_decoded, "damaged")
        .when(col("text_pages") == 0, "no_text")
        .otherwise("ok")
    )
    papers = (
        extract_pages(files.filter(should_extract), decoder)
        .groupBy("filename", "size_bytes", "total_pages")
        .agg(
            count_if(col("raw_text").rlike(WORD_PATTERN))
            .cast("int")
            .alias("text_pages")
        )
        .withColumns(
            {"status": status, "text_pages": when(is_decoded, col("text_pages"))}
        )
        .select("filename", "size_bytes", "status", "total_pages", "text_pages")
    )
    ignored_files = files.filter(~should_extract).select(
        "filename",
        length("file_bytes").cast("long").alias("size_bytes"),
        lit("ignored").alias("status"),
    )
    return papers.unionByName(ignored_files, allowMissingColumns=True)


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))


def _count_chunk_words(n_words: Column, config: ChunkShape) -> Column:
    """Count the words across a page's chunks, including the overlap repeated by each chunk after the first."""
    return n_words + greatest(chunk_count(n_words, config) - 1, lit(0)) * config.overlap


def compute_layer_counts(
    pages: DataFrame, config: ChunkShape = ChunkShape()
) -> DataFrame:
    """Count the pages, characters, words and chunks that each document contributes to each layer."""
    n_words = col("words")
    return (
        pages.withColumn("words", F.size(word_tokenize("raw_text")))
        .groupBy("filename")
        .agg(
            count("*").alias("n_pages"),
            count_if(n_words > 0).alias("n_text_pages"),
            _sum_or_zero(length(strip_whitespace("raw_text"))).alias("n_chars"),
            _sum_or_zero(n_words).alias("n_words"),
            _sum_or_zero(chunk_count(n_words, config)).alias("n_chunks"),
            _sum_or_zero(_count_chunk_words(n_words, config)).alias("n_chunk_words"),
        )
    )


def sweep_chunk_shapes(
    pages: DataFrame, configs: Sequence[ChunkShape] = CHUNK_SHAPE_GRID
) -> DataFrame:
    """For each config, count the chunks and words to encode, and the chunks shorter than half the chunk size."""
    n_words = col("words")

    def build_metrics(config: ChunkShape) -> Column:
        n_chunks = chunk_count(n_words, config)
        n_chunk_words = _sum_or_zero(_count_chunk_words(n_words, config))
        last_chunk_size = n_words - (n_chunks - 1) * config.stride
        return struct(
            lit(config.size).alias("chunk_size"),
            lit(config.overlap).alias("overlap_words"),
            _sum_or_zero(n_chunks).alias("n_chunks"),
            n_chunk_words.alias("n_chunk_words"),
            count_if((n_words > 0) & (last_chunk_size * 2 < config.size)).alias(
                "n_short"
            ),
            try_divide(n_chunk_words, _sum_or_zero(n_words)).alias("overhead"),
        )

    word_counts = pages.select(F.size(word_tokenize("raw_text")).alias("words"))
    return word_counts.agg(
        array(*map(build_metrics, configs)).alias("outcomes")
    ).select(inline_outer("outcomes"))
