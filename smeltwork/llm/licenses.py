"""License detection using n-gram matching and diagonal voting.

Document word n-grams are joined to template n-grams on their hash. Each hit votes for a diagonal: its position in the
document minus its position in the template. An exact copy puts all its votes on one diagonal, while an edited copy
spreads them over a few nearby diagonals, which are merged into a band. Each band is verified by the fraction of
template words that it matches in order. Only votes are shuffled, never the document text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collate,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from smeltwork.llm.frames import document_key, settle
from smeltwork.llm.license_texts import LICENSE_NOTICES, LICENSE_PHRASES
from smeltwork.operators.partitioning import broadcast_or_salted_join

NGRAM_WORDS = 3
# Maximum gap between diagonals in a band, i.e. the number of words that one edit may insert or delete.
SLACK_WORDS = 6
MIN_COVERAGE = 0.7
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# The only non-ASCII character whose lowercase form is entirely ASCII.
_KELVIN_SIGN = "\u212a"


def _words(text_col: str, lower_ascii_only: Column) -> Column:
    """Tokenize text into lowercase words. Where `lower_ascii_only` is true, lowercase only A-Z (much slower)."""
    ascii_lowered = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    # Without a collation, `lower` uses the system locale, and a Turkish locale does not map I to i.
    unicode_lowered = collate(lower(collate(text_col, "UNICODE")), "UTF8_BINARY")
    lowered = when(lower_ascii_only, ascii_lowered).otherwise(unicode_lowered)
    return regexp_extract_all(coalesce(lowered, lit("")), lit(_WORD_PATTERN), 0)


def _explode_ngrams(df: DataFrame, size: Column, max_size: int) -> DataFrame:
    """Explode `words` into one row per n-gram of `size` words, with its position (`at`), `hash` and text (`gram`).

    Every text, even an empty one, has exactly one n-gram of size 0.
    """
    with_size = df.withColumn("size", size)
    last_start = when(col("size") > 0, F.size("words") - col("size")).otherwise(0)
    exploded = with_size.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    ngram = [
        when(col("size") > k, get("words", col("at") + k)) for k in range(max_size)
    ]
    return exploded.withColumns(
        {"hash": xxhash64(*ngram), "gram": concat_ws(" ", *ngram)}
    ).drop("words")


def _chain_matches(votes_col: str) -> Column:
    """Chain document-ordered votes that also advance in the template into a (`start`, `end`, `words`) struct."""

    def make_state(
        start: Column, end: Column, template_end: Column, n_words: Column
    ) -> Column:
        return struct(
            start.alias("start"),
            end.alias("end"),
            template_end.alias("reached"),
            n_words.alias("words"),
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        end = vote["at"] + vote["size"]
        template_end = vote["place"] + vote["size"]
        n_added = least(vote["size"], end - acc["end"], template_end - acc["reached"])
        return when(
            n_added > 0,
            make_state(acc["start"], end, template_end, acc["words"] + n_added),
        ).otherwise(acc)

    return aggregate(
        votes_col,
        make_state(col(votes_col)[0]["at"], lit(0), lit(0), lit(0)),
        extend_chain,
    )


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates: license names (`exact` match) and notices (fuzzy match)."""
    rows = [(*phrase, True) for phrase in LICENSE_PHRASES] + [
        (*notice, False) for notice in LICENSE_NOTICES
    ]
    literals = array(*(struct(*map(lit, row)) for row in rows))
    return (
        spark.range(0, 1, 1, 1).select(inline(literals)).toDF("label", "text", "exact")
    )


def _hits(docs: DataFrame, templates: DataFrame, ngram_size: int) -> DataFrame:
    """Return the n-grams that match a `template` by hash, with their `vote`, plus one `size` 0 row per document."""
    exact = coalesce("exact", lit(False))
    tokenized = templates.select(
        "label", exact.alias("exact"), _words("text", lit(True)).alias("words")
    )
    template = struct(
        "label", "exact", F.size("words").alias("words"), xxhash64("words").alias("id")
    )
    valid = (
        tokenized.filter("label IS NOT NULL AND size(words) > 0")
        .select(template.alias("template"), "words")
        .distinct()
    )
    template_ngrams = settle(
        _explode_ngrams(valid, least(F.size("words"), lit(ngram_size)), ngram_size)
    )
    ngram_types = (
        template_ngrams.select(
            "size", col("gram").rlike(r"\P{ASCII}").alias("beyond_ascii")
        )
        .distinct()
        .collect()
    )
    sizes = sorted({row.size for row in ngram_types})
    lookup = template_ngrams.select(
        "hash", "template", col("at").alias("place"), col("gram").alias("expected")
    )

    # ASCII-only templates never match words containing non-ASCII letters, regardless of case.
    lower_ascii_only = lit(any(row.beyond_ascii for row in ngram_types)) | col(
        "text"
    ).contains(_KELVIN_SIGN)
    doc_words = docs.select(
        document_key().alias("key"), _words("text", lower_ascii_only).alias("words")
    )
    with_counts = doc_words.withColumn("n_words", F.size("words").cast("long"))
    doc_ngrams = _explode_ngrams(with_counts, explode(lit([0, *sizes])), ngram_size)
    hits = broadcast_or_salted_join(doc_ngrams, lookup, ["hash"], "left").filter(
        "size = 0 OR place IS NOT NULL"
    )
    # Compare n-gram strings after the join so that they are only built for hash matches.
    vote = when(col("gram") == col("expected"), struct("at", "place", "size"))
    return hits.select("key", "n_words", "size", "template", vote.alias("vote"))


def _find_verified_spans(hits: DataFrame, slack: int, min_coverage: float) -> DataFrame:
    """Return one row per `span` that meets the coverage threshold, with its document `key`."""
    diagonal = (col("vote.at") - col("vote.place")).alias("diagonal")
    by_diagonal = hits.filter("vote IS NOT NULL").groupBy("key", "template", diagonal)
    diagonal_votes = by_diagonal.agg(collect_set("vote").alias("votes"))

    window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    is_same_band = ~col("template.exact") & (
        gap <= least(lit(slack), col("template.words") - 1)
    )
    banded = diagonal_votes.withColumn(
        "band", F.sum(when(is_same_band, 0).otherwise(1)).over(window)
    )
    bands = banded.groupBy("key", "template", "band").agg(
        sort_array(flatten(collect_list("votes"))).alias("all")
    )

    coverage = (col("chain.words") / col("template.words")).alias("coverage")
    verified = bands.withColumn("chain", _chain_matches("all")).filter(
        coverage >= when(col("template.exact"), 1.0).otherwise(min_coverage)
    )
    start, end = (
        col(f"chain.{name}").cast("long").alias(name) for name in ("start", "end")
    )
    return verified.select(
        "key",
        struct(start, end, "template.label", "template.exact", coverage).alias("span"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    slack: int = SLACK_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and the `spans` that match a template (`label`, `text`, `exact`).

    A span covers the word range [`start`, `end`) and includes its template's `label` and `exact` flag, plus `coverage`,
    the fraction of template words matched. Exact templates require a complete, contiguous match; others require
    `min_coverage`. Spans may overlap and are sorted by these fields. Words are runs of ASCII letters, digits and
    non-ASCII characters. Matching is case-insensitive for A-Z only.

    Null text is treated as empty. Templates with no label or no words are ignored, duplicate templates count once, and
    a null `exact` is treated as false. Duplicate rows and rows with a null or shared ID each get their own result.
    Other columns are ignored.
    """
    # Tokenization dominates the cost, so compute word counts and votes in a single pass.
    hits = settle(_hits(docs, templates, ngram_size))
    spans = _find_verified_spans(hits, slack, min_coverage)
    spans_by_doc = spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    joined = (
        hits.filter("size = 0")
        .select("key", "n_words")
        .join(spans_by_doc, "key", "left")
    )
    return joined.select(
        "key.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )
