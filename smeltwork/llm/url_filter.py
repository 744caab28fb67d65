"""Filter pages by URL using only built-in Spark functions: explicit rules first, then learned path templates.

Each host's paths form a tree, which is generalised top-down. Numbers and ids are replaced with `*` up front. At each
node, branches that are rare or have a similar label distribution to the main branch are also merged into `*`, along
with their subtrees. Each node's bad-page rate is smoothed towards its parent's, and templates with a high rate are
blocked. The tree is built from counts per path shape, so a large host's pages are never shuffled to a single task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from smeltwork.llm.frames import settle
from smeltwork.operators.partitioning import broadcast_or_salted_join

ALLOW, BLOCK = "allow", "block"
# Keywords that indicate gambling, pharmaceutical and adult spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
# UUIDs, hexadecimal ids and numbers.
_VARIABLE_PATTERN = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}|[0-9]+"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for generalising paths into templates and classifying them.

    A branch is rare if it has fewer than `min_pages` pages. It is similar to the main branch (the sibling with the most
    labels) if it has at least `min_pages` labels and their bad-page rates are within `max_z` standard errors.
    `smoothing` is the pseudocount given to the parent's rate. Templates with a rate of at least `max_purity` are
    blocked. Segments deeper than `max_depth` are collapsed into a single `**` branch.
    """

    min_pages: int = 5
    max_z: float = 2.0
    smoothing: float = 4.0
    max_purity: float = 0.8
    max_depth: int = 8

    def shape(self, path: Column) -> Column:
        """Split a path into segments, replacing variable parts with `*`."""
        segments = array_remove(
            split(regexp_replace(path, _VARIABLE_PATTERN, "*"), "/"), ""
        )
        truncated = array_append(F.slice(segments, 1, self.max_depth), "**")
        return when(size(segments) > self.max_depth, truncated).otherwise(segments)

    def _smoothed(self, parent_rate: Column) -> Column:
        return (F.sum("bad") + self.smoothing * parent_rate) / (
            F.sum("labelled") + self.smoothing
        )

    def _descend(self, shapes: DataFrame, depth: int) -> DataFrame:
        """Reassign each shape with more than `depth` segments from its current node to a child node."""
        node_key = ["host", "template"]
        deeper_shapes = shapes.filter(size("shape") > depth).withColumn(
            "segment", get("shape", depth)
        )
        sums = (F.sum(name).alias(name) for name in ("pages", "labelled", "bad"))
        branches = settle(
            deeper_shapes.groupBy(*node_key, "purity", "segment").agg(*sums)
        )
        most_labelled = F.max(struct("labelled", (-col("bad")).alias("cleaner"), "bad"))
        main_branches = branches.groupBy(node_key).agg(most_labelled.alias("main"))
        n_branch = col("labelled").cast("double")
        n_main = col("main.labelled")
        pooled_rate = try_divide(col("bad") + col("main.bad"), n_branch + n_main)
        variance = (
            pooled_rate
            * (1 - pooled_rate)
            * try_divide(n_branch * n_main, n_branch + n_main)
        )
        is_similar = (n_branch >= self.min_pages) & (
            F.abs(col("bad") - n_branch * pooled_rate)
            <= self.max_z * sqrt(variance) + 1e-6
        )
        name = when((col("pages") < self.min_pages) | is_similar, "*").otherwise(
            col("segment")
        )
        edges = settle(
            branches.join(settle(main_branches), node_key).withColumn(
                "child", concat("template", lit("/"), name)
            )
        )
        children = edges.groupBy("host", "child").agg(
            self._smoothed(F.max("purity")).alias("child_purity")
        )
        child_lookup = edges.join(settle(children), ["host", "child"]).select(
            *node_key, "segment", "child", "child_purity"
        )
        reassigned = deeper_shapes.join(child_lookup, [*node_key, "segment"])
        reassigned = reassigned.withColumns(
            {"template": col("child"), "purity": col("child_purity")}
        )
        return settle(
            shapes.filter(size("shape") <= depth).union(
                reassigned.select(shapes.columns)
            )
        )

    def learn(self, pages: DataFrame) -> DataFrame:
        """Learn a `template` and `purity` for each `host` and `shape` from pages with a nullable boolean `bad`."""
        counts = (
            count("*").alias("pages"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
        shapes = settle(pages.groupBy("host", "shape").agg(*counts))
        num_bad, num_labelled, depth = shapes.agg(
            F.sum("bad"), F.sum("labelled"), F.max(size("shape"))
        ).first()
        # Unlabelled hosts inherit the corpus-wide rate, capped so that it cannot block them on its own.
        base_rate = (
            min(num_bad / num_labelled, self.max_purity / 2) if num_labelled else 0.0
        )
        hosts = shapes.groupBy("host").agg(
            lit("").alias("template"), self._smoothed(lit(base_rate)).alias("purity")
        )
        shapes = settle(shapes.join(settle(hosts), "host"))
        for level in range(depth or 0):
            shapes = self._descend(shapes, level)
        return shapes.select("host", "shape", "template", "purity")


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path from a URL.

    The host runs from the first `://` to the next `/`, `?` or `#`. The path is the remainder, up to `?` or `#`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, cases = col("host"), []
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    ):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & col(
            "path"
        ).startswith(rule.path)
        cases.append(
            when(is_match, array(lit(rule.host + rule.path), lit(rule.verdict)))
        )
    return coalesce(*cases, lit(None).cast("array<string>"))


def contains_spam_words(
    html: Column | str, words: Sequence[str] = SPAM_WORDS
) -> Column:
    """Check whether a page contains any of `words`, as a weak label for unlabelled pages. Null input returns null."""
    return regexp_like(html, lit(rf"(?i)\b(?:{'|'.join(words)})\b"))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each page (`page_id`, `url`) as allowed or blocked. `is_bad` is a boolean label, or null if unknown.

    Returns `page_id`, `host`, `path`, the longest matching `rule`, the `verdict`, the page's `template`, and `purity`,
    the template's smoothed bad-page rate. The verdict comes from the matching rule, falling back to the template.
    Block rules take precedence over allow rules of the same length.

    A URL that is null or has no `://` gets an empty host and path. Without labels, only rules can block a page.
    Duplicate rows are each counted and classified. Null ids are passed through, and other columns are ignored.
    """
    parsed = pages.select(
        "page_id", *parse_host_and_path("url"), is_bad.cast("boolean").alias("bad")
    )
    with_shape = parsed.withColumn("shape", tree.shape(col("path")))
    scored = broadcast_or_salted_join(
        with_shape.drop("bad"), tree.learn(with_shape), ["host", "shape"]
    )
    rule = _longest_matching_rule(rules)
    verdict = coalesce(
        rule[1], when(col("purity") >= tree.max_purity, BLOCK).otherwise(ALLOW)
    )
    classified = scored.withColumns({"rule": rule[0], "verdict": verdict})
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )
