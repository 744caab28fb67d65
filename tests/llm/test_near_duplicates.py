import random

from smeltwork.llm import crowds
from smeltwork.llm.components import connected_components
from smeltwork.llm.minhash import shingle_set
from smeltwork.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from smeltwork.session import ROWS_PER_TASK
from tests.compare import rows
from tests.llm.corpora import (
    documents,
    least_reachable,
    near_duplicate_groups,
    prose,
    with_clashing_columns,
)


def edited(text, seed, n_edits):
    """Return the text with random word replacements, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = rng.choices(
            ["the", "of", f"w{seed}"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def test_edge_cases_chains_and_threshold_match_brute_force(spark):
    words = prose("chain", 400).split()
    long_text = prose("long", 40_000)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    at_threshold = ["a b c d e f g h", "a b c d e f g", "k l m n o p q", "k l m n o p"]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        long_text,
        edited(long_text, 1, 50),
    ]
    texts = edge_cases + at_threshold + chain[::-1]
    assert rows(
        find_near_duplicates(documents(spark, texts), width=4)
    ) == near_duplicate_groups(texts, 4)


def test_large_duplicate_clusters_and_boilerplate_match_brute_force(spark, either_plan):
    original = prose("original", 150)
    boilerplate = prose("boilerplate", 80)
    variants = [edited(original, seed, 1 + seed % 9) for seed in range(400)]
    pages = [f"{boilerplate} {prose(seed, 5 + seed % 40)}" for seed in range(200)]
    texts = (
        variants
        + [edited(text, -1, 2) for text in variants[::20] + pages[::10]]
        + pages
        + [original] * 50
    )
    assert rows(
        find_near_duplicates(documents(spark, texts), width=4)
    ) == near_duplicate_groups(texts, 4)


def test_large_cluster_avoids_quadratic_candidate_pairs(spark):
    words = prose("original", 200).split()
    texts = [
        " ".join([*words[: n % 200], f"w{n}", *words[n % 200 + 1 :]])
        for n in range(600)
    ]
    shingles_df = documents(spark, texts).select(
        "doc_id", shingle_set("text", 5).alias("shingles")
    )
    prefixes_df = crowds.explode_prefix_shingles(shingles_df, 80)
    assert crowds.pair_with_representatives(
        prefixes_df, 80
    ).distinct().count() < 20 * len(texts)
    single_component_df = spark.range(1, len(texts)).selectExpr(
        "id AS node", "0L AS root"
    )
    assert (
        crowds.pairs_across_components(prefixes_df, single_component_df, 80).count()
        == 0
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    records = [
        (7, text),
        (7, text),
        (9, text + " more"),
        (None, text),
        (3, None),
        (4, None),
        (5, "other"),
        (5, "text"),
    ]
    docs_df = with_clashing_columns(documents(spark, records))
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, text),
        (3, None),
        (4, None),
        (5, "other"),
        (5, "text"),
        (7, text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_span_multiple_partitions(spark, configure):
    configure(ROWS_PER_TASK.key, 150)
    chain = random.Random(0).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2200)),
        (9000, 9000),
        (7, 7),
    ]
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
