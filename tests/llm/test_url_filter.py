from pyspark.sql.functions import col, lit

from smeltwork.llm.queries import URL_RULES
from smeltwork.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    TemplateTreeConfig,
    classify_urls,
)
from tests.compare import rows
from tests.llm.corpora import prose, with_clashing_columns


def judged(spark, pages, *options):
    """Classify synthetic (URL, label) pairs."""
    df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)],
        "page_id long, url string, bad boolean",
    )
    return classify_urls(
        with_clashing_columns(df).withColumn("host", lit("mine")), col("bad"), *options
    )


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    cases = {
        "https://WWW.Example.ORG/en/12?x=/es/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/en/21": ("example.org", "/en/21", "org/", ALLOW),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "x://É.com/de/http://b.org/": ("É.com", "/de/http://b.org/", "com/de/", BLOCK),
        "https://a.com/DE/": ("a.com", "/DE/", None, ALLOW),
        "https://a.org?/": ("a.org", "", None, ALLOW),
        "https://a.net/"
        + "z" * 100_000: ("a.net", "/" + "z" * 100_000, "a.net/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules = (*URL_RULES, UrlRule(ALLOW, "net", "/zz"), UrlRule(BLOCK, "a.net"))
    result_df = judged(
        spark, [(url, None) for url in cases], rules, TemplateTreeConfig(max_depth=1)
    )
    assert [
        row[1:] for row in rows(result_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(cases.values())


def test_templates_merge_similar_branches_and_classify_unlabeled_pages(
    spark, either_plan
):
    slugs = sorted(set(prose("slugs", 60).replace("é", "x").split()))
    section_labels = {"news": False, "sport": False, "ads": True}
    pages = [
        (f"http://mixed.test/{name}/{slug}", label)
        for name, label in section_labels.items()
        for slug in slugs
    ]
    pages += [
        (f"http://farm.test/{lang}/item-{n}.html", True)
        for lang in ("en", "fr")
        for n in range(150)
    ]
    pages += [(f"http://farm.test/help/{n}", False) for n in range(6)] + [
        ("http://tiny.test/a", True)
    ]
    unlabeled_cases = {
        "http://mixed.test/ads/unseen": ("/ads/*", BLOCK),
        "http://mixed.test/news/unseen": ("/*/*", ALLOW),
        "http://farm.test/en/item-999.html": ("/*/*", BLOCK),
        "http://farm.test/it/item-1.html": ("/*/*", BLOCK),
        "http://farm.test/help/77": ("/help/*", ALLOW),
        "http://tiny.test/a": ("/*", ALLOW),
        "http://unknown.test/ads/unseen": ("/*/*", ALLOW),
    }
    actual = rows(
        judged(spark, pages + [(url, None) for url in unlabeled_cases]),
        "page_id",
        "template",
        "verdict",
    )
    assert [row[1:] for row in actual[len(pages) :]] == list(unlabeled_cases.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(None, "http://a.test/x")] * 30, "page_id long, url string"
    )
    assert (
        rows(classify_urls(pages_df, lit(True)), "page_id", "verdict")
        == [(None, BLOCK)] * 30
    )
    assert judged(spark, []).collect() == []
