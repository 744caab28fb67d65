import sys

from pyspark.sql.functions import explode, lit

from smeltwork.llm import licenses
from smeltwork.llm.license_texts import LICENSE_NOTICES
from smeltwork.llm.licenses import scan_licenses, standard_templates
from tests.compare import rows
from tests.llm.corpora import documents, prose, with_clashing_columns, words_of

MIT_LICENSE_WORDS = words_of(dict(LICENSE_NOTICES)["mit"])


def collect_license_spans(spark, texts):
    actual = sorted(
        scan_licenses(documents(spark, texts), standard_templates(spark)).collect()
    )
    assert [row.n_words for row in actual] == [len(words_of(text)) for text in texts]
    return [
        [
            (span.label, span.start, span.end, round(span.coverage, 2))
            for span in row.spans
        ]
        for row in actual
    ]


def test_license_names_require_complete_contiguous_match(spark, either_plan):
    texts = [
        "MIT-license mit\nLICENSE",
        "gnu general free public license",
        "GNU General Public",
        "ÉMIT license",
    ]
    assert collect_license_spans(
        spark, [*texts, None, "", f"{prose(0, 50_000)} CC BY-NC"]
    ) == [
        [("mit", 0, 2, 1.0), ("mit", 2, 4, 1.0)],
        *[[]] * 5,
        [("cc-by", 50_000, 50_002, 1.0), ("cc-by-nc", 50_000, 50_003, 1.0)],
    ]


def test_matches_edited_notices_across_nearby_alignment_diagonals(spark):
    n = len(MIT_LICENSE_WORDS)
    inserted = [
        *MIT_LICENSE_WORDS[:15],
        "dear",
        "reader",
        *MIT_LICENSE_WORDS[15:30],
        "really",
        *MIT_LICENSE_WORDS[30:],
    ]
    shortened = MIT_LICENSE_WORDS[:20] + MIT_LICENSE_WORDS[25:]
    trigrams = [MIT_LICENSE_WORDS[start : start + 3] for start in range(0, n, 3)]
    swapped = [word for a, b in zip(trigrams[::2], trigrams[1::2]) for word in b + a]
    texts = [
        ["see", *MIT_LICENSE_WORDS, *MIT_LICENSE_WORDS],
        inserted,
        shortened,
        MIT_LICENSE_WORDS[: n // 2],
        swapped,
    ]
    assert collect_license_spans(spark, [" ".join(words) for words in texts]) == [
        [("mit", 1, n + 1, 1.0), ("mit", n + 1, 2 * n + 1, 1.0)],
        [("mit", 0, n + 3, 1.0)],
        [("mit", 0, n - 5, round((n - 5) / n, 2))],
        [],
        [],
    ]


def test_handles_edge_case_rows_and_templates(spark):
    data = [
        ("x", "Wtfpl", None),
        ("x", "wtfpl!", None),
        (None, "other", True),
        ("y", None, True),
        ("z", "...", True),
    ]
    templates_df = with_clashing_columns(
        spark.createDataFrame(data, "label string, text string, exact boolean")
    )
    docs_df = with_clashing_columns(
        documents(spark, [(1, "wtfpl wtfpl")] * 2 + [(1, "other"), (None, "a WTFPL")])
    )
    span_counts_df = scan_licenses(docs_df, templates_df).selectExpr(
        "doc_id", "size(spans)"
    )
    assert rows(span_counts_df) == [(None, 1), (1, 0), (1, 2), (1, 2)]
    assert rows(scan_licenses(docs_df, templates_df.limit(0)), "spans") == [([],)] * 4
    assert scan_licenses(documents(spark, []), templates_df).collect() == []


def test_computes_word_counts_and_spans_in_single_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = documents(spark, ["under the MIT license", "no license here", None])
    scanned_df = scan_licenses(
        docs_df.mapInArrow(count_rows, docs_df.schema), standard_templates(spark)
    )
    assert rows(scanned_df.selectExpr("n_words", "size(spans)")) == [
        (0, 0),
        (3, 0),
        (4, 1),
    ]
    assert rows_read.value == 3


def test_duplicate_and_empty_rows_are_counted_independently(spark, either_plan):
    records = [
        (1, "MIT license"),
        (1, "one"),
        (2, None),
        (2, ""),
        (None, " ... "),
        (None, "CC BY, CC BY"),
    ]
    df = scan_licenses(documents(spark, records * 2), standard_templates(spark))
    expected = [(None, 0, 0), (None, 4, 2), (1, 1, 0), (1, 2, 1), (2, 0, 0), (2, 0, 0)]
    assert rows(df.selectExpr("doc_id", "n_words", "size(spans)")) == [
        row for row in expected for _ in range(2)
    ]


def test_matching_is_case_insensitive_for_ascii_only(spark):
    kelvin, dotted = "\u212aOPIMI", "KOP\u0130MI"
    docs_df = documents(
        spark,
        [
            "Éloge: KOPIMI",
            kelvin,
            dotted,
            "LIBRE Québec",
            "LIBRE QUÉBEC",
            "LIBRE québec",
        ],
    )

    def get_matching_ids(*texts):
        templates_df = spark.createDataFrame(
            [("x", text, True) for text in texts], ["label", "text", "exact"]
        )
        return rows(
            scan_licenses(docs_df, templates_df).filter("size(spans) > 0"), "doc_id"
        )

    assert get_matching_ids("Kopimi") == [(0,)]
    assert get_matching_ids("Kopimi", "Libre Québec") == [(0,), (3,), (5,)]
    assert get_matching_ids(kelvin, "libre quÉbec") == [(1,), (4,)]


def test_lowercasing_modes_yield_same_ascii_words_except_for_kelvin_sign(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if not 0xD800 <= code <= 0xDFFF and code != 0x212A
    ]
    texts = [
        " ".join(characters[start : start + 10_000])
        for start in range(0, len(characters), 10_000)
    ]
    expected = [
        word if word.isascii() else None for text in texts for word in words_of(text)
    ]
    for ascii_only in (True, False):
        actual = (
            documents(spark, texts)
            .select(explode(licenses._words("text", lit(ascii_only))))
            .toArrow()
        )
        assert [
            word if word.isascii() else None for word in actual[0].to_pylist()
        ] == expected


def test_ascii_templates_use_lowercasing_fast_path(spark, capsys):
    licenses._hits(
        documents(spark, ["MIT License"]),
        standard_templates(spark),
        licenses.NGRAM_WORDS,
    ).explain()
    assert "ELSE collate(lower(" in capsys.readouterr().out
