"""Tests for landing directories, CSV files and PDFs. All data is synthetic, and some is intentionally malformed."""

import math
import sys
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from smeltwork.plans.tabular.records import EXPORTED_LAYOUT, FIELDS, LAYOUT
from smeltwork.session import WHOLE_FILE_BYTES
from smeltwork.sources import csv_files, pdf_files
from smeltwork.sources.csv_files import (
    CsvFiles,
    export_datasets,
    file_manifest,
    read_export,
)
from smeltwork.sources.landing import Landing, unpack_archive
from tests import samples
from tests.compare import rows


def test_manifest_lists_only_matching_filenames(spark, tmp_path):
    names = [
        "dataset10.csv",
        "a/dataset02.csv",
        "datasetX.csv",
        "Dataset1.csv",
        "mydataset1.csv",
        "dataset1.csv.bak",
    ]
    edge_cases = {"100% a+b/dataset3.csv": "", "_north/.old/dataset4.csv": "xy"}
    landing = samples.make_landing(
        spark, tmp_path, dict.fromkeys(names, "x") | edge_cases
    )
    assert rows(file_manifest(landing, LAYOUT)) == [
        (2, "a/dataset02.csv", 1),
        (3, "100% a+b/dataset3.csv", 0),
        (4, "_north/.old/dataset4.csv", 2),
        (10, "dataset10.csv", 1),
    ]


def test_unpack_archive_preserves_names_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "_hidden",
        ".dot/x",
        "../out",
        "/root",
        "a//b",
        "c:d [1]*",
        "50%25",
        "żółw",
        "x._COPYING_",
        "t.gz",
    ]
    archive = spark.createDataFrame(
        [(name, name.upper()) for name in names], "name string, text string"
    )
    landing = unpack_archive(archive, "name", "text", str(tmp_path / "in box"))
    actual = landing.read(
        landing.files(),
        col("file_size"),
        lambda file, _: {"text": file.read()},
        "text string",
    )
    assert rows(actual) == rows(archive)
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20], ids=["split", "whole"])
def test_columns_are_mapped_by_per_file_header(
    spark, tmp_path, configure, whole_file_bytes
):
    configure(WHOLE_FILE_BYTES.key, whole_file_bytes)
    header = '\N{ZERO WIDTH NO-BREAK SPACE}Y,"Edu",Age,Height,Weight,TotalMoney,Sex,Avgbpm,Person_ID,date'
    files = {
        "dataset1.csv": header
        + '\r\n1.5,"a, ""b"" ",6.5e1,64kg, 7,,"",.5,p,"soon",surplus\r\n\r\n-2',
        "dataset2.csv": samples.HEADER + ",Age\n1,2,3",
    }
    source = CsvFiles.from_landing(samples.make_landing(spark, tmp_path, files), LAYOUT)
    assert rows(source.intake(), "t", "accepted") == [(1, True), (2, False)]
    assert rows(source.rows(), *FIELDS) == [
        (None, None, None, None, None, None, None, None, None, -2.0),
        (65.0, None, None, None, 'a, "b" ', None, 0.5, "p", "soon", 1.5),
    ]


def test_large_file_is_split_across_tasks_and_drops_only_first_header(
    spark, tmp_path, configure
):
    configure(WHOLE_FILE_BYTES.key, 1000)
    configure("spark.sql.files.maxPartitionBytes", 1000)
    landing = samples.make_landing(
        spark, tmp_path, {"dataset1.csv": samples.csv_text([1]) * 200}
    )
    actual = CsvFiles.from_landing(landing, LAYOUT).rows()
    assert actual.selectExpr("spark_partition_id()").distinct().count() > 20
    assert rows(actual.groupBy("sex").count()) == [
        (samples.make_measurement(1)["sex"], 200),
        ("Sex", 199),
    ]


def test_headers_are_dropped_after_split_size_changes(spark, tmp_path, configure):
    configure(WHOLE_FILE_BYTES.key, 0)
    files = {
        f"dataset{t}.csv": samples.csv_text(range(40 * t))
        + f"{samples.HEADER}\n" * 1024 * t
        for t in (1, 2)
    }
    actual = CsvFiles.from_landing(
        samples.make_landing(spark, tmp_path, files), LAYOUT
    ).rows()
    configure("spark.sql.files.maxPartitionBytes", 5000)
    counts = actual.groupBy("t").agg({"age": "count", "sex": "count"})
    assert rows(counts, "t", "count(age)", "count(sex)") == [
        (1, 40, 1064),
        (2, 80, 2128),
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 700, 1 << 20])
def test_intake_is_independent_of_file_splits(
    spark, tmp_path, configure, monkeypatch, whole_file_bytes
):
    configure(WHOLE_FILE_BYTES.key, whole_file_bytes)
    monkeypatch.setattr(csv_files, "PAGE_BYTES", 500)
    texts = [
        samples.csv_text(range(30)),
        samples.csv_text(range(29, -1, -1)),
        "żółw;" * 400 + "\n1;2",
        "\n" * 200,
    ]
    files = {f"dataset{t}.csv": text for t, text in enumerate(texts)}
    intake = CsvFiles.from_landing(
        samples.make_landing(spark, tmp_path, files), LAYOUT
    ).intake()
    expected = CsvFiles.from_texts(
        spark.createDataFrame(list(files.items()), ["file_path", "csv_text"]), LAYOUT
    ).intake()
    assert rows(intake) == rows(expected)
    assert len(set(rows(expected, "checksum"))) == len(files)


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        " padded ",
        'say "hi", \\',
        '"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "#hash",
        "null",
        "żółw",
    ]
    numbers = [
        1 / 3,
        1e-300,
        1e22,
        -0.0,
        5e-324,
        0.1 + 0.2,
        123456789.123456789,
        1e7,
        -1.0,
    ]
    records = [
        samples.make_measurement(i, edu=text, y=y)
        for i, (text, y) in enumerate(zip(texts, numbers, strict=True))
    ]
    null_record = samples.make_measurement(99, **dict.fromkeys(FIELDS))
    export_dir = str(tmp_path / "new" / "export")
    for batch in (
        [samples.make_measurement(1, t=2)],
        [*records, null_record | {"y": math.nan, "edu": ""}],
    ):
        export_datasets(
            samples.make_dataframe(spark, "person_records", batch), LAYOUT, export_dir
        )
    expected = samples.make_dataframe(spark, "person_records", [*records, null_record])
    assert rows(read_export(spark, LAYOUT, export_dir)) == rows(expected, "t", *FIELDS)
    reingested = CsvFiles.from_landing(
        Landing(spark, export_dir), EXPORTED_LAYOUT
    ).rows()
    assert rows(reingested, "t", *FIELDS) == rows(expected, "t", *FIELDS)
    assert {
        path.read_text().split("\n")[0]
        for path in tmp_path.glob("new/export/t=1/*.csv")
    } == {samples.HEADER}


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        export_datasets(
            samples.make_dataframe(spark, "person_records", []), LAYOUT, str(tmp_path)
        )
    assert (tmp_path / "thesis.txt").read_text() == "mine"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=255))
        | st.sampled_from(["endstream\nstream", ") Tj T*", "\\374"])
    )
)
def test_plain_decoder_round_trips_page_text(pages):
    assert pdf_files.decode_plain_pdf(samples.make_pdf_bytes(*pages)) == pages


def test_plain_decoder_raises_on_compressed_pages():
    with pytest.raises(ValueError, match="compressed"):
        pdf_files.decode_plain_pdf(
            samples.make_pdf_bytes("x").replace(
                b"/Length", b"/Filter /FlateDecode /Length"
            )
        )


def test_pymupdf_decoder_delegates_to_pymupdf(monkeypatch):
    def fake_open(stream, filetype):
        return nullcontext(
            [SimpleNamespace(get_text=lambda: f"{stream.decode()} as {filetype}")]
        )

    monkeypatch.setitem(sys.modules, "pymupdf", SimpleNamespace(open=fake_open))
    assert pdf_files.decode_with_pymupdf(b"bytes") == ["bytes as pdf"]


def test_missing_decoder_package_fails_job_instead_of_marking_files_corrupt(spark):
    files = spark.createDataFrame(
        [("a.pdf", b"x")], "filename string, file_bytes binary"
    )
    with pytest.raises(Exception, match="no_such_decoder"):
        pdf_files.extract_pages(
            files, lambda data: __import__("no_such_decoder")
        ).collect()


def test_export_respects_max_rows_per_file(spark, tmp_path, configure):
    configure("spark.smeltwork.rowsPerFile", 100)
    layout = csv_files.CsvLayout(
        (csv_files.CsvField("Note", "note", numeric=False),), exports=True
    )
    notes = spark.range(950).select(
        lit(1).alias("t"), concat(lit("two\nlines "), "id").alias("note")
    )
    export_dir = str(tmp_path / "export")
    export_datasets(notes, layout, export_dir)
    files = CsvFiles.from_landing(Landing(spark, export_dir), layout)
    assert (
        max(count for _, count in files.rows().groupBy("file_path").count().collect())
        <= 100
    )
    assert (
        rows(files.rows(), "t", "note")
        == rows(read_export(spark, layout, export_dir))
        == rows(notes)
    )


def test_whole_file_partitions_stay_below_max_partition_bytes(
    spark, tmp_path, configure
):
    text = samples.csv_text(range(3))
    n_files = 8 * spark.sparkContext.defaultParallelism
    landing = samples.make_landing(
        spark, tmp_path, {f"site/dataset{t}.csv": text for t in range(n_files)}
    )
    configure("spark.sql.files.maxPartitionBytes", 8 * len(text))
    files_per_partition = (
        CsvFiles.from_landing(landing, LAYOUT).parts.rdd.glom().map(len).collect()
    )
    assert sum(files_per_partition) == n_files and max(files_per_partition) <= 2
