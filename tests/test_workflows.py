"""End-to-end tests of workflow reports, reruns and restarts. Input files are synthetic, some deliberately corrupt."""

from dataclasses import replace
from functools import partial

import pytest

from smeltwork import cli
from smeltwork.functions.text import ChunkShape
from smeltwork.operators.cleaning import INGESTION_TIME
from smeltwork.plans.documents import layers as documents
from smeltwork.plans.tabular import layers, statistics
from smeltwork.plans.tabular.inferred import refine_inferred
from smeltwork.plans.tabular.records import LAYOUT
from smeltwork.plans.tabular.workflow import refine_datasets
from smeltwork.sources.csv_files import CsvField, CsvFiles, CsvLayout
from smeltwork.sources.store import MissingTableError, Store
from tests import samples
from tests.compare import assert_same_frames, rows


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def clear_catalog(store):
    """Drop the store's catalog entries to simulate an application restart with an in-memory catalog."""
    for table in store.spark.catalog.listTables(store.namespace):
        store.spark.sql(f"DROP TABLE {store.full_name(table.name)}")


def assert_same_content(left, right, *tables):
    for table in tables:
        assert_same_frames(
            left.read(table).drop(INGESTION_TIME),
            right.read(table).drop(INGESTION_TIME),
        )


@pytest.fixture
def datasets(spark, tmp_path):
    files = {
        "a/dataset1.csv": samples.csv_text(range(30)) + "1,2\n",
        "b/dataset01.csv": samples.csv_text(range(30, 39)),
        "a/dataset2.csv": samples.HEADER,
        "a/dataset10.csv": samples.csv_text(range(5)),
        "a/dataset3.csv": "Age;Height\n1;2",
    }
    return samples.make_landing(spark, tmp_path, files)


@pytest.fixture
def papers(spark, tmp_path):
    files = {
        "a.pdf": samples.make_pdf_bytes(
            "lakes hold water", "", "rivers run\nReferences\n[1] X", "[2] Y"
        ),
        "cut.pdf": b"%PDF-1.4",
        "empty.pdf": b"",
        "A.PDF": samples.make_pdf_bytes("skipped"),
        "old/b.pdf": samples.make_pdf_bytes("skipped"),
    }
    return samples.make_landing(spark, tmp_path / "papers", files)


def test_tabular_workflow_writes_quality_tags_timestamps_and_report(
    store, datasets, caplog, capsys
):
    refine_datasets(store, datasets)
    stats = layers.summary_store(store).read(statistics.STATS)
    assert rows(stats, "t", "n_bronze", "n_gold", "pct_silver") == [
        (1, 40, 39, 97.5),
        (2, 0, 0, None),
        (10, 5, 5, 100),
    ]
    assert rows(stats.filter("t > 1"), "mse", "var_estimate") == [
        (None, None),
        (0.0, None),
    ]
    assert list(map(store.quality, (layers.BRONZE, layers.SILVER, layers.GOLD))) == [
        "bronze",
        "silver",
        "gold",
    ]
    assert store.read(layers.SILVER).select(INGESTION_TIME).distinct().count() == 1
    assert rows(store.read(layers.INTAKE).filter("NOT accepted"), "file_path") == [
        ("a/dataset3.csv",)
    ]
    assert "1 files were refused" in caplog.text
    first_column = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert first_column == ["t", "1", "2", "10"]


def test_tabular_workflow_resumes_after_failure_and_reruns_idempotently(
    store, datasets, monkeypatch
):
    baseline_store = store.beside("unbroken")
    refine_datasets(baseline_store, datasets)
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(layers, "build_gold", stop)
        refine_datasets(store, datasets)
    with pytest.raises(MissingTableError, match="gold"):
        statistics.build_stats(store)

    clear_catalog(store)
    assert refine_datasets(store, datasets) == ["gold", "stats", "gold_main"]
    assert refine_datasets(store, datasets) == []
    assert len(refine_datasets(replace(baseline_store, run_id="next"), datasets)) == 5
    assert_same_content(
        store, baseline_store, layers.BRONZE, layers.SILVER, layers.GOLD
    )
    assert_same_content(
        *map(layers.summary_store, (store, baseline_store)),
        statistics.STATS,
        layers.GOLD_MAIN,
    )


def test_landing_without_datasets_leaves_tables_unchanged(
    spark, store, datasets, tmp_path_factory
):
    invalid_landing = samples.make_landing(
        spark,
        tmp_path_factory.mktemp("wrong"),
        {"notes.txt": "x", "dataset1.csv": "a,b\n1,2"},
    )
    with pytest.raises(layers.NoDatasetError, match="1 were refused"):
        refine_datasets(store, invalid_landing)
    assert not store.exists(layers.INTAKE)
    layers.load_bronze(store, CsvFiles.from_landing(datasets, LAYOUT))
    for run_workflow in (
        partial(refine_datasets, allow_empty_start=True),
        refine_inferred,
    ):
        with pytest.raises(layers.NoDatasetError):
            run_workflow(store, invalid_landing)
    assert (store.read(layers.BRONZE).count(), store.read(layers.INTAKE).count()) == (
        45,
        5,
    )


def test_numbered_tables_are_refreshed_on_rerun(
    spark, store, datasets, tmp_path_factory
):
    refine_datasets(store, datasets, per_dataset=True)
    assert [
        list(store.numbered_tables(layer)) for layer in ("bronze", "silver", "gold")
    ] == [[1, 2, 10]] * 3
    assert spark.catalog.getTable(store.full_name("silver_10")).description.startswith(
        "Dataset 10:"
    )
    assert rows(spark.table(store.full_name("silver_10")), "dataset") == [(10,)] * 5
    smaller_landing = samples.make_landing(
        spark, tmp_path_factory.mktemp("next"), {"dataset2.csv": samples.csv_text([1])}
    )
    refine_datasets(store, smaller_landing)
    table_summaries = rows(
        layers.describe_dataset_tables(store), "table_name", "quality", "n_rows"
    )
    assert table_summaries == [
        (f"{layer}_2", layer, 1) for layer in ("bronze", "gold", "silver")
    ]


def test_extra_column_is_used_as_feature_with_declared_or_inferred_schema(
    spark, store, tmp_path
):
    lines = [
        line.rsplit(",", 1)[0] for line in samples.csv_text(range(40)).splitlines()
    ]
    text = "\n".join(
        [
            f"{lines[0]},Y,Steps",
            *(f"{line},{3 * n * n},{n * n}" for n, line in enumerate(lines[1:])),
        ]
    )
    landing = samples.make_landing(spark, tmp_path, {"dataset1.csv": text})
    refine_datasets(
        store,
        landing,
        CsvLayout((*LAYOUT.fields, CsvField("Steps", "steps", numeric=True))),
    )
    assert rows(
        layers.summary_store(store).read(statistics.STATS), "n_gold", "mse"
    ) == [(40, 0.0)]
    assert rows(refine_inferred(store, landing), "n_features", "n_fitted", "mse") == [
        (10, 40, 0.0)
    ]


def test_load_pages_reads_hidden_files(spark, store, tmp_path):
    landing = samples.make_landing(
        spark,
        tmp_path,
        {"_draft.pdf": samples.make_pdf_bytes("early words"), ".x.pdf": b"not one"},
    )
    assert rows(documents.load_pages(store, landing), "filename") == [("_draft.pdf",)]
    assert rows(store.read(documents.DAMAGED_FILES), "filename") == [(".x.pdf",)]


def test_document_workflow_resumes_after_failure(
    store, papers, monkeypatch, caplog, capsys
):
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(documents, "write_chunks", stop)
        documents.embed_papers(store, papers)
    clear_catalog(store)
    assert documents.embed_papers(store, papers) == ["silver_chunks", "gold_embeddings"]

    embeddings_df = store.read(documents.GOLD_EMBEDDINGS)
    expected = [("a.pdf_1_0", 4, "lakes hold water"), ("a.pdf_3_0", 4, "rivers run")]
    assert rows(embeddings_df, "chunk_id", "total_pages", "chunk_text") == expected
    assert rows(embeddings_df, INGESTION_TIME) == rows(
        store.read(documents.BRONZE_PAGES), INGESTION_TIME
    )
    assert rows(store.read(documents.DAMAGED_FILES), "filename", "size_bytes") == [
        ("cut.pdf", 8),
        ("empty.pdf", 0),
    ]
    assert "2 files are damaged" in caplog.text
    output = capsys.readouterr().out
    assert "384 dimensions" in output and "a.pdf_3_0" in output
    assert documents.embed_papers(store, papers) == []
    assert documents.embed_papers(store, papers, shape=ChunkShape(2, 0)) == [
        "silver_chunks",
        "gold_embeddings",
    ]
    assert store.read(documents.GOLD_EMBEDDINGS).count() == 3


def test_load_pages_accepts_custom_decoder(store, papers):
    pages_df = documents.load_pages(
        store, papers, decoder=lambda data: [data[:4].decode()]
    )
    assert rows(pages_df, "filename", "raw_text") == [
        ("a.pdf", "%PDF"),
        ("cut.pdf", "%PDF"),
    ]


def test_cli_generate_and_refine_commands(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    root = str(tmp_path / "tables")
    cli.main(["generate", raw_dir, "--periods", "3", "--rows", "200", "200"])
    cli.main(
        [
            "refine",
            raw_dir,
            "--per-dataset",
            "--root",
            root,
            "--namespace",
            "people",
            "--heights",
            "50",
            "209",
        ]
    )
    stats = Store(spark, root, "people_summary").read(statistics.STATS)
    assert rows(stats.selectExpr("t", "n_bronze", "pct_silver > 70")) == [
        (t, 200, True) for t in (1, 2, 3)
    ]
    assert spark.table("people.bronze_2").count() == 200


def test_cli_embed_and_ask_commands(tmp_path, papers, capsys):
    store_args = ["--root", str(tmp_path / "tables"), "--namespace", "papers"]
    cli.main(["embed", papers.path, *store_args])
    capsys.readouterr()
    cli.main(["ask", "where do rivers run", "--hits", "1", *store_args])
    answer = capsys.readouterr().out
    assert "rivers run" in answer and "lakes" not in answer
