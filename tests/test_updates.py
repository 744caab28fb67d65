"""Updates to stored tables are incremental and idempotent."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from smeltwork.operators import partitioning
from smeltwork.operators.encoders import HASHING_ENCODER, Encoder
from smeltwork.plans.documents.revisions import RevisableEmbeddings
from smeltwork.plans.tabular import layers, statistics, updates
from smeltwork.plans.tabular.workflow import refine_datasets
from smeltwork.sources.keyed import KeyedTable
from smeltwork.sources.store import MissingTableError, Table
from smeltwork.sources.tables import read_table
from tests import samples
from tests.compare import assert_same_frames, assert_same_tables, rows


def version(record_id, person, day, **overrides):
    return samples.make_measurement(
        record_id,
        person_id=person,
        arrived_at=samples.NOON + timedelta(days=day),
        **overrides,
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 0)])
def test_stale_record_never_overwrites_newer_record_or_tombstone(spark, store, order):
    older = [
        version(1, "edited", 0),
        version(2, "gone", 0),
        version(3, "tied", 0),
        version(4, "mended", 0, y=None),
    ]
    newer = [
        version(5, "edited", 1),
        version(6, "gone", 1, y=None),
        version(7, "tied", 0),
        version(8, "mended", 1),
    ]
    for batch_index in order:
        updates.merge_records(
            store,
            samples.make_dataframe(
                spark, "person_records", [older, newer][batch_index]
            ),
        )
    assert rows(updates.read_active_records(store), "person_id", "record_id") == [
        ("edited", 5),
        ("mended", 8),
        ("tied", 7),
    ]


def test_merge_on_read_ranks_only_superseding_records(
    spark, store, either_plan, monkeypatch
):
    batches = [
        [version(1, "early", 0), version(2, "still", 0)],
        [
            version(3, "early", 1),
            version(4, "late", 0),
            version(5, "gone", 0),
            version(6, "once", 1),
        ],
        [version(7, "alone", 0)],
        [
            version(8, "late", 1),
            version(9, "gone", 1, y=None),
            version(10, "once", 0),
            version(11, "last", 0),
        ],
    ]
    for batch in [*batches, batches[1]]:
        updates.merge_records(
            store, samples.make_dataframe(spark, "person_records", batch)
        )
    ranked_ids = []
    original_latest = KeyedTable.latest

    def spy_latest(table, versions):
        ranked_ids.extend(rows(versions, "record_id"))
        return original_latest(table, versions)

    monkeypatch.setattr(KeyedTable, "latest", spy_latest)
    active_records = dict(
        rows(updates.read_active_records(store), "person_id", "record_id")
    )
    assert active_records == {
        "alone": 7,
        "early": 3,
        "last": 11,
        "late": 8,
        "once": 6,
        "still": 2,
    }
    assert ranked_ids == [(3,), (8,), (9,)]


def test_large_merges_do_not_scan_table_for_skewed_keys(
    spark, store, beyond_limits, monkeypatch
):
    scanned_files = []
    original_materialize = partitioning.materialize

    def spy_materialize(df):
        scanned_files.extend(df.inputFiles())
        return original_materialize(df)

    monkeypatch.setattr(partitioning, "materialize", spy_materialize)
    for day in range(2):
        updates.merge_records(
            store,
            samples.make_dataframe(
                spark, "person_records", [version(day, "edited", day)]
            ),
        )
    assert rows(updates.read_active_records(store), "record_id") == [(1,)]
    assert scanned_files == []


def test_merge_handles_empty_batches_duplicates_and_null_keys(spark, store):
    duplicates_df = samples.make_dataframe(
        spark, "person_records", [version(1, "twice", 0), version(2, None, 0)] * 2
    )
    null_t_df = duplicates_df.withColumn("t", lit(None).cast("int"))
    for batch_df in (
        duplicates_df.limit(0),
        duplicates_df,
        null_t_df,
        duplicates_df.limit(0),
        null_t_df,
        duplicates_df,
    ):
        updates.merge_records(store, batch_df)
    latest_df = updates.latest_records_table(store).read()
    assert rows(latest_df, "t", "person_id", "is_live") == [
        (None, "twice", False),
        (1, "twice", True),
    ]


def test_upsert_does_not_read_existing_data_files(spark, store):
    keyed_table = KeyedTable(store, Table("numbers", "Numbers by their id"), ("id",))
    with pytest.raises(MissingTableError):
        keyed_table.upsert(spark.range(1))
    keyed_table.write(spark.range(3))
    paths = [Path(urlparse(uri).path) for uri in keyed_table.versions().inputFiles()]
    contents = [path.read_bytes() for path in paths]
    for path in paths:
        # Deliberately corrupt the file so that any read fails.
        path.write_bytes(b"unreadable")
    store.unregister("numbers")
    keyed_table.upsert(spark.range(2, 4))
    for path, content in zip(paths, contents):
        path.write_bytes(content)
    assert rows(keyed_table.read()) == [(0,), (1,), (2,), (3,)]


def test_uploads_reprocess_only_affected_datasets_even_after_failure(
    spark, store, tmp_path, monkeypatch
):
    unchanged = {
        "a/dataset1.csv": samples.csv_text(range(20)),
        "b/dataset2.csv": samples.csv_text(range(20, 35)),
    }
    initial = unchanged | {
        "a/dataset2.csv": samples.csv_text(range(5)),
        "a/dataset3.csv": samples.csv_text(range(12)),
    }
    incoming = {
        "a/dataset2.csv": samples.csv_text(range(40, 60)),
        "a/dataset4.csv": samples.csv_text(range(15)),
    }
    changes = enumerate((incoming | {"a/dataset3.csv": None}).items())
    uploads_df = samples.make_dataframe(
        spark,
        "dataset_uploads",
        [samples.make_upload(i, 0, *change) for i, change in changes],
    )
    rebuilt_store = store.beside("rebuilt")
    refine_datasets(store, samples.make_landing(spark, tmp_path / "before", initial))
    refine_datasets(
        rebuilt_store,
        samples.make_landing(spark, tmp_path / "after", unchanged | incoming),
    )

    def read_tables(source):
        layer_dfs = [
            source.read(table)
            for table in (layers.INTAKE, layers.BRONZE, layers.SILVER, layers.GOLD)
        ]
        return layer_dfs + [
            layers.summary_store(source).read(table)
            for table in (layers.GOLD_MAIN, statistics.STATS)
        ]

    def list_first_dataset_files():
        return {
            path
            for df in read_tables(store)
            for path in df.inputFiles()
            if "/t=1/" in path
        }

    files_before = list_first_dataset_files()
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(updates, "summarize_layers", lambda *_: 1 / 0)
        updates.apply_uploads(store, uploads_df)
    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        summarize = statistics.summarize_layers
        error_col = raise_error("disk full").cast("double")
        patched.setattr(
            updates,
            "summarize_layers",
            lambda *args: summarize(*args).withColumn("mse", error_col),
        )
        updates.apply_uploads(store, uploads_df)
    for expected_reprocessed in ([2, 3, 4], []):
        assert updates.apply_uploads(store, uploads_df) == expected_reprocessed
        assert list_first_dataset_files() == files_before != set()
        for actual_df, expected_df in zip(
            read_tables(store), read_tables(rebuilt_store)
        ):
            assert_same_frames(
                actual_df.drop("ingestion_ts"), expected_df.drop("ingestion_ts")
            )


def test_only_new_and_changed_chunks_are_encoded(spark, store):
    encoded_count = spark.sparkContext.accumulator(0)

    def load_counting_encoder():
        def encode(texts):
            encoded_count.add(len(texts))
            return HASHING_ENCODER()(texts)

        return encode

    pages = [
        samples.make_page(name, 1, samples.prose(400))
        for name in ("a.pdf", "gone.pdf", "other.pdf")
    ]
    revisions = [
        samples.make_revision(1, 0, "a.pdf", 1, samples.prose(200)),
        samples.make_revision(2, 0, "a.pdf", 2, "a new page"),
        samples.make_revision(3, 0, "gone.pdf", 1, None),
    ]
    RevisableEmbeddings(store).load(samples.make_dataframe(spark, "pdf_pages", pages))
    table = RevisableEmbeddings(
        store, Encoder(HASHING_ENCODER.name, load_counting_encoder)
    )
    for _ in range(2):
        table.revise(samples.make_dataframe(spark, "page_revisions", revisions))
        assert encoded_count.value == 2
        assert rows(table.read(), "chunk_id", "change_kind") == [
            ("a.pdf_1_0", "kept"),
            ("a.pdf_1_1", "changed"),
            ("a.pdf_2_0", "new"),
            *((f"other.pdf_1_{index}", "kept") for index in range(4)),
        ]


def assert_incremental_and_idempotent(keyed_table, apply_update):
    def get_file_sizes():
        return {
            uri: Path(urlparse(uri).path).stat().st_size
            for uri in keyed_table.versions().inputFiles()
        }

    before = get_file_sizes()
    apply_update()
    after = get_file_sizes()
    assert before.items() < after.items() and sum(before.values()) > 0.9 * sum(
        after.values()
    )
    apply_update()
    assert get_file_sizes() == after
    snapshot = keyed_table.read().toArrow()
    keyed_table.compact()
    assert_same_tables(keyed_table.read().toArrow(), snapshot)
    assert keyed_table.versions().count() == len(snapshot)


def test_small_merge_is_incremental_and_idempotent(spark, data_root, store):
    records_df = read_table(spark, str(data_root / "sf0.1"), "person_records")
    updates.merge_records(store, records_df.filter("record_id % 200 != 0"))
    batch_df = records_df.filter("record_id % 200 = 0")
    assert_incremental_and_idempotent(
        updates.latest_records_table(store),
        lambda: updates.merge_records(store, batch_df),
    )


def test_page_revisions_are_incremental_and_idempotent(spark, data_dir, store):
    pages_df = read_table(spark, data_dir, "pdf_pages")
    table = RevisableEmbeddings(store)
    table.load(pages_df)
    revision_cols = {
        "raw_text": concat(lit("Revised. "), "raw_text"),
        "revised_at": lit(1),
        "revision_id": lit(1),
    }
    revisions_df = pages_df.filter(
        "pmod(hash(filename, page_number), 50) = 0"
    ).withColumns(revision_cols)
    assert_incremental_and_idempotent(table.stored, lambda: table.revise(revisions_df))
    with pytest.raises(ValueError, match="come from hashing"):
        RevisableEmbeddings(store, Encoder("another", HASHING_ENCODER.load)).revise(
            revisions_df
        )
