from dataclasses import replace

import pytest

from smeltwork.plans.tabular import layers
from smeltwork.sources.store import MissingTableError, Store, Table
from tests import samples
from tests.compare import rows

READINGS = Table("readings", "A sender's readings", "silver", ("t",))


def readings(spark, *pairs):
    return spark.createDataFrame(list(pairs), "t int, x double")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_write_sets_table_comment_and_quality(spark, tmp_path, file_format):
    store = Store(spark, str(tmp_path / "a root"), f"tagged_{file_format}", file_format)
    assert rows(store.write(READINGS, readings(spark, (1, 0.5))), "t", "x") == [
        (1, 0.5)
    ]
    assert (
        spark.catalog.getTable(store.full_name("readings")).description
        == "A sender's readings"
    )
    assert store.quality(READINGS) == "silver"


def test_overwrite_replaces_rows_columns_and_partitions(spark, store, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store.write(READINGS, readings(spark, (1, 0.5), (2, 1.5)))
    store.write(READINGS, readings(spark, (2, 2.5)).withColumnRenamed("x", "z"))
    assert store.read(READINGS).columns == ["z", "t"]
    assert (
        rows(store.read(READINGS))
        == rows(spark.read.parquet(store.data_folder(READINGS)))
        == [(2.5, 2)]
    )


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, store):
    files_before = store.write(
        READINGS, readings(spark, (1, 0.5), (2, 1.5), (3, 2.5))
    ).inputFiles()
    store.replace_partitions(READINGS, readings(spark, (2, 9.0), (4, 8.0)), [2, 3, 4])
    assert rows(store.read(READINGS), "t", "x") == [(1, 0.5), (2, 9.0), (4, 8.0)]
    assert [
        "t=1" in path
        for path in set(files_before) & set(store.read(READINGS).inputFiles())
    ] == [True]


@pytest.mark.parametrize("pairs", [[], [(1, 0.5)]])
def test_read_recovers_table_missing_from_catalog(spark, store, pairs):
    store.write(READINGS, readings(spark, *pairs))
    spark.sql(f"DROP TABLE {store.full_name('readings')}")
    assert rows(store.read(READINGS), "t", "x") == pairs
    assert store.quality(READINGS) == "silver"


@pytest.mark.parametrize("table", [READINGS, replace(READINGS, partition_by=())])
def test_failed_write_leaves_table_unchanged(spark, store, table):
    def assert_write_fails(run_store):
        with pytest.raises(Exception, match="no luck"):
            run_store.write(
                table,
                spark.range(2).selectExpr(
                    "int(id) AS t", "if(id = 1, raise_error('no luck'), 0D) AS x"
                ),
            )
        assert not run_store.written_in_this_run(table)

    assert_write_fails(store)
    with pytest.raises(MissingTableError):
        store.read(table)
    store.write(table, readings(spark, (1, 0.5)))
    for x in (0.5, 1.5, 2.5):
        assert_write_fails(replace(store, run_id="other"))
        assert store.written_in_this_run(table)
        assert rows(spark.table(store.full_name(table.name)), "t", "x") == [(1, x)]
        store.write(table, store.read(table).selectExpr("t", "x + 1 AS x"))


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    samples.make_landing(spark, tmp_path, {"home/readings/thesis.txt": "mine"})
    with pytest.raises(FileExistsError, match="thesis.txt"):
        Store(spark, str(tmp_path), "home").write(READINGS, readings(spark))
    assert (tmp_path / "home/readings/thesis.txt").read_text() == "mine"


def test_unregister_does_not_drop_managed_table_with_same_name(spark, store):
    store.create(Table("other", "Makes the namespace"), readings(spark).schema)
    readings(spark, (1, 0.5)).write.saveAsTable(store.full_name("gold_1"))
    with pytest.raises(FileExistsError, match="gold_1"):
        store.unregister("gold_1")
    assert rows(spark.table(store.full_name("gold_1"))) == [(1, 0.5)]


def write_gold(store, name, schema, *records):
    store.write(
        Table(name, "Gold rows"), store.spark.createDataFrame(list(records), schema)
    )


def test_numbered_gold_tables_are_unioned_by_name(store, capsys):
    write_gold(store, "gold_10", "y double, age double", (1.0, 30.0), (1.0, 30.0))
    write_gold(store, "gold_2", "age double, y double", (40.0, 2.0))
    write_gold(store, "gold_3", "age double, y double")
    for non_matching_name in ("gold_main", "gold_4_old", "old_gold_5"):
        write_gold(store, non_matching_name, "other int", (1,))
    assert list(store.numbered_tables("gold")) == [2, 3, 10]
    assert rows(layers.union_gold_tables(store)) == [
        (30.0, 1.0, 10),
        (30.0, 1.0, 10),
        (40.0, 2.0, 2),
    ]
    assert "gold_main holds 3 rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, columns, reason",
    [("gold_2", "z int", "differ"), ("gold_01", "y int", "same number")],
)
def test_union_rejects_conflicting_gold_tables(store, name, columns, reason):
    write_gold(store, "gold_1", "y int", (1,))
    write_gold(store, name, columns, (1,))
    with pytest.raises(ValueError, match=reason):
        layers.union_gold_tables(store)
