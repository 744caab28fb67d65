from types import SimpleNamespace

import pytest

from smeltwork.operators.partitioning import materialize
from smeltwork.session import preferring, get_shared_dir
from smeltwork.sources.store import Store


def session_stub(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_shared_dir_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(session) == "hdfs:///shared"
    assert checkpoint_dirs == ["hdfs:///shared"]
    assert Store.scratch(session).folder("x").startswith("hdfs:///shared/")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_stub("yarn", {})[0])


def test_materialized_rows_survive_source_overwrite(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "numbers"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "numbers")))
    spark.range(0).write.parquet(str(tmp_path / "numbers"), mode="overwrite")
    assert materialized_df.count() == 5


def test_config_defaults_respect_explicit_settings_and_reset_on_exit(spark, configure):
    configured_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.openCostInBytes"
    configure(configured_key, 1000)
    default = spark.conf.get(unset_key)
    with preferring(spark, {configured_key: 1, unset_key: 2}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "1000",
            "2",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
        "1000",
        default,
    )
