"""Spark session setup, the cluster's shared directory, and size thresholds used by operators."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Registering partitions would otherwise start a job just to count their files.
    "spark.sql.hive.gatherFastStats": "false",
    # Workflows and restarted streams rerun the same plans, so let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Without its native library, Hadoop spawns a process for every local checksum file and rename. These avoid both.
LOCAL_DEFAULTS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size above which an operator switches execution plans. Thresholds never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the threshold configured for the session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table.
BROADCAST_BYTES = SizeThreshold("spark.smeltwork.broadcastBytes", 64 << 20)
# Maximum number of rows per key assigned to a single task.
ROWS_PER_TASK = SizeThreshold("spark.smeltwork.rowsPerTask", 500_000)
# Number of rows on each side of a search tile.
TILE_ROWS = SizeThreshold("spark.smeltwork.tileRows", 8192)
# Maximum size of a text file read as a single value; larger files are split across tasks.
WHOLE_FILE_BYTES = SizeThreshold("spark.smeltwork.wholeFileBytes", 16 << 20)
# Maximum number of rows per exported CSV file. Each file is always read in full by a single task.
ROWS_PER_FILE = SizeThreshold("spark.smeltwork.rowsPerFile", 50_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from the cluster configuration."""
    builder = SparkSession.builder.appName("smeltwork").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    Clusters must configure it with `spark.checkpoint.dir`. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="smeltwork-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir
