"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import Any

from pyspark.sql import SparkSession

# Matches Spark's data files, partition directories, commit markers, staging directories and checksum files.
_SPARK_OUTPUT = re.compile(r"\.?(part-\d|\w+=|_SUCCESS|_temporary|spark-staging-)")


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    return _resolve(spark, path)[1].toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without a scheme or authority."""
    return _resolve(spark, path)[1].toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, without percent-encoding."""
    return _resolve(spark, path)[1].toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def require_only_spark_output(
    spark: SparkSession, folder: str, also: Collection[str] = ()
) -> None:
    """Check that `folder` is safe to overwrite: raise if it contains anything but Spark output or names in `also`."""
    file_system, hadoop_path = _resolve(spark, folder)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    ):
        name = status.getPath().getName()
        if (
            not _SPARK_OUTPUT.match(name)
            and name.removeprefix(".").removesuffix(".crc") not in also
        ):
            raise FileExistsError(
                f"{folder} is not the output of an earlier run: it holds {name}."
            )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
