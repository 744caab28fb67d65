"""Replay historical data through a streaming job in batches, for example to backfill a new table.

The job is started after each batch is written and runs until it has caught up, so every run after
the first resumes from the job's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltwork.operators.partitioning import split_by_hash
from smeltwork.sources.landing import Landing, small_file_settings, unpack_archive

REPLAY_BATCHES = 2


def replay_rows(
    df: DataFrame,
    key: str,
    landing_dir: str,
    job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Write `df` to `landing_dir` as Parquet in batches, running `job` on a stream of that directory after each."""
    for batch in split_by_hash(df, key, num_batches):
        batch.write.parquet(landing_dir, mode="append")
        job(
            df.sparkSession.readStream.schema(df.schema).parquet(landing_dir)
        ).awaitTermination()


def replay_files(
    archive: DataFrame,
    path_col: str,
    content_col: str,
    landing_dir: str,
    job: Callable[[Landing], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Unpack an archive table into `landing_dir` in batches, running `job` on that directory after each."""
    with small_file_settings(archive.sparkSession):
        for batch in split_by_hash(archive, path_col, num_batches):
            job(
                unpack_archive(batch, path_col, content_col, landing_dir)
            ).awaitTermination()
