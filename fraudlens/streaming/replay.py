"""Replay stored data through a streaming job, to backfill its output or test it on historical data.

Rows are split into a few batches but otherwise unchanged. Each replay step moves one more batch into
an inbox folder and yields that folder's path, so the caller can run, stop and resume the job.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from fraudlens.operators.partitioning import ensure_min_parallelism
from fraudlens.sources.archive import unpack
from fraudlens.sources.filesystem import Folder
from fraudlens.sources.folders import read_folder_stream
from fraudlens.sources.workspace import create_workspace

DEFAULT_NUM_BATCHES = 3


def replay_rows(
    df: DataFrame, arrivals: int = DEFAULT_NUM_BATCHES, arrival: Column | None = None
) -> Iterator[str]:
    """Replay a table as Parquet batches, assigned round-robin unless ``arrival`` gives a zero-based batch index."""
    workspace = Folder(df.sparkSession, create_workspace(df.sparkSession, "replay"))
    batch_index = pmod(
        monotonically_increasing_id() if arrival is None else coalesce(arrival, lit(0)),
        arrivals,
    )
    ensure_min_parallelism(df).withColumn("arrival", batch_index).write.partitionBy(
        "arrival"
    ).parquet((workspace / "waiting").path)
    return _deliver_batches(workspace, arrivals)


def replay_files(
    archive_df: DataFrame, arrivals: int = DEFAULT_NUM_BATCHES
) -> Iterator[str]:
    """Replay an archive's files in batches, using the directory layout of ``unpack``."""
    workspace = Folder(
        archive_df.sparkSession, create_workspace(archive_df.sparkSession, "replay")
    )
    unpack(
        archive_df.withColumn("arrival", pmod(xxhash64("path"), arrivals)),
        (workspace / "waiting").path,
        ["arrival"],
    )
    return _deliver_batches(workspace, arrivals)


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files under a folder recursively as a stream."""
    return read_folder_stream(spark, folder, "parquet", schema)


def _deliver_batches(workspace: Folder, arrivals: int) -> Iterator[str]:
    inbox = (workspace / "inbox").create()
    for batch_index in range(arrivals):
        (workspace / "waiting" / f"arrival={batch_index}").create().rename_to(
            inbox / str(batch_index)
        )
        yield inbox.path
