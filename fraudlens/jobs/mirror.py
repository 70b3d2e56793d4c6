"""Sync a mirror of raw files with its source directory.

The mirror is a table of files, bucketed by file date. A sync is atomic: it writes the changed files, plus a
tombstone for each file deleted from the source, as a single batch.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length, sha2

from fraudlens.operators.joins import table_diff, union_all
from fraudlens.schemas import FILE_ARCHIVE
from fraudlens.sources.archive import subfolder
from fraudlens.sources.folders import TextFolder
from fraudlens.sources.incremental import IncrementalTable, upsert_by_key
from fraudlens.sources.raw_csv import file_date
from fraudlens.sources.tables import check_locations, resolve_format
from fraudlens.sources.workspace import materialise

log = logging.getLogger(__name__)

ACTIONS = ("add", "update", "delete", "keep")
_MIRRORED_FILE = f"{FILE_ARCHIVE}, bytes bigint, digest string, deleted boolean"


def day_of_file() -> Column:
    """Extract the ISO date from the file name in the ``path`` column, falling back to ``undated``."""
    return coalesce(file_date(col("path")).cast("string"), lit("undated"))


def read_mirror(
    spark: SparkSession, mirror: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Read the mirrored files as an archive, optionally filtered to those whose ``day_of_file`` is in ``days``."""
    return _table(spark, mirror).read(days).select("path", "modified_at", "content")


def list_mirror(spark: SparkSession, mirror: str) -> DataFrame:
    """Return the ``path``, ``bytes`` and ``digest`` of each mirrored file without reading its contents."""
    return _table(spark, mirror).read().select("path", "bytes", "digest")


def copy_to_mirror(files_df: DataFrame, mirror: str) -> None:
    """Upsert an archive's files into a mirror without comparing or deleting anything."""
    _table(files_df.sparkSession, mirror).append(_with_file_metadata(files_df))


def sync_mirror(
    spark: SparkSession,
    source: str,
    mirror: str,
    prefix: str = "",
    input_format: str = "auto",
) -> DataFrame:
    """Sync the mirror to exactly match the files under ``prefix`` in a CSV directory or Parquet archive.

    Files are compared by size and SHA-256, so contents are shuffled only if they need to be copied. Any day
    with a deleted file is rewritten. Its older directories are removed if this process created them, and are
    otherwise logged for the storage retention job. Returns one row per ``relative_path`` with the
    ``sync_action`` and the source and mirror sizes before the sync.
    """
    check_locations(spark, source, mirror)
    if resolve_format(source, input_format) == "parquet":
        archive_df = spark.read.schema(FILE_ARCHIVE).parquet(source)
    else:
        archive_df = TextFolder(spark, source).as_archive()
    source_df = _with_file_metadata(subfolder(archive_df, prefix))
    mirror_table = _table(spark, mirror)
    listing_df = list_mirror(spark, mirror)
    diff_df = table_diff(
        listing_df, source_df.select(listing_df.columns), ["path"], ["bytes", "digest"]
    )
    observation = Observation()
    observed_df = diff_df.observe(
        observation, *(count_if(col("change") == name).alias(name) for name in ACTIONS)
    )
    plan_df = materialise(observed_df)

    upserts_df = source_df.join(
        plan_df.filter(col("change").isin("add", "update")), "path", "left_semi"
    )
    tombstones_df = plan_df.filter(col("change") == "delete").select(
        "path", lit(True).alias("deleted")
    )
    rewrite_days = mirror_table.buckets_of(tombstones_df)
    unchanged_df = mirror_table.read(rewrite_days).join(
        plan_df.filter(col("change") == "keep"), "path", "left_semi"
    )
    mirror_table.append(union_all([upserts_df, unchanged_df, tombstones_df]))
    if stale_dirs := mirror_table.erase_history(rewrite_days):
        log.warning(
            "these folders still hold deleted files and can be removed, in order: %s",
            ", ".join(stale_dirs),
        )
    log.info("synced %s: %s", mirror, observation.get)
    return plan_df.select(
        col("path").alias("relative_path"),
        col("change").alias("sync_action"),
        col("new.bytes").alias("source_bytes"),
        col("old.bytes").alias("mirror_bytes"),
    )


def _table(spark: SparkSession, mirror: str) -> IncrementalTable:
    return IncrementalTable(
        spark, mirror, _MIRRORED_FILE, upsert_by_key(["path"]), day_of_file()
    )


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        {
            "bytes": octet_length("content").cast("bigint"),
            "digest": sha2("content", 256),
            "deleted": lit(False),
        }
    )
