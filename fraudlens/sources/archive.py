"""File archives: Parquet tables with one row per small file (``path``, ``modified_at``, ``content``)."""

import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, format_string, lit, regexp_extract, sha2, substr

from fraudlens.operators.partitioning import broadcast_if_small, ensure_min_parallelism
from fraudlens.sources.filesystem import Folder


def files_under(archive_df: DataFrame, prefix: str) -> DataFrame:
    """Filter the archive by path prefix, leaving the paths unchanged."""
    return archive_df.filter(col("path").startswith(prefix))


def subfolder(archive_df: DataFrame, prefix: str) -> DataFrame:
    """Filter the archive by path prefix and strip the prefix from each path."""
    return files_under(archive_df, prefix).withColumn(
        "path", substr("path", lit(len(prefix) + 1))
    )


def unpack(
    archive_df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Extract each archived file into a new directory as a separate text file, appending CRLF.

    The output is partitioned by the integer columns ``partition_by``, then by ``file=<SHA-256 of the path>``.
    Hashing prevents path traversal, overlong paths and names that Spark would treat as hidden.

    Spark's writer can only name directories, so it creates one per file, and the driver commits them serially. On a
    mounted file system it may also spawn three ``chmod`` processes per file, so tasks write directly in that case.
    """
    target = Folder(archive_df.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} exists already")
    partition_cols = (col(name).cast("bigint") for name in partition_by)
    files_df = ensure_min_parallelism(archive_df).select(
        *partition_cols, sha2("path", 256).alias("file"), "content"
    )
    if target.uri().startswith("file:"):
        _write_mounted(
            files_df, target.create().absolute_path(), [*partition_by, "file"]
        )
    else:
        files_df.write.partitionBy(*partition_by, "file").text(
            output_dir, lineSep="\r\n"
        )


def with_archived_paths(df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Restore the original archive ``path`` in rows read from unpacked files."""
    paths_df = broadcast_if_small(
        archive_df.select(sha2("path", 256).alias("file"), "path")
    )
    keyed_df = df.withColumn(
        "file", regexp_extract("path", "file=([0-9a-f]{64})", 1)
    ).drop("path")
    return keyed_df.join(paths_df, "file").select(df.columns)


def _write_mounted(
    files_df: DataFrame, output_dir: str, partition_by: Sequence[str]
) -> None:
    """Write each file atomically under a name that is stable across task retries. Duplicate paths are numbered."""

    def write_partition(rows: Iterator[Row]) -> None:
        partition_id = TaskContext.get().partitionId()
        path_counts = Counter()
        for relative_path, content in rows:
            file_path = Path(
                output_dir,
                f"{relative_path}-{partition_id}-{path_counts[relative_path]}",
            )
            file_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = file_path.with_name(f"_pending-{uuid.uuid4().hex}")
            temp_path.write_bytes((content or b"") + b"\r\n")
            temp_path.replace(file_path)
            path_counts[relative_path] += 1

    path_col = format_string(
        "/".join(f"{name}=%s" for name in partition_by), *partition_by
    )
    files_df.select(path_col, col("content").cast("binary")).foreachPartition(
        write_partition
    )
