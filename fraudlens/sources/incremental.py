"""Parquet tables updated incrementally by appending batches of changes (merge-on-read).

Each batch is one Spark write to a numbered folder, a *segment*, and is committed once its ``_SUCCESS`` file
exists. Readers merge the committed segments into the current rows, so a job that fails midway leaves the
table unchanged. Concurrent writers are not supported.

    <table>/<batch number>-<first batch number covered>-<label>/part-*.parquet

As segments accumulate, the newest are compacted. An older one is included only once their combined size reaches
its own, so each row is rewritten a logarithmic number of times. Superseded segments written by this process are
deleted after a grace period for readers. Those from earlier runs are never deleted here; ``superseded`` lists
them for a retention job.
"""

import time
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import dropwhile
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from fraudlens.sources.filesystem import Folder
from fraudlens.sources.workspace import create_literal_df

BATCH_NUMBER = "_batch"
DELETED = "deleted"
MAX_SEGMENTS = 24
# Append-only tables (no merge function) gain nothing from compacting segments beyond this size.
FULL_SEGMENT_BYTES = 1 << 30
GRACE_SECONDS = 600.0

MergeFunction = Callable[[DataFrame], DataFrame]

_BUCKET = "_bucket"
# Maps each table path to the (time superseded, folder path) of the segments this process has superseded.
_pending_deletions: defaultdict[str, deque[tuple[float, str]]] = defaultdict(deque)


def upsert_by_key(keys: Sequence[str], order: Sequence[str] = ()) -> MergeFunction:
    """Return a merge function that keeps the latest row per key, ordered by ``order`` and then batch number.

    Each column is aggregated separately so that column pruning still applies.
    """

    def merge(changes_df: DataFrame) -> DataFrame:
        sort_key = struct(*order, BATCH_NUMBER) if order else col(BATCH_NUMBER)
        latest_values = (
            max_by(name, sort_key).alias(name)
            for name in changes_df.columns
            if name not in keys
        )
        return changes_df.groupBy(*keys).agg(*latest_values)

    return merge


def sum_by_key(keys: Sequence[str], count_columns: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums ``count_columns`` per key across batches."""
    return lambda changes_df: changes_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


@dataclass(frozen=True)
class _Segment:
    folder: Folder
    first: int
    label: str


class IncrementalTable:
    """A table that combines its batches on read with the merge function ``fold``, or unions them if it is None.

    With a merge function, keys must be unique within each batch, which lets a single-batch table be read
    without a shuffle. If the schema has a boolean ``DELETED`` column, a true value is a tombstone for that key.
    ``bucket`` maps each key to a path-safe partition value, such as its date, so buckets can be read separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: MergeFunction | None = None,
        bucket: Column | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Folder(spark, path)
        self._fold = fold
        self._bucket = bucket

    def read(self, buckets: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given buckets, isolated from later writes for the grace period."""
        return self._present(self._folded(self._segments(), buckets))

    def buckets_of(self, df: DataFrame) -> list[str]:
        """Return the distinct bucket values of the rows in ``df``."""
        return [name for (name,) in df.select(self._bucket).distinct().collect()]

    def last_batch(self) -> DataFrame:
        """Read the latest committed segment. After an ``append``, this holds the appended changes."""
        return self._folded(self._segments()[-1:]).drop(BATCH_NUMBER)

    def last_label(self) -> str | None:
        """Return the label of the latest committed batch, or None if the table has never been written."""
        segments = self._segments()
        return segments[-1].label if segments else None

    def append(self, changes_df: DataFrame, label: str = "") -> bool:
        """Append a batch and return whether it was written.

        A batch with the same non-empty label as the latest one is treated as a retry and skipped.
        """
        segments = self._segments()
        if label and segments and label == segments[-1].label:
            return False
        if to_compact := self._due_for_merging(segments):
            merged_df = self._folded(to_compact)
            compacted_df = (
                self._present(merged_df)
                if len(to_compact) == len(segments)
                else merged_df
            )
            self._write(
                compacted_df.hint("rebalance"),
                to_compact[-1].label,
                instead_of=to_compact,
            )
        self._write(changes_df, label)
        return True

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``. Readers see the old rows until the write commits."""
        self._write(df, label, instead_of=self._segments())

    def erase_history(self, buckets: Sequence[str]) -> list[str]:
        """Immediately delete the buckets' older data. The latest batch must have a row for every key in them.

        A folder written by an earlier run is retained, as are the later folders of its bucket, whose tombstones
        may mask its rows. Returns the retained paths, oldest first. Deleting them in that order does not affect
        readers.
        """
        latest_folder = self._segments()[-1].folder
        older_folders = [
            folder
            for name in self._root.names()
            if (folder := self._root / name) != latest_folder
        ]
        retained = (
            dropwhile(
                Folder.remove_if_own, _list_bucket_folders(older_folders, [bucket])
            )
            for bucket in buckets
        )
        return [folder.path for folders in retained for folder in folders]

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need. Call only when no write is in progress."""
        active_folders = [segment.folder for segment in self._segments()]
        return [
            folder.path
            for name in self._root.names()
            if (folder := self._root / name) not in active_folders
        ]

    def _segments(self) -> list[_Segment]:
        """List the committed segments that have not been superseded, oldest first."""
        active: list[_Segment] = []
        for name in reversed(self._root.names()):
            batch_number, first_batch, label = name.split("-", 2)
            if (not active or int(batch_number) < active[-1].first) and (
                self._root / name / "_SUCCESS"
            ).exists():
                active.append(
                    _Segment(self._root / name, int(first_batch), unquote(label))
                )
        return active[::-1]

    def _due_for_merging(self, segments: list[_Segment]) -> list[_Segment]:
        if len(segments) < MAX_SEGMENTS:
            return []
        sizes = [segment.folder.size() for segment in segments[-MAX_SEGMENTS:]]
        if self._fold is None and max(sizes) >= FULL_SEGMENT_BYTES:
            return []
        count = 2
        while count < len(sizes) and sizes[-count - 1] <= sum(sizes[-count:]):
            count += 1
        return segments[-count:]

    def _folded(
        self, segments: Sequence[_Segment], buckets: Sequence[str] | None = None
    ) -> DataFrame:
        storage_schema = StructType(
            [*self.schema, StructField(BATCH_NUMBER, IntegerType())]
        )
        folders = [segment.folder for segment in segments]
        paths = [
            folder.path
            for folder in (
                folders if buckets is None else _list_bucket_folders(folders, buckets)
            )
        ]
        if not paths:
            return create_literal_df(self.spark, [], storage_schema)
        changes_df = self.spark.read.schema(storage_schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return (
            self._fold(changes_df) if self._fold and len(segments) > 1 else changes_df
        )

    def _present(self, df: DataFrame) -> DataFrame:
        columns = self.schema.fieldNames()
        return (df.filter(~col(DELETED)) if DELETED in columns else df).select(columns)

    def _write(
        self, df: DataFrame, label: str, instead_of: Sequence[_Segment] = ()
    ) -> None:
        # Batch numbers of uncommitted writes are not reused.
        batch_number = (
            max(
                (int(name.partition("-")[0]) for name in self._root.names()), default=-1
            )
            + 1
        )
        first_batch = instead_of[0].first if instead_of else batch_number
        folder = (
            self._root / f"{batch_number:08d}-{first_batch:08d}-{quote(label, safe='')}"
        ).create_own()
        batch_df = df.select(
            *self.schema.fieldNames(), lit(batch_number).alias(BATCH_NUMBER)
        )
        if self._bucket is None:
            writer = batch_df.write
        else:
            writer = (
                batch_df.withColumn(_BUCKET, self._bucket)
                .hint("rebalance", _BUCKET)
                .write.partitionBy(_BUCKET)
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder.path, mode="append"
        )

        deletion_queue = _pending_deletions[self._root.path]
        now = time.monotonic()
        deletion_queue.extend((now, segment.folder.path) for segment in instead_of)
        while deletion_queue and now - deletion_queue[0][0] >= GRACE_SECONDS:
            Folder(self.spark, deletion_queue.popleft()[1]).remove_if_own()


def _list_bucket_folders(
    segments: Sequence[Folder], buckets: Sequence[str]
) -> list[Folder]:
    folders = (
        segment / f"{_BUCKET}={bucket}" for segment in segments for bucket in buckets
    )
    return [folder for folder in folders if folder.exists()]
