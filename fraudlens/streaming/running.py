"""Start, monitor and stop streaming queries."""

import logging
import time
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fraudlens.session import default_settings

log = logging.getLogger(__name__)

POLL_SECONDS = 5.0
RETAINED_BATCHES = 20_000
# Late rows are never dropped, so state grows without bound and must be kept off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger every ``trigger_interval`` for ``duration``; with no duration, process the available data and stop.

    By default every distinct row is kept in state, so results are exact however late a row or its duplicate
    arrives. ``forget_after`` sets a watermark that bounds the state, and results stay exact for delays within
    it. It cannot be enabled or disabled for an existing checkpoint.

    ``state_partitions`` is fixed when the checkpoint is created, so size it for the stream's eventual volume.
    It defaults to the session's shuffle partition count, regardless of the executors available at startup.
    """

    duration: timedelta | None = None
    trigger_interval: timedelta = timedelta(seconds=5)
    forget_after: timedelta | None = None
    state_partitions: int | None = None

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", checkpoint)
        if self.duration is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=_interval(self.trigger_interval)).start()

    def with_watermark(self, stream_df: DataFrame, timestamp_column: str) -> DataFrame:
        """Add a watermark on a timestamp column so state can expire, if ``forget_after`` is set."""
        return (
            stream_df
            if self.forget_after is None
            else stream_df.withWatermark(timestamp_column, _interval(self.forget_after))
        )


class ProgressLog:
    """Logs each completed micro-batch of a query once and reports it as a row of the ``stream_progress`` table."""

    def __init__(self, query: StreamingQuery):
        self._query = query
        self._last_batch = -1

    def new_batches(self) -> list[dict[str, Any]]:
        """Return progress metrics for the non-empty micro-batches completed since the last call."""
        batches = [
            {
                "polled_at": datetime.fromisoformat(progress.timestamp).replace(
                    tzinfo=None
                ),
                "batch_id": progress.batchId,
                "input_rps": progress.inputRowsPerSecond,
                "processed_rps": progress.processedRowsPerSecond,
                "batch_duration_ms": float(progress.batchDuration),
                "num_input": progress.numInputRows,
            }
            for progress in self._query.recentProgress
            if progress.batchId > self._last_batch and progress.numInputRows
        ]
        for batch in batches:
            self._last_batch = batch["batch_id"]
            log.info(
                "batch %(batch_id)d: %(num_input)d rows in %(batch_duration_ms).0f ms; "
                "%(input_rps).1f arriving and %(processed_rps).1f processed per second",
                batch,
            )
        return batches


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    schedule: Schedule = Schedule(),
    settings: AbstractContextManager = nullcontext(),
) -> list[dict[str, Any]]:
    """Run a query until its schedule ends and return progress metrics for its last ``RETAINED_BATCHES`` micro-batches.

    A query clones its session, so ``settings`` are applied only during startup. Query failures propagate to the caller.
    A batch in progress at the deadline may finish; otherwise a batch longer than the duration would never commit.
    """
    with settings:
        query = schedule.start(writer, checkpoint)
    deadline = time.monotonic() + (schedule.duration or timedelta.max).total_seconds()
    progress_log = ProgressLog(query)
    batches = deque(maxlen=RETAINED_BATCHES)
    try:
        while (
            remaining := deadline - time.monotonic()
        ) > 0.001 and not query.awaitTermination(min(remaining, POLL_SECONDS)):
            batches += progress_log.new_batches()
        batches += progress_log.new_batches()
        final_batches = []
        while not final_batches and _is_busy(query) and not query.awaitTermination(0.1):
            final_batches = progress_log.new_batches()
    finally:
        query.stop()
    return [*batches, *final_batches, *progress_log.new_batches()]


def store_updates(
    updates_df: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> None:
    """Pass each micro-batch's new and updated rows to ``write_batch``, which returns False if already written.

    A new checkpoint uses the RocksDB state store unless the session is configured otherwise.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # A skipped batch must still be executed to commit the query's state.
            batch_df.write.format("noop").mode("append").save()

    overrides = (
        {"spark.sql.shuffle.partitions": str(schedule.state_partitions)}
        if schedule.state_partitions
        else {}
    )
    settings = default_settings(
        updates_df.sparkSession, ROCKSDB_STATE_SETTINGS, overrides=overrides
    )
    run_stream(
        updates_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        schedule,
        settings,
    )


def deduplicate_stream(
    stream_df: DataFrame, columns: Sequence[str], schedule: Schedule = Schedule()
) -> DataFrame:
    """Deduplicate a stream for ``store_updates``, emitting each row only in its first micro-batch, however late.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation merges them
    before the shuffle. The aggregation emits a row for every batch that contains it, and the row is new if no
    other batch has. With ``forget_after`` set, the watermark uses processing time, so a very late duplicate
    may pass through but no row is ever lost.
    """
    timestamped_df = stream_df.select(
        *columns, current_timestamp().alias("_batch_time")
    )
    if schedule.forget_after is not None:
        watermarked_df = schedule.with_watermark(timestamped_df, "_batch_time")
        return watermarked_df.dropDuplicatesWithinWatermark(list(columns)).drop(
            "_batch_time"
        )
    flagged_df = timestamped_df.groupBy(*columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def _is_busy(query: StreamingQuery) -> bool:
    status = query.status
    return status["isTriggerActive"] or status["message"].startswith("Initializing")


def _interval(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
