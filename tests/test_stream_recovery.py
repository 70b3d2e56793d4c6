"""Test that a stream that fails before or after a write recovers without data loss or duplicates."""

import os
import time
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from fraudlens.operators.taxi_features import HOURLY_STATS
from fraudlens.schemas import TABLES
from fraudlens.sources.incremental import IncrementalTable
from fraudlens.sources.topics import FolderTopic
from fraudlens.streaming import loaders, monitors
from fraudlens.streaming.replay import stream_parquet
from fraudlens.streaming.running import Schedule, run_stream
from tests.support import (
    CSV_HEADER,
    as_json,
    assert_same_rows,
    transaction,
    write_table,
)

NOW = datetime(2024, 3, 30, 12)
LONG_AGO = datetime(1970, 1, 1)


def message(message_id: int, row: tuple, **fields) -> tuple:
    return message_id, 0, NOW, as_json(row, **fields)


def request(request_id: int, sent_at: datetime, outcome: str | None) -> tuple:
    return request_id, 1, sent_at, "transaction", None, outcome


# Each case is (job, input table, first batch, second batch, expected output).
CASES = {
    "cleaning": (
        loaders.load_cleaned_messages,
        "txn_messages",
        [message(1, transaction())],
        [message(2, transaction(type=" PAYMENT")), message(3, transaction(step=2))],
        [transaction(), transaction(step=2)],
    ),
    "hourly fraud": (
        monitors.monitor_hourly_fraud,
        "txn_messages",
        [message(1, transaction())],
        [
            message(2, transaction(isfraud=1)),
            message(3, transaction(type=None), _event_ts=5.0),
        ],
        [(NOW, "PAYMENT", 2, 1, 20.0), (LONG_AGO, "OTHER", 1, 0, 10.0)],
    ),
    "request outcomes": (
        monitors.monitor_request_outcomes,
        "scoring_requests",
        [request(1, NOW, "ok")],
        [request(1, NOW, "ok"), request(2, NOW, None), request(3, LONG_AGO, "dropped")],
        [(NOW, 1, 1, 0, 0.2), (LONG_AGO, 0, 0, 1, 0.0)],
    ),
    "model quality": (
        monitors.monitor_model_quality,
        "model_predictions",
        [(1, 7, NOW, 1, 0.9)],
        [(1, 7, NOW, 1, 0.9), (2, 7, NOW, 1, 0.5), (3, 7, LONG_AGO, 0, 0.9)],
        [
            (7, NOW.date(), 1, 0, 1, 0, 0.5, None),
            (7, LONG_AGO.date(), 0, 1, 0, 0, None, 1.0),
        ],
    ),
    "features": (
        partial(loaders.load_current_features, view=HOURLY_STATS),
        HOURLY_STATS.name,
        [(1, NOW, NOW, 0.5, 0.5, 1), (2, LONG_AGO, LONG_AGO, 0.5, 0.5, 1)],
        [(1, LONG_AGO, NOW, 0.5, 0.5, 2), (2, LONG_AGO, NOW, None, None, 2)],
        [(1, NOW, NOW, 0.5, 0.5, 1), (2, LONG_AGO, NOW, None, None, 2)],
    ),
}


@pytest.mark.parametrize(
    "has_written", [False, True], ids=["before the write", "after the write"]
)
@pytest.mark.parametrize(
    ("job", "table", "first", "second", "expected"), CASES.values(), ids=CASES.keys()
)
def test_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch, job, table, first, second, expected, has_written
):
    def run_job():
        stream = stream_parquet(spark, str(tmp_path / "inbox"), TABLES[table])
        return job(stream, str(tmp_path / "output"), str(tmp_path / "checkpoint"))

    def inject_failure(write):
        def failing_write(*args):
            if has_written:
                write(*args)
            raise OSError("lost the machine")

        return failing_write

    write_table(tmp_path / "inbox" / "first", table, first)
    run_job()
    write_table(tmp_path / "inbox" / "second", table, second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        patch.setattr(
            IncrementalTable, "append", inject_failure(IncrementalTable.append)
        )
        run_job()
    assert_same_rows(run_job(), expected)


def load_csv_file(spark, home, step, modified_at):
    (home / "inbox" / str(step)).write_text(f"{CSV_HEADER}\n{step}")
    os.utime(home / "inbox" / str(step), (modified_at, modified_at))
    return loaders.load_new_files(
        spark, str(home / "inbox"), str(home / "output"), str(home / "checkpoint")
    )


def decode_topic_file(spark, home, step, modified_at):
    (home / "inbox" / str(step)).write_text(as_json(transaction(step=step)))
    os.utime(home / "inbox" / str(step), (modified_at, modified_at))
    messages = FolderTopic(str(home / "inbox")).subscribe(
        spark, str(home / "checkpoint"), "earliest"
    )
    return loaders.load_decoded_messages(
        messages, str(home / "output"), str(home / "checkpoint")
    )


def decode_parquet_file(spark, home, step, modified_at):
    file = write_table(
        home / "inbox" / str(step),
        "txn_messages",
        [message(step, transaction(step=step))],
    )
    os.utime(file, (modified_at, modified_at))
    messages = stream_parquet(spark, str(home / "inbox"), TABLES["txn_messages"])
    return loaders.load_decoded_messages(
        messages, str(home / "output"), str(home / "checkpoint")
    )


parametrize_readers = pytest.mark.parametrize(
    "deliver", [load_csv_file, decode_topic_file, decode_parquet_file]
)


@parametrize_readers
def test_month_old_file_is_loaded_once_after_restart(spark, tmp_path, deliver):
    (tmp_path / "inbox").mkdir()
    for step, days_old in enumerate([0, 30, 0]):
        loaded_df = deliver(
            spark,
            tmp_path,
            step,
            time.time() - timedelta(days=days_old).total_seconds(),
        )
    assert_same_rows(loaded_df.select("step"), [(0,), (1,), (2,)])


@parametrize_readers
def test_loader_failure_between_write_and_commit_creates_no_duplicates(
    spark, tmp_path, deliver
):
    (tmp_path / "inbox").mkdir()
    for step in range(3):
        loaded_df = deliver(spark, tmp_path, step, time.time())
        for commit_file in (str(step), f".{step}.crc"):
            (tmp_path / "checkpoint" / "commits" / commit_file).unlink()
    assert_same_rows(loaded_df.select("step"), [(0,), (1,), (2,)])


def test_state_partitions_setting_does_not_leak_into_session(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    original_append = IncrementalTable.append

    def append_spy(*args):
        partition_counts.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return original_append(*args)

    monkeypatch.setattr(IncrementalTable, "append", append_spy)
    write_table(tmp_path / "inbox", "scoring_requests", [request(1, NOW, "ok")])
    stream = stream_parquet(spark, str(tmp_path / "inbox"), TABLES["scoring_requests"])
    paths = str(tmp_path / "output"), str(tmp_path / "checkpoint")
    monitors.monitor_request_outcomes(stream, *paths, Schedule(state_partitions=3))
    assert len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*"))) == 3
    assert partition_counts == ["4"]


@pytest.mark.parametrize(
    ("forget_after", "counted"),
    [(timedelta(hours=1), 1), (timedelta(milliseconds=1), 2)],
)
def test_state_expiry_drops_no_rows_but_may_count_late_duplicates(
    spark, tmp_path, forget_after, counted
):
    requests = [
        request(1, NOW, "ok"),
        request(2, LONG_AGO, "ok"),
        request(1, NOW, "ok"),
    ]
    paths = (str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    schedule = Schedule(forget_after=forget_after)
    for i, row in enumerate(requests):
        write_table(tmp_path / "inbox" / str(i), "scoring_requests", [row, row])
        stream = stream_parquet(
            spark, str(tmp_path / "inbox"), TABLES["scoring_requests"]
        )
        intervals_df = monitors.monitor_request_outcomes(stream, *paths, schedule)
    assert_same_rows(
        intervals_df.select("interval_start", "ok_count"),
        [(NOW, counted), (LONG_AGO, 1)],
    )


def test_batch_exceeding_run_duration_still_commits(spark, tmp_path):
    write_table(tmp_path / "inbox", "transactions", [transaction()])
    stream = stream_parquet(spark, str(tmp_path / "inbox"), TABLES["transactions"])
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: time.sleep(5 * batch_df.count())
    )
    batches = run_stream(
        writer, str(tmp_path / "checkpoint"), Schedule(duration=timedelta(seconds=3))
    )
    assert [batch["num_input"] for batch in batches] == [1]


def test_streaming_many_folders_avoids_one_task_per_folder_or_file(spark, tmp_path):
    def get_next_stage_id() -> int:
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .first()
        )

    first_stage_id = get_next_stage_id()
    for batch_steps in (range(60), range(60, 120)):
        for step in batch_steps:
            (tmp_path / "inbox" / str(step)).mkdir(parents=True)
            (tmp_path / "inbox" / str(step) / "a.txt").write_text(
                f"{CSV_HEADER}\n{step}"
            )
        loaded_df = loaders.load_new_files(
            spark, *(str(tmp_path / name) for name in ("inbox", "output", "checkpoint"))
        )
    assert_same_rows(loaded_df.select("step"), zip(range(120)))
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, get_next_stage_id()),
    )
    assert max(stage.numTasks for stage in stages if stage) < 30
