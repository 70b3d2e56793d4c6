import json
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from fraudlens.functions.transactions import is_scorable
from fraudlens.jobs.end_to_end import clean_train_and_score
from fraudlens.operators.messages import decode_predictions, decode_transactions
from fraudlens.operators.models import TrainingDataError, score
from fraudlens.plans import stream_scoring
from fraudlens.plans.messages import publish_transactions
from fraudlens.sources.tables import load_table
from fraudlens.sources.topics import FolderTopic, to_message_log, resolve_topic
from fraudlens.streaming import scorer
from fraudlens.streaming.running import Schedule
from fraudlens.streaming.scorer import publish_table, score_stream
from tests.support import (
    CSV_HEADER,
    NAN,
    as_json,
    as_tuples,
    assert_same_rows,
    pairwise_auc,
    transaction,
    write_table,
)


@pytest.fixture(scope="module")
def in_batch(spark, data_dir, forest):
    """Return the sample messages scored in batch mode."""
    decoded_df = decode_transactions(
        load_table(spark, data_dir, "txn_messages"), ["message_id", "arrived_at"]
    )
    return score(forest, decoded_df.where(is_scorable()))


@pytest.fixture
def topics(tmp_path):
    return FolderTopic(str(tmp_path / "in")), FolderTopic(str(tmp_path / "out"))


def compute_auc(predictions_df) -> float:
    return pairwise_auc(
        *zip(
            *predictions_df.where("isfraud IN (0, 1)")
            .select("isfraud", "probability")
            .collect()
        )
    )


def test_published_rows_round_trip_unchanged(spark, odd_dir):
    start_time = time.time()
    published_df = publish_transactions(spark, odd_dir)
    assert_same_rows(
        published_df.drop("event_ts"), load_table(spark, odd_dir, "transactions")
    )
    assert all(
        start_time <= sent_at <= time.time()
        for (sent_at,) in as_tuples(published_df.select("event_ts"))
    )


def test_publish_table_requires_parquet_file(spark, tmp_path, topics):
    (tmp_path / "empty").mkdir()
    for folder in ("empty", "absent"):
        with pytest.raises(FileNotFoundError):
            publish_table(spark, str(tmp_path / folder), topics[0])


def test_resumed_stream_matches_batch_predictions(spark, data_dir, in_batch):
    start_time = int(time.time())
    streamed_df = stream_scoring.score_transaction_stream(spark, data_dir)
    expected_df = in_batch.select(
        "message_id", "step", "type", "amount", "isfraud", "prediction", "event_ts"
    )
    assert_same_rows(streamed_df.drop("processed_ts_ms"), expected_df)

    labelled = streamed_df.where("isfraud IN (0, 1)").toPandas()
    assert set(labelled.processed_ts_ms) <= {
        1000 * second for second in range(start_time, int(time.time()) + 1)
    }
    assert labelled[labelled.isfraud == 1].predicted_fraud.mean() >= 0.5
    assert labelled[labelled.predicted_fraud == 1].isfraud.mean() >= 0.5


def test_promoted_model_resumes_from_previous_checkpoint(spark, data_dir, in_batch):
    streamed_df = stream_scoring.stream_model_rollover(spark, data_dir)
    expected_df = in_batch.withColumn(
        "model_version", expr("if(arrived_at < timestamp_ntz '2024-03-31', 1, 2)")
    )
    columns = [
        "message_id",
        "model_version",
        expr("if(model_version = 2, probability, NULL)"),
    ]
    assert_same_rows(streamed_df.select(columns), expected_df.select(columns))
    assert all(
        compute_auc(streamed_df.where(col("model_version") == version)) >= 0.8
        for version in (1, 2)
    )


def test_start_at_latest_skips_only_messages_before_first_run(
    spark, trained, tmp_path, topics, job_log
):
    source, sink = topics
    for step in (1, 2):
        rows = [
            transaction(step=step, type=None),
            transaction(step=step, oldbalancedest=NAN),
        ]
        assert (
            publish_table(
                spark, write_table(tmp_path / str(step), "transactions", rows), source
            )
            == 2
        )
        score_stream(
            spark, source, sink, trained, str(tmp_path / "checkpoint"), start="latest"
        )
    (message,) = (json.loads(row.value) for row in sink.read(spark).collect())
    assert message["step"] == 2 and "type" not in message
    assert "processed per second" in job_log.text


def test_timed_run_processes_batches_and_stops(
    spark, trained, tmp_path, topics, job_log
):
    source, sink = topics
    for step in (1, 2):
        publish_table(
            spark,
            write_table(tmp_path / str(step), "transactions", [transaction(step=step)]),
            source,
        )
    schedule = Schedule(
        duration=timedelta(seconds=15), trigger_interval=timedelta(milliseconds=100)
    )
    score_stream(
        spark,
        source,
        sink,
        trained,
        str(tmp_path / "state"),
        start="earliest",
        schedule=schedule,
        intake=1,
    )
    assert_same_rows(decode_predictions(sink.read(spark)).select("step"), [(1,), (2,)])
    assert "2 messages in 2 batches" in job_log.text


def test_model_trained_on_raw_files_detects_fraud_in_stream(spark, data_dir, in_batch):
    predictions_df = stream_scoring.raw_files_to_predictions(spark, data_dir)
    assert_same_rows(
        predictions_df.select("message_id", "isfraud"),
        in_batch.select("message_id", "isfraud"),
    )
    assert compute_auc(predictions_df) >= 0.8


def test_end_to_end_pipeline_reads_raw_files_from_one_flat_folder(
    spark, tmp_path, monkeypatch
):
    entries = []

    def pipeline_spy(session, raw_folder, *args, **kwargs):
        entries.extend(Path(raw_folder).iterdir())
        return clean_train_and_score(session, raw_folder, *args, **kwargs)

    monkeypatch.setattr(stream_scoring, "clean_train_and_score", pipeline_spy)
    now = datetime(2024, 3, 30)
    lines = (",".join(map(str, transaction(step=step))) for step in range(100))
    files = [
        (f"source/{n}/a.txt", now, f"{CSV_HEADER}\n{line}")
        for n, line in enumerate(lines)
    ]
    write_table(tmp_path, "raw_files", files)
    write_table(tmp_path, "txn_messages", [(7, 0, now, as_json(transaction()))])
    predictions_df = stream_scoring.raw_files_to_predictions(spark, str(tmp_path))
    assert_same_rows(predictions_df.select("message_id", "rows_total"), [(7, 100)])
    assert [entry.is_file() for entry in entries] == [True] * 100


def test_failed_stage_skips_downstream_stages_and_retries_are_idempotent(
    spark, tmp_path, topics
):
    source, sink = topics
    raw_file = tmp_path / "raw.txt"
    publish_table(spark, write_table(tmp_path, "transactions", [transaction()]), source)

    def run_pipeline(row_count: int) -> int:
        lines = (
            ",".join(map(str, transaction(step=step))) for step in range(row_count)
        )
        raw_file.write_text("\n".join([CSV_HEADER, *lines]))
        return clean_train_and_score(
            spark, str(raw_file), source, sink, str(tmp_path / "home"), "monday"
        ).version

    with pytest.raises(TrainingDataError):
        run_pipeline(99)
    assert not Path(sink.path).exists()
    assert [run_pipeline(100), run_pipeline(100)] == [1, 1]
    assert sink.read(spark).count() == 1


@pytest.mark.parametrize(("input_rps", "warns"), [(105.0, False), (106.0, True)])
def test_scorer_warns_of_growing_backlog(
    spark, trained, tmp_path, monkeypatch, job_log, input_rps, warns
):
    progress = {
        "polled_at": datetime(2024, 3, 30),
        "batch_id": 0,
        "processed_rps": 100.0,
        "num_input": 500,
    }
    monkeypatch.setattr(
        scorer, "run_stream", lambda *args: [progress | {"input_rps": input_rps}]
    )
    source = FolderTopic(str(tmp_path))
    sink = FolderTopic(str(tmp_path / "out"))
    score_stream(
        spark, source, sink, trained, str(tmp_path / "state"), start="earliest"
    )
    assert ("a backlog is growing" in job_log.text) == warns


def test_kafka_uri_resolves_to_connector_options():
    topic = resolve_topic(
        "kafka://one.example:9091,two.example:9091/payments",
        {"kafka.security.protocol": "SASL_SSL"},
    )
    assert topic.source_options("earliest", None) == {
        "kafka.bootstrap.servers": "one.example:9091,two.example:9091",
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5000",
        "kafka.security.protocol": "SASL_SSL",
    }
    assert topic.sink_options()["topic"] == "payments"
    assert "SASL" not in repr(
        topic
    ), "options may hold credentials, and topics are logged"


def test_kafka_message_ids_are_unique_across_partitions(spark):
    sent = datetime(2024, 3, 30, 12, tzinfo=UTC)
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records = spark.createDataFrame(
        [(partition, 7, sent, "é".encode()) for partition in (0, 1)], schema
    )
    arrived = sent.replace(tzinfo=None)
    assert as_tuples(to_message_log(records)) == [
        (7, 0, arrived, "é"),
        (2**48 + 7, 1, arrived, "é"),
    ]
