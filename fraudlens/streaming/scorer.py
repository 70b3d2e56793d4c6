"""Publish transactions to a topic, and score a topic with the Production model."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from fraudlens.jobs.scoring import score_with_version
from fraudlens.operators.messages import (
    decode_transactions,
    encode_predictions,
    encode_transactions,
)
from fraudlens.operators.throughput import summarise_runs
from fraudlens.schemas import TABLES
from fraudlens.sources.tables import read_transactions, require_input
from fraudlens.sources.topics import Sink, Source
from fraudlens.sources.workspace import create_literal_df
from fraudlens.stores.registry import DEFAULT_MODEL, ModelRegistry
from fraudlens.streaming.running import Schedule, run_stream

log = logging.getLogger(__name__)


def publish_table(spark: SparkSession, source: str, topic: Sink) -> int:
    """Publish each row of a Parquet transaction table as JSON from the executors and return the message count."""
    require_input(spark, source, "the transaction table")
    observation = Observation()
    topic.publish(
        encode_transactions(read_transactions(spark, source)).observe(
            observation, count("*").alias("messages")
        )
    )
    log.info("sent %d messages to %s", observation.get["messages"], topic)
    return observation.get["messages"]


def build_scoring_writer(
    messages: DataFrame, sink: Sink, registry_path: str, model_name: str = DEFAULT_MODEL
) -> DataStreamWriter:
    """Decode, score and encode messages without state or shuffles. The Production model is loaded once, at call time."""
    registry = ModelRegistry(messages.sparkSession, registry_path)
    scored_df = score_with_version(
        decode_transactions(messages), registry, registry.resolve(model_name)
    )
    return sink.writer(encode_predictions(scored_df))


def score_stream(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    registry_path: str,
    checkpoint: str,
    model_name: str = DEFAULT_MODEL,
    start: str = "latest",
    schedule: Schedule = Schedule(),
    intake: int | None = None,
) -> None:
    """Write one prediction message per transaction message with finite numeric values, then log a summary.

    ``start`` applies only to a new checkpoint. A restart resumes from the checkpoint with the current
    Production version, so promoting a model neither rescores nor skips messages.
    """
    writer = build_scoring_writer(
        source.subscribe(spark, checkpoint, start, intake),
        sink,
        registry_path,
        model_name,
    )
    batches = run_stream(writer, checkpoint, schedule)
    summary = summarise_runs(
        create_literal_df(spark, batches, TABLES["stream_progress"])
    ).first()
    if summary is None:
        log.info("no messages arrived")
        return
    log.info(
        "%(total_rows)d messages in %(batch_count)d batches; per second, %(avg_input_rps).1f arrived "
        "(at most %(max_input_rps).1f) and %(avg_processed_rps).1f were processed (at most %(max_processed_rps).1f)",
        summary.asDict(),
    )
    if summary.has_backlog:
        log.warning(
            "messages arrive faster than they are processed, so a backlog is growing"
        )
