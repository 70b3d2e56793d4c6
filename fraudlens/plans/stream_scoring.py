"""Stream scoring on a replay of ``txn_messages`` with a newly trained random forest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudlens.functions.timestamps import timestamp
from fraudlens.jobs.end_to_end import clean_train_and_score
from fraudlens.operators.messages import decode_predictions
from fraudlens.operators.versions import PROMOTE
from fraudlens.plans.cleaning import write_cleaned_table
from fraudlens.plans.files import unpack_source_files
from fraudlens.plans.forests import (
    register_production_forest,
    register_champion_and_challenger,
)
from fraudlens.sources.tables import load_table
from fraudlens.sources.topics import FolderTopic, RecordedTopic
from fraudlens.sources.workspace import create_workspace
from fraudlens.stores.registry import ModelRegistry
from fraudlens.streaming.replay import replay_rows
from fraudlens.streaming.scorer import score_stream

ROLLOVER_TIME = datetime(2024, 3, 31)


def score_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Production model's decoded predictions, restarting the scorer from its checkpoint mid-stream."""
    registry_path, _ = register_production_forest(spark, data_dir)
    work_dir = create_workspace(spark, "scorer")
    sink = FolderTopic(f"{work_dir}/predictions")
    for input_dir in replay_rows(
        load_table(spark, data_dir, "txn_messages"), arrivals=2
    ):
        score_stream(
            spark,
            RecordedTopic(input_dir),
            sink,
            registry_path,
            f"{work_dir}/checkpoint",
            start="earliest",
        )
    return decode_predictions(sink.read(spark)).drop("probability", "model_version")


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first day with the champion, promote the challenger, and resume with the second day."""
    registry_path, challenger = register_champion_and_challenger(
        spark, write_cleaned_table(spark, data_dir)
    )
    work_dir = create_workspace(spark, "scorer")
    sink = FolderTopic(f"{work_dir}/predictions")
    day = (col("arrived_at") >= timestamp(ROLLOVER_TIME)).cast("int")
    for index, input_dir in enumerate(
        replay_rows(
            load_table(spark, data_dir, "txn_messages"), arrivals=2, arrival=day
        )
    ):
        if index == 1:
            ModelRegistry(spark, registry_path).decide(challenger, PROMOTE)
        score_stream(
            spark,
            RecordedTopic(input_dir),
            sink,
            registry_path,
            f"{work_dir}/checkpoint",
            start="earliest",
        )
    return _read_predictions(spark, sink).select(
        "message_id", "isfraud", "model_version", "probability", "prediction"
    )


def raw_files_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: clean the raw files, train and promote a random forest, and score the messages."""
    work_dir = create_workspace(spark, "platform")
    sink = FolderTopic(f"{work_dir}/predictions")
    (input_dir,) = replay_rows(load_table(spark, data_dir, "txn_messages"), arrivals=1)
    raw_dir = unpack_source_files(spark, data_dir)
    training_run = clean_train_and_score(
        spark, raw_dir, RecordedTopic(input_dir), sink, work_dir, run_key="first"
    )
    rows_total = (
        lit(training_run.params["rows_total"]).cast("bigint").alias("rows_total")
    )
    predictions_df = _read_predictions(spark, sink)
    return predictions_df.select(
        "message_id",
        "isfraud",
        "probability",
        "prediction",
        "model_version",
        rows_total,
    )


def _read_predictions(spark: SparkSession, sink: FolderTopic) -> DataFrame:
    return decode_predictions(sink.read(spark)).withColumn(
        "prediction", col("predicted_fraud").cast("int")
    )
