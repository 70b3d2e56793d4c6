"""End-to-end pipeline from raw files through model training to streaming predictions."""

from pyspark.sql import SparkSession

from fraudlens.jobs.cleaning import clean_table
from fraudlens.jobs.training import train_forest
from fraudlens.sources.topics import Sink, Source
from fraudlens.stores.registry import ModelVersion
from fraudlens.streaming.running import Schedule
from fraudlens.streaming.scorer import score_stream


def clean_train_and_score(
    spark: SparkSession,
    raw_dir: str,
    source: Source,
    sink: Sink,
    home: str,
    run_key: str,
    schedule: Schedule = Schedule(),
) -> ModelVersion:
    """Clean raw CSV files, train and register a random forest, and score a topic with the Production model.

    Each stage reads the previous stage's output under ``home``, and a failure stops all downstream stages.
    A retry with the same ``run_key`` rewrites the same cleaned table, reuses the registered version and
    resumes the stream from its checkpoint. Returns the trained model version.
    """
    cleaned_path = f"{home}/cleaned"
    registry_path = f"{home}/registry"
    clean_table(spark, raw_dir, cleaned_path, input_format="csv")
    version = train_forest(spark, cleaned_path, registry_path, run_key=run_key)
    score_stream(
        spark,
        source,
        sink,
        registry_path,
        f"{home}/scorer-checkpoint",
        start="earliest",
        schedule=schedule,
    )
    return version
