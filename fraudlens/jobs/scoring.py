"""Batch scoring of transactions with a registered random forest, and of requests with the scoring service's logic."""

import logging
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from fraudlens.functions.transactions import is_scorable
from fraudlens.operators.heuristics import with_rule_flags
from fraudlens.operators.models import (
    SERVING_FOREST_SIZE,
    TrainingDataError,
    fit_serving_forest,
    score_valid_requests,
)
from fraudlens.operators.requests import parse_transaction_requests
from fraudlens.operators.versions import PRODUCTION
from fraudlens.schemas import MONEY_COLUMNS
from fraudlens.sources.tables import check_locations, read_transactions, write_parquet
from fraudlens.stores.registry import (
    DEFAULT_MODEL,
    ModelRegistry,
    ModelVersion,
    promote_always,
)
from fraudlens.stores.run_log import Run, generate_run_id

log = logging.getLogger(__name__)

# The scoring service's registered model name, and the API version reported in its responses.
SERVING_MODEL = "serving_forest"
API_VERSION = "1.0.0"


def score_with_version(
    transactions_df: DataFrame, registry: ModelRegistry, version: ModelVersion
) -> DataFrame:
    """Load a model version and score the batch or streaming rows with finite features. Also adds ``model_version``."""
    log.info("scoring with version %d of %s", version.version, version.model_name)
    scored_df = registry.scorer(version)(transactions_df.filter(is_scorable()))
    return scored_df.withColumn("model_version", lit(version.version).cast("int"))


def score_table(
    spark: SparkSession,
    source: str,
    target: str,
    registry_path: str,
    model_name: str = DEFAULT_MODEL,
    stage: str = PRODUCTION,
    version: int | None = None,
) -> DataFrame:
    """Score a transaction table with the given version, or the latest in ``stage``, and write the result to Parquet."""
    check_locations(spark, source, target)
    registry = ModelRegistry(spark, registry_path)
    model_version = registry.resolve(model_name, stage, version)
    return write_parquet(
        score_with_version(read_transactions(spark, source), registry, model_version),
        target,
    )


def read_rule_examples(spark: SparkSession, source: str) -> DataFrame:
    """Read the serving model's training data: uncleaned transactions with finite features, plus ``rule_label``."""
    return with_rule_flags(read_transactions(spark, source).filter(is_scorable()))


def train_serving_model(
    spark: SparkSession, source: str, registry_path: str
) -> ModelVersion:
    """Fit the compact random forest on labels from the large-transfer rule and promote it to Production."""
    examples_df = read_rule_examples(spark, source)
    row_count, positive_rate = examples_df.agg(count("*"), avg("rule_label")).first()
    if not row_count:
        raise TrainingDataError(f"{source} has no transaction with finite numbers")
    log.info(
        "training on %d rows, of which %.2f%% meet the rule",
        row_count,
        100 * positive_rate,
    )
    registry = ModelRegistry(spark, registry_path)
    params = {
        **asdict(SERVING_FOREST_SIZE),
        "rows_total": row_count,
        "label": "rule_label",
    }
    run = Run(
        generate_run_id(None),
        SERVING_MODEL,
        None,
        params,
        {"positive_share": positive_rate},
    )
    model = fit_serving_forest(examples_df, "rule_label", row_count=row_count)
    return registry.register(run, registry.save(model), promote_always)


def load_serving_model(
    spark: SparkSession, registry_path: str, training_source: str
) -> PipelineModel:
    """Load the saved serving model, training one on ``training_source`` only if none exists."""
    registry = ModelRegistry(spark, registry_path)
    existing_version = registry.find(SERVING_MODEL, stage=PRODUCTION)
    return registry.load(
        existing_version or train_serving_model(spark, training_source, registry_path)
    )


def score_transaction_requests(
    requests_df: DataFrame, registry_path: str, training_source: str
) -> DataFrame:
    """Validate and score request bodies. A rejected request keeps its ``errors`` and gets null scores."""
    model = load_serving_model(requests_df.sparkSession, registry_path, training_source)
    scored_df = score_valid_requests(
        model, parse_transaction_requests(requests_df), ["step", *MONEY_COLUMNS]
    )
    return scored_df.select(
        *(name for name in requests_df.columns if name != "body"),
        "status",
        "errors",
        "probability",
        col("prediction").alias("is_fraud"),
        when(col("status") == "scored", API_VERSION).alias("api_version"),
    )
