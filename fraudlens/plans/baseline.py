"""Queries for the class-weighted logistic regression baseline on ``labelled_payments``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudlens.jobs.balancing import (
    compare_strategies,
    oversample_table,
    undersample_table,
)
from fraudlens.jobs.baseline import (
    NumericTable,
    evaluate_baseline,
    score_feature_requests,
    train_baseline,
)
from fraudlens.operators.models import TrainingDataError, fit_logistic, logistic_terms
from fraudlens.operators.requests import FEATURES_ROUTE, get_route_requests
from fraudlens.sources.tables import load_table, table_path
from fraudlens.sources.workspace import create_literal_df, create_workspace

# Convergence tolerance small enough that the solver stops only at the limit of double precision.
FULL_PRECISION = 1e-12


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on all payments and return its scales and coefficients. Empty if a class is missing."""
    table = _payments(data_dir)
    payments, feature_cols = table.read(spark)
    try:
        terms = logistic_terms(
            fit_logistic(payments, feature_cols, table.label, FULL_PRECISION)
        )
    except TrainingDataError:
        terms = []
    return create_literal_df(
        spark, terms, "term string, feature_scale double, coefficient double"
    )


def train_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the baseline on a stratified split, and return each payment's split and score."""
    scored = train_baseline(
        spark, _payments(data_dir), create_workspace(spark, "registry")
    )
    return scored.select(
        "transaction_id", "is_fraud", "split", "probability", "prediction"
    )


def evaluate_saved_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the baseline, then reload it and evaluate it on the full table."""
    registry_path = create_workspace(spark, "registry")
    train_baseline(spark, _payments(data_dir), registry_path)
    return evaluate_baseline(spark, _payments(data_dir), registry_path)


def score_feature_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests that contain a raw feature vector, using a baseline fitted on all payments."""
    registry_path = create_workspace(spark, "registry")
    train_baseline(spark, _payments(data_dir), registry_path, test_share=0)
    requests = get_route_requests(
        load_table(spark, data_dir, "scoring_requests"), FEATURES_ROUTE
    )
    return score_feature_requests(requests, registry_path).select(
        "request_id",
        "status",
        col("probability").alias("fraud_probability"),
        col("prediction").alias("is_fraud"),
    )


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the majority class and flag the payments retained in the balanced table."""
    flagged = undersample_table(
        spark, _payments(data_dir), f"{create_workspace(spark, 'balancing')}/balanced"
    )
    return flagged.select("transaction_id", "is_fraud", "is_kept")


def oversample_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return synthetic rows that balance the classes, interpolating each fraud with one of its 5 nearest neighbours."""
    return oversample_table(
        spark, _payments(data_dir), f"{create_workspace(spark, 'balancing')}/balanced"
    )


def compare_balancing_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline with no balancing, class weights, undersampling and oversampling on the same test set."""
    return compare_strategies(
        spark, _payments(data_dir), create_workspace(spark, "registry")
    )


def _payments(data_dir: str) -> NumericTable:
    return NumericTable(table_path(data_dir, "labelled_payments"))
