"""Logistic regression baseline for a numeric table where every column except the label and ID is a feature."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudlens.functions.classification import COUNT_COLUMNS, Confusion
from fraudlens.functions.numeric import is_finite
from fraudlens.functions.transactions import is_labelled
from fraudlens.operators.evaluation import SCORE, classification_report, score_summary
from fraudlens.operators.models import (
    fit_logistic,
    logistic_features,
    score,
    score_valid_requests,
)
from fraudlens.operators.requests import parse_feature_lists
from fraudlens.operators.splits import STRATIFIED_TEST_FRACTION, with_stratified_split
from fraudlens.session import run_concurrently
from fraudlens.sources.tables import read_inferred_csv, require_input, resolve_format
from fraudlens.sources.workspace import cached, materialise
from fraudlens.stores.registry import ModelRegistry, promote_always
from fraudlens.stores.run_log import Run, generate_run_id

log = logging.getLogger(__name__)

BASELINE_MODEL = "logistic_baseline"


@dataclass(frozen=True)
class NumericTable:
    """A prepared table in Parquet or header CSV."""

    path: str
    label: str = "is_fraud"
    key: str = "transaction_id"

    def read(self, spark: SparkSession) -> tuple[DataFrame, list[str]]:
        """Return the rows with finite features and a 0/1 label, along with the feature column names.

        CSV input is materialised as Parquet so that it is parsed only once, as the jobs make several passes.
        """
        require_input(spark, self.path, "the prepared table")
        is_parquet = resolve_format(self.path) == "parquet"
        df = (
            spark.read.parquet(self.path)
            if is_parquet
            else materialise(read_inferred_csv(spark, self.path))
        )
        feature_cols = [
            name for name in df.columns if name not in (self.label, self.key)
        ]
        return (
            df.filter(is_finite(*feature_cols) & is_labelled(self.label)),
            feature_cols,
        )


def train_baseline(
    spark: SparkSession,
    table: NumericTable,
    registry_path: str,
    test_share: float = STRATIFIED_TEST_FRACTION,
) -> DataFrame:
    """Fit the baseline on a stratified split, log its test metrics and promote it to Production.

    If ``test_share`` is 0, all rows are used for training. Returns every valid row with its ``split`` and scores.
    """
    valid_df, feature_cols = table.read(spark)
    if test_share:
        split_df = with_stratified_split(valid_df, table.label, table.key, test_share)
    else:
        split_df = valid_df.withColumn("split", lit("train"))
    model = fit_logistic(
        split_df.filter(col("split") == "train"), feature_cols, table.label
    )
    scored_df = score(model, split_df)

    def compute_test_metrics() -> dict[str, float]:
        return (
            _report_metrics(scored_df.filter(col("split") == "test"), table.label)
            if test_share
            else {}
        )

    registry = ModelRegistry(spark, registry_path)
    artifact, metrics = run_concurrently(
        spark, [lambda: registry.save(model), compute_test_metrics]
    )
    params = {
        "features": ",".join(feature_cols),
        "label": table.label,
        "test_share": test_share,
    }
    registry.register(
        Run(generate_run_id(None), BASELINE_MODEL, None, params, metrics),
        artifact,
        promote_always,
    )
    return scored_df


def evaluate_baseline(
    spark: SparkSession, table: NumericTable, registry_path: str
) -> DataFrame:
    """One row of counts and metrics for the saved baseline on a whole prepared table."""
    valid_df, _ = table.read(spark)
    summary_df = score_summary(
        score(_load_baseline_model(spark, registry_path), valid_df), label=table.label
    )
    confusion = Confusion.from_columns()
    return summary_df.select(
        *confusion.columns("row_count"),
        confusion.support.alias("fraud_count"),
        *COUNT_COLUMNS,
        *confusion.columns("precision", "recall", "f1"),
        "auc",
    )


def score_feature_requests(requests_df: DataFrame, registry_path: str) -> DataFrame:
    """Score feature-list requests with the saved baseline. A probability of exactly 0.5 counts as fraud here."""
    model = _load_baseline_model(requests_df.sparkSession, registry_path)
    feature_cols = logistic_features(model)
    return score_valid_requests(
        model,
        parse_feature_lists(requests_df, feature_cols),
        feature_cols,
        inclusive=True,
    )


def _load_baseline_model(spark: SparkSession, registry_path: str) -> PipelineModel:
    registry = ModelRegistry(spark, registry_path)
    return registry.load(registry.resolve(BASELINE_MODEL))


def _report_metrics(test_df: DataFrame, label: str) -> dict[str, float]:
    with cached(test_df.select(label, SCORE)) as scores_df:
        report_rows = classification_report(
            score_summary(scores_df, label=label), by=["auc"]
        ).collect()
    metrics = {"auc": report_rows[0].auc}
    for row in report_rows:
        log.info("%-12s precision %.4f  recall %.4f  f1 %.4f  support %d", *row[1:])
        metrics |= {
            f"{row.report_line}_{name}": row[name]
            for name in ("precision", "recall", "f1")
        }
    log.info("ROC AUC on the test rows: %s", metrics["auc"])
    return metrics
