"""Compare each model's champion and challenger on the examples in ``model_predictions`` scored by both."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.jobs.validation import run_promotion_gate
from fraudlens.operators import comparison
from fraudlens.plans.evaluation import CONFUSION_SQL, USABLE_PREDICTIONS_SQL
from fraudlens.sources.tables import load_table, write_csv
from fraudlens.sources.workspace import create_workspace
from fraudlens.stores.registry import ModelRegistry

BY_MODEL = ["model_name"]


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both versions' predicted classes and the true label to CSV, and read them back."""
    return write_csv(
        _load_prediction_pairs(spark, data_dir),
        f"{create_workspace(spark, 'comparison')}/pairs",
    )


PAIR_PREDICTIONS_SQL = f"""
WITH scored AS (
    FROM {USABLE_PREDICTIONS_SQL}
    JOIN (FROM model_versions QUALIFY version = max(version) OVER (PARTITION BY model_name, stage)) USING (run_id)
)
SELECT model_name, example_id, champion.is_fraud AS y_true,
    champion.predicted AS champion_class, challenger.predicted AS challenger_class
FROM scored AS champion JOIN scored AS challenger USING (model_name, example_id)
WHERE champion.stage = 'Production' AND challenger.stage = 'None'
"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and AUC for both versions, and the challenger's gain in each."""
    return comparison.metric_differences(_pair_counts(spark, data_dir), BY_MODEL)


COMPARE_MODELS_SQL = f"""
WITH sides AS (
    SELECT model_name, y_true AS is_fraud, unnest(['champion', 'challenger']) AS side,
        unnest([champion_class, challenger_class]) AS predicted
    FROM ({PAIR_PREDICTIONS_SQL})
), metrics AS (
    SELECT model_name, side, unnest(['accuracy', 'precision', 'recall', 'f1', 'auc']) AS metric,
        unnest([(tp + tn) / (tp + fp + fn + tn), tp / greatest(tp + fp, 1), tp / greatest(tp + fn, 1),
            2 * tp / greatest(2 * tp + fp + fn, 1),
            if(tp + fn > 0 AND fp + tn > 0, (tp / (tp + fn) + tn / (fp + tn)) / 2, 0)]) AS value
    FROM (SELECT model_name, side, {CONFUSION_SQL} FROM sides GROUP BY model_name, side)
)
SELECT model_name, metric, max(value) FILTER (side = 'champion') AS champion_value,
    max(value) FILTER (side = 'challenger') AS challenger_value, challenger_value - champion_value AS difference
FROM metrics GROUP BY model_name, metric
"""


def mcnemar_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for a significant difference between the two versions' error rates."""
    test_results = comparison.with_mcnemar(_pair_counts(spark, data_dir))
    return test_results.select(
        *BY_MODEL, *comparison.AGREEMENT_COLUMNS, "statistic", "p_value"
    )


# DuckDB also lacks erfc, so approximate the normal tail by applying the midpoint rule to Craig's integral.
MCNEMAR_TEST_SQL = f"""
SELECT * EXCLUDE (tail), if(tail < 1e-300, 0, tail) AS p_value
FROM (
    SELECT *, list_avg([exp(-statistic / 2 / sin((n + 0.5) * pi() / 20000) ** 2) FOR n IN range(10000)]) AS tail
    FROM (
        SELECT model_name,
            count(*) FILTER (champion_class = y_true AND challenger_class = y_true) AS both_right,
            count(*) FILTER (champion_class <> y_true AND challenger_class = y_true) AS only_challenger_right,
            count(*) FILTER (champion_class = y_true AND challenger_class <> y_true) AS only_champion_right,
            count(*) FILTER (champion_class <> y_true AND challenger_class <> y_true) AS both_wrong,
            coalesce((abs(only_challenger_right - only_champion_right) - 1) ** 2
                / nullif(only_challenger_right + only_champion_right, 0), 0) AS statistic
        FROM ({PAIR_PREDICTIONS_SQL}) GROUP BY model_name
    )
)
"""


def bootstrap_recall_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for the challenger's fraud recall gain from 1,000 paired resamples."""
    intervals = comparison.with_recall_interval(_pair_counts(spark, data_dir))
    return intervals.select(
        *BY_MODEL, "fraud_count", "recall_diff", "diff_mean", "ci_low", "ci_high"
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to promote each model's challenger, and apply the decisions to a copy of the registry."""
    registry = ModelRegistry(spark, create_workspace(spark, "registry"))
    registry.import_versions(load_table(spark, data_dir, "model_versions"))
    return run_promotion_gate(
        load_table(spark, data_dir, "model_predictions"), registry.path, gate_run=1
    )


def _load_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions, versions = (
        load_table(spark, data_dir, name)
        for name in ("model_predictions", "model_versions")
    )
    return comparison.pair_stored_predictions(predictions, versions)


def _pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.pair_counts(_load_prediction_pairs(spark, data_dir), BY_MODEL)
