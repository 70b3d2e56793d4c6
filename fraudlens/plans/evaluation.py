"""Evaluation metrics for each model version, computed from the scores in ``model_predictions``.

A prediction is valid if its label is 0 or 1 and its score is in [0, 1]. Duplicates are counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fraudlens.functions.classification import Confusion, predicted_class
from fraudlens.operators import evaluation
from fraudlens.operators.evaluation import SCORE, deduplicate_predictions
from fraudlens.operators.lookups import lookup
from fraudlens.operators.ordering import Ranges
from fraudlens.operators.versions import PRODUCTION, get_latest_per_stage
from fraudlens.sources.tables import load_table
from fraudlens.sources.workspace import materialise

BY_RUN = ["run_id"]

USABLE_PREDICTIONS_SQL = """(
    SELECT DISTINCT *, (probability > 0.5)::INTEGER AS predicted
    FROM model_predictions WHERE is_fraud IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability))"""
CONFUSION_SQL = """
    count(*) FILTER (is_fraud = 1 AND predicted = 1) AS tp, count(*) FILTER (is_fraud = 0 AND predicted = 1) AS fp,
    count(*) FILTER (is_fraud = 1 AND predicted = 0) AS fn, count(*) FILTER (is_fraud = 0 AND predicted = 0) AS tn"""
CLASS_SCORES_SQL = f"""(
    SELECT run_id, class, count(*) FILTER (is_fraud = class) AS support,
        count(*) FILTER (is_fraud = class AND predicted = class) AS hits,
        hits / greatest(count(*) FILTER (predicted = class), 1) AS precision, hits / greatest(support, 1) AS recall,
        if(hits = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
    FROM (SELECT *, unnest(list_distinct([is_fraud, predicted])) AS class FROM {USABLE_PREDICTIONS_SQL})
    GROUP BY run_id, class)"""
# ``half_wins`` is twice the Mann-Whitney U statistic, computed from the sum of the fraud rows' mid-ranks.
RANK_SUMS_SQL = f"""(
    SELECT run_id, {CONFUSION_SQL}, tp + fn AS positives, fp + tn AS negatives,
        sum(is_fraud * twice_rank) - positives * (positives + 1) AS half_wins,
        half_wins / nullif(2 * positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER by_score + count(*) OVER by_score AS twice_rank
        FROM {USABLE_PREDICTIONS_SQL} WINDOW by_score AS (PARTITION BY run_id ORDER BY probability)
    ) GROUP BY run_id)"""


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored probability with a strict and an inclusive threshold, which differ only at 0.5."""
    predictions = (
        load_table(spark, data_dir, "model_predictions")
        .select("example_id", "run_id", SCORE)
        .distinct()
    )
    return predictions.withColumns(
        {
            "strict_class": predicted_class(SCORE),
            "inclusive_class": predicted_class(SCORE, inclusive=True),
        }
    )


THRESHOLD_PREDICTIONS_SQL = """
SELECT DISTINCT example_id, run_id, probability,
    if(is_valid, (probability > 0.5)::INTEGER, NULL) AS strict_class,
    if(is_valid, (probability >= 0.5)::INTEGER, NULL) AS inclusive_class
FROM (SELECT *, probability BETWEEN 0 AND 1 AND NOT isnan(probability) AS is_valid FROM model_predictions)
"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, accuracy, fraud precision, recall and F1, and hard-label AUC."""
    metric_cols = Confusion.from_columns().columns(
        "accuracy", "precision", "recall", "f1", "hard_auc"
    )
    return _counts_by_run(spark, data_dir).select("*", *metric_cols)


BINARY_METRICS_SQL = f"""
SELECT run_id, {CONFUSION_SQL}, (tp + tn) / count(*) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    if(count(DISTINCT is_fraud) = 2, (recall + tn / (tn + fp)) / 2, 0) AS hard_auc
FROM {USABLE_PREDICTIONS_SQL} GROUP BY run_id
"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's support-weighted precision, recall and F1, as logged by the training job."""
    metric_names = (
        "row_count",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )
    return _counts_by_run(spark, data_dir).select(
        *BY_RUN, *Confusion.from_columns().columns(*metric_names)
    )


WEIGHTED_METRICS_SQL = f"""
SELECT run_id, sum(support)::BIGINT AS row_count, sum(hits) / row_count AS accuracy,
    sum(support * precision) / row_count AS weighted_precision, sum(support * recall) / row_count AS weighted_recall,
    sum(support * f1) / row_count AS weighted_f1
FROM {CLASS_SCORES_SQL} GROUP BY run_id
"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's classification report: per-class metrics, accuracy, and macro and weighted averages."""
    return evaluation.classification_report(_counts_by_run(spark, data_dir), BY_RUN)


CLASS_REPORT_SQL = f"""
WITH classes AS {CLASS_SCORES_SQL}
SELECT run_id, 'class_' || class AS report_line, precision, recall, f1, support FROM classes
UNION ALL
SELECT run_id, 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted_avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each run."""
    predictions = load_table(spark, data_dir, "model_predictions")
    summary = evaluation.score_summary(
        deduplicate_predictions(predictions), BY_RUN, ranges=_score_ranges(predictions)
    )
    return summary.select(*BY_RUN, "positives", "negatives", "auc")


ROC_AUC_SQL = f"SELECT run_id, positives, negatives, auc FROM {RANK_SUMS_SQL}"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's area under the ROC curve from a fixed-size histogram of its scores."""
    predictions = deduplicate_predictions(
        load_table(spark, data_dir, "model_predictions")
    )
    return evaluation.binned_score_summary(predictions, BY_RUN).select(
        *BY_RUN, "positives", "negatives", "auc"
    )


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's highest threshold with at least 90% fraud recall, and the resulting false-positive rate."""
    predictions = load_table(spark, data_dir, "model_predictions")
    thresholds = evaluation.cut_for_recall(
        deduplicate_predictions(predictions),
        by=BY_RUN,
        ranges=_score_ranges(predictions),
    )
    return thresholds.select(
        "*",
        *Confusion.from_columns().columns(
            "precision", "recall", "f1", "false_positive_rate"
        ),
    )


THRESHOLD_FOR_RECALL_SQL = f"""
WITH usable AS {USABLE_PREDICTIONS_SQL},
cuts AS (
    SELECT run_id, list(probability ORDER BY probability DESC)[(9 * count(*) + 9) // 10] AS threshold
    FROM usable WHERE is_fraud = 1 GROUP BY run_id
)
SELECT run_id, threshold, {CONFUSION_SQL}, tp / (tp + fp) AS precision, tp / (tp + fn) AS recall,
    2 * precision * recall / (precision + recall) AS f1, fp / nullif(fp + tn, 0) AS false_positive_rate
FROM (SELECT * REPLACE ((probability >= threshold)::INTEGER AS predicted) FROM usable JOIN cuts USING (run_id))
GROUP BY run_id, threshold
"""


def model_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each Production model meets the targets for recall, false-positive rate and ROC AUC."""
    champions = get_latest_per_stage(
        load_table(spark, data_dir, "model_versions")
    ).filter(col("stage") == PRODUCTION)
    predictions = load_table(spark, data_dir, "model_predictions")
    champions = materialise(champions.select("run_id", "model_name", "version"))
    champion_predictions = deduplicate_predictions(
        lookup(predictions, "run_id", champions)
    )
    summary = evaluation.score_summary(
        champion_predictions, BY_RUN, ranges=_score_ranges(predictions)
    )
    confusion = Confusion.from_columns()
    return champions.join(summary, BY_RUN, "left").select(
        "model_name",
        "version",
        coalesce(confusion.row_count, lit(0)).alias("row_count"),
        confusion.true_positive_rate.alias("recall"),
        *confusion.columns("false_positive_rate"),
        "auc",
        evaluation.PerformanceTargets().are_met().alias("meets_targets"),
    )


MODEL_TARGET_CHECK_SQL = f"""
SELECT model_name, version, coalesce(positives + negatives, 0) AS row_count, tp / nullif(positives, 0) AS recall,
    fp / nullif(negatives, 0) AS false_positive_rate, auc,
    auc IS NOT NULL AND 10 * tp >= 9 * positives AND 20 * fp <= negatives
        AND 10 * half_wins >= 19 * positives * negatives AS meets_targets
FROM (FROM model_versions WHERE stage = 'Production' QUALIFY version = max(version) OVER (PARTITION BY model_name))
LEFT JOIN {RANK_SUMS_SQL} USING (run_id)
"""


def _counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        deduplicate_predictions(load_table(spark, data_dir, "model_predictions")),
        BY_RUN,
    )


def _score_ranges(predictions: DataFrame) -> Ranges:
    """Sample the score range boundaries before deduplication to avoid a shuffle."""
    return Ranges.sampled_from(predictions, [*BY_RUN, SCORE])
