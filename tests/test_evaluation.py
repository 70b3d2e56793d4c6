from random import Random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from fraudlens.functions.classification import Confusion, predicted_class
from fraudlens.operators.evaluation import (
    PerformanceTargets,
    confusion_counts,
    cut_for_recall,
    score_summary,
)
from tests.support import as_tuples, create_df, pairwise_auc

SCORED_SCHEMA = "is_fraud int, probability double"


@pytest.fixture(scope="module")
def predictions():
    rng = Random(3)
    labels = [int(rng.random() < 0.3) for _ in range(600)]
    return [
        (label, rng.choice([0.0, 0.5, rng.betavariate(1 + 2 * label, 2)]))
        for label in labels
    ]


def test_auc_matches_pairwise_reference(spark, many_ranges, predictions):
    auc = score_summary(create_df(spark, predictions, SCORED_SCHEMA)).first().auc
    assert auc == pytest.approx(pairwise_auc(*zip(*predictions)), rel=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, 0.9), (1, 0.1)]])
def test_auc_is_null_without_both_classes(spark, rows):
    summary_df = score_summary(create_df(spark, rows, SCORED_SCHEMA)).select(
        "positives", "negatives", "auc"
    )
    assert as_tuples(summary_df) == [(len(rows), 0, None)]


def test_weighted_metrics_match_spark_ml(spark, predictions):
    scored_df = create_df(spark, predictions, SCORED_SCHEMA).withColumn(
        "prediction", predicted_class("probability").cast("double")
    )
    metric_names = {
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "f1",
    }
    evaluators = [
        MulticlassClassificationEvaluator(labelCol="is_fraud", metricName=name)
        for name in metric_names.values()
    ]
    metrics = (
        confusion_counts(scored_df)
        .select(Confusion.from_columns().columns(*metric_names))
        .first()
    )
    assert list(metrics) == pytest.approx(
        [evaluator.evaluate(scored_df.drop("probability")) for evaluator in evaluators]
    )


def test_recall_threshold_flags_all_tied_scores(spark, many_ranges):
    rows = [(1, 0.9)] * 8 + [(1, 0.4), (0, 0.4), (1, 0.1), (0, 0.2), (0, 0.95)]
    assert as_tuples(cut_for_recall(create_df(spark, rows, SCORED_SCHEMA))) == [
        (0.4, 9, 2, 1, 1)
    ]


@pytest.mark.parametrize(("missed", "are_met"), [(0, True), (1, False)])
def test_targets_are_compared_exactly_on_trillions_of_rows(spark, missed, are_met):
    class_size = 10**12
    summary_df = spark.sql(
        f"SELECT {class_size} AS positives, {class_size} AS negatives, {class_size * 9 // 10} AS tp, {class_size // 20} AS fp, "
        f"{class_size * class_size * 19 // 10 - missed} AS half_wins"
    )
    assert summary_df.select(PerformanceTargets().are_met()).first()[0] is are_met
