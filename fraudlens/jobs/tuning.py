"""Model selection and decision threshold tuning."""

import logging
from dataclasses import asdict
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from fraudlens.functions.classification import DEFAULT_THRESHOLD
from fraudlens.jobs.training import (
    LABEL,
    forest_params,
    split_train_test,
    measure,
    read_examples,
    log_runs_and_register_best,
)
from fraudlens.operators.evaluation import SCORE, PerformanceTargets, cut_for_recall
from fraudlens.operators.models import (
    BOOSTED_SIZE,
    BOOSTING_BYTES_PER_ROW,
    BOOSTING_STEP,
    LOGISTIC_BYTES_PER_ROW,
    LOGISTIC_C,
    ForestSize,
    fit_boosted_trees,
    fit_forest,
    fit_transaction_logistic,
    estimate_forest_bytes,
    run_fits_within_memory,
    score,
)
from fraudlens.operators.splits import in_holdout
from fraudlens.schemas import TRANSACTION_COLUMNS
from fraudlens.session import run_concurrently
from fraudlens.sources.workspace import cached, create_literal_df
from fraudlens.stores.registry import (
    DEFAULT_MODEL,
    ModelRegistry,
    ModelVersion,
    StagePolicy,
    await_validation,
)
from fraudlens.stores.run_log import Run, generate_run_id

log = logging.getLogger(__name__)

VALIDATION_FRACTION = 0.25


def three_way_split() -> Column:
    """Assign the shared holdout to ``test`` and the remaining rows to ``validation`` or ``train``, based on row values."""
    is_validation = in_holdout(
        [lit("validation"), *TRANSACTION_COLUMNS], VALIDATION_FRACTION
    )
    return (
        when(in_holdout(), "test").when(is_validation, "validation").otherwise("train")
    )


def train_with_tuned_threshold(
    spark: SparkSession,
    source: str,
    registry_path: str,
    target_recall: Fraction = PerformanceTargets.min_recall,
    size: ForestSize = ForestSize(),
    policy: StagePolicy = await_validation,
    model_name: str = DEFAULT_MODEL,
) -> ModelVersion:
    """Fit a random forest and register it with the highest threshold that meets ``target_recall`` on a validation set.

    The threshold defaults to 0.5 if the validation set contains no fraud. Every job that loads the version flags
    scores at or above the threshold. The version's metrics are computed at that threshold on the test set, which
    is used for neither fitting nor tuning.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("the target recall must be above 0 and at most 1")
    examples_df = read_examples(spark, source)
    split = split_train_test(examples_df)
    train_df, validation_df = (
        examples_df.filter(three_way_split() == name)
        for name in ("train", "validation")
    )
    train_count = train_df.count()
    model = fit_forest(train_df, size, LABEL, train_count)
    with cached(score(model, validation_df).select(LABEL, SCORE)) as scored_df:
        threshold_row = cut_for_recall(
            scored_df, Fraction(str(target_recall)), label=LABEL
        ).first()
    threshold = threshold_row.threshold if threshold_row else DEFAULT_THRESHOLD

    registry = ModelRegistry(spark, registry_path)
    tasks = [
        partial(registry.save, model),
        partial(measure, model, split.test, cut=threshold, inclusive=True),
    ]
    artifact, metrics = run_concurrently(spark, tasks)
    recall = metrics["fraud_recall"]
    false_positive_rate = metrics["false_positive_rate"]
    meets_fpr_target = (false_positive_rate or 0.0) <= float(
        PerformanceTargets.max_false_positive_rate
    )
    meets_targets = meets_fpr_target and recall >= float(PerformanceTargets.min_recall)
    message = "at a cut of %s, test recall is %s and the false-positive rate %s; the business targets are %s"
    log.info(
        message,
        threshold,
        recall,
        false_positive_rate,
        "met" if meets_targets else "not met",
    )
    tuning_params = {
        "rows_fit": train_count,
        "target_recall": float(target_recall),
        "cut": threshold,
        "meets_targets": meets_targets,
    }
    run = Run(
        generate_run_id(None),
        model_name,
        None,
        forest_params(size, split) | tuning_params,
        metrics,
    )
    version = registry.register(run, artifact, policy)
    registry.run_log.record([version])
    return version


def compare_families(
    spark: SparkSession,
    source: str,
    registry_path: str,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Fit a logistic regression, a random forest and gradient-boosted trees on one split, and log all three runs.

    The model with the best ROC AUC is registered as a challenger; ties go to the first. Returns one row per family.
    """
    split = split_train_test(read_examples(spark, source))
    boosting_params = {**asdict(BOOSTED_SIZE), "step_size": BOOSTING_STEP}
    families = {
        "logistic": (fit_transaction_logistic, {"c": LOGISTIC_C}),
        "forest": (
            partial(fit_forest, row_count=split.rows_train),
            asdict(ForestSize()),
        ),
        "boosted": (
            partial(fit_boosted_trees, row_count=split.rows_train),
            boosting_params,
        ),
    }

    def run_trial(family: str):
        fit, hyperparams = families[family]
        model = fit(split.train, label=LABEL)
        params = {"model_family": family, **hyperparams, **split.sizes}
        return model, Run(
            generate_run_id(None), model_name, None, params, measure(model, split.test)
        )

    non_forest_bytes = split.rows_train * (
        BOOSTING_BYTES_PER_ROW + LOGISTIC_BYTES_PER_ROW
    )
    cached_bytes = (
        estimate_forest_bytes(ForestSize(), split.rows_train) + non_forest_bytes
    )
    models, runs = zip(
        *run_fits_within_memory(
            spark, [partial(run_trial, family) for family in families], cached_bytes
        )
    )
    best_run = max(runs, key=lambda run: run.metrics["auc"] or 0.0)
    return create_literal_df(
        spark,
        log_runs_and_register_best(
            ModelRegistry(spark, registry_path), models, runs, best_run
        ),
        "model_family string, rows_total bigint, rows_test bigint, frauds_test bigint, "
        "tp bigint, fp bigint, precision double, recall double, auc double, is_best boolean",
    )
