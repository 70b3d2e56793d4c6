"""Random forest training, validation and scoring on ``transactions``. Each query has its own model registry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudlens.functions.classification import COUNT_COLUMNS, Confusion
from fraudlens.jobs import training, tuning, validation
from fraudlens.jobs.scoring import score_table
from fraudlens.operators.models import ForestSize, TrainingDataError
from fraudlens.operators.versions import SKIP
from fraudlens.plans.cleaning import write_cleaned_table
from fraudlens.session import run_concurrently
from fraudlens.sources.tables import table_path
from fraudlens.sources.workspace import create_literal_df, create_workspace
from fraudlens.stores.registry import (
    ModelRegistry,
    ModelVersion,
    await_validation,
    promote_always,
)

INITIAL_CHAMPION_SIZE = ForestSize(num_trees=10, max_depth=2)
# The last step included in each retraining cycle; the final cycle uses all data.
CYCLE_ENDS = (240, 480, None)


def register_production_forest(
    spark: SparkSession, data_dir: str
) -> tuple[str, ModelVersion]:
    """Clean the transactions and run the training job on a new registry. Return its path and the model version."""
    registry_path = create_workspace(spark, "registry")
    return registry_path, training.train_forest(
        spark, write_cleaned_table(spark, data_dir), registry_path
    )


def register_champion_and_challenger(
    spark: SparkSession, cleaned_path: str
) -> tuple[str, ModelVersion]:
    """Register a small champion and a full-size challenger in a new registry. Return its path and the challenger."""
    registry = ModelRegistry(spark, create_workspace(spark, "registry"))
    models, runs = training.run_trials(
        spark, cleaned_path, [INITIAL_CHAMPION_SIZE, ForestSize()]
    )
    artifacts = run_concurrently(
        spark, [partial(registry.save, model) for model in models]
    )
    champion, challenger = map(
        registry.register, runs, artifacts, (promote_always, await_validation)
    )
    registry.run_log.record([champion, challenger])
    return registry.path, challenger


def train_and_register_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled training job and return one row with the new version, its stage and its holdout metrics."""
    _, version = register_production_forest(spark, data_dir)
    weighted_metrics = {
        f"weighted_{name}": version.metrics[name]
        for name in ("precision", "recall", "f1")
    }
    return create_literal_df(
        spark,
        [
            {
                "version": version.version,
                "stage": version.stage,
                **version.params,
                **version.metrics,
                **weighted_metrics,
            }
        ],
        "version int, stage string, rows_total bigint, rows_train bigint, rows_test bigint, "
        "tp bigint, fp bigint, fn bigint, tn bigint, auc double, accuracy double, "
        "weighted_precision double, weighted_recall double, weighted_f1 double",
    )


def validate_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/B test a full-size challenger against a small champion and return one row with the results and decision."""
    cleaned_path = write_cleaned_table(spark, data_dir)
    registry_path, challenger = register_champion_and_challenger(spark, cleaned_path)
    outcome = validation.validate(spark, cleaned_path, registry_path)
    return create_literal_df(
        spark,
        [{"rows_total": challenger.params["rows_total"], **outcome.as_record()}],
        "champion_version int, challenger_version int, rows_total bigint, rows_test bigint, both_right bigint, "
        "only_challenger_right bigint, only_champion_right bigint, both_wrong bigint, champion_recall double, "
        "challenger_recall double, statistic double, p_value double, ci_low double, ci_high double, "
        "decision string, production_version int",
    )


def retrain_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three train-and-validate cycles on an expanding window with a shared registry. Return one row per cycle."""
    cleaned_path = write_cleaned_table(spark, data_dir)
    registry_path = create_workspace(spark, "registry")
    cycles, production_version = [], None
    for cycle_no, last_step in enumerate(CYCLE_ENDS, start=1):
        try:
            version, outcome = validation.retrain(
                spark,
                cleaned_path,
                registry_path,
                run_key=f"cycle {cycle_no}",
                last_step=last_step,
                number=cycle_no,
            )
        except TrainingDataError:
            cycle = {
                "rows_total": training.read_examples(
                    spark, cleaned_path, last_step
                ).count(),
                "decision": SKIP,
            }
        else:
            production_version = outcome.production_version
            cycle = {
                **version.params,
                "challenger_recall": version.metrics["fraud_recall"],
                **outcome.as_record(),
            }
        cycles.append(
            {**cycle, "cycle_no": cycle_no, "production_version": production_version}
        )
    return create_literal_df(
        spark,
        cycles,
        "cycle_no int, rows_total bigint, champion_recall double, challenger_recall double, p_value double, "
        "ci_low double, decision string, production_version int",
    )


def rolling_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining, evaluating each model on the payments up to the next retraining."""
    return training.backtest(spark, write_cleaned_table(spark, data_dir))


def forest_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four forest sizes on the same holdout set and save the model with the best fraud recall."""
    return training.search_forest_sizes(
        spark, write_cleaned_table(spark, data_dir), create_workspace(spark, "registry")
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, random forest and boosted trees on one holdout set and save the best by ROC AUC."""
    return tuning.compare_families(
        spark, write_cleaned_table(spark, data_dir), create_workspace(spark, "registry")
    )


def score_at_tuned_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every example with a saved forest and its saved threshold, tuned for 90% validation fraud recall."""
    cleaned_path = write_cleaned_table(spark, data_dir)
    registry = ModelRegistry(spark, create_workspace(spark, "registry"))
    trained_version = tuning.train_with_tuned_threshold(
        spark, cleaned_path, registry.path, policy=promote_always
    )
    version = registry.resolve(trained_version.model_name)
    examples = training.read_examples(spark, cleaned_path).withColumn(
        "split", tuning.three_way_split()
    )
    test_confusion = Confusion(*(lit(version.metrics[name]) for name in COUNT_COLUMNS))
    return registry.scorer(version)(examples).withColumns(
        {
            "threshold": lit(float(version.params["cut"])),
            "test_recall": test_confusion.true_positive_rate,
            "test_false_positive_rate": test_confusion.false_positive_rate,
        }
    )


def batch_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw transactions with finite numeric values using the saved Production model and store the predictions."""
    registry_path, _ = register_production_forest(spark, data_dir)
    target = f"{create_workspace(spark, 'scoring')}/predictions"
    return score_table(
        spark, table_path(data_dir, "transactions"), target, registry_path
    )
