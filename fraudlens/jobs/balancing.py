"""Write class-balanced versions of the baseline model's input table and compare balancing strategies."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudlens.jobs.baseline import BASELINE_MODEL, NumericTable
from fraudlens.jobs.training import measure, log_runs_and_register_best
from fraudlens.operators.balancing import (
    synthetic_positives,
    with_synthetic_rows,
    with_undersampling,
)
from fraudlens.operators.encoding import class_sizes
from fraudlens.operators.models import fit_logistic, require_both_classes
from fraudlens.operators.splits import with_stratified_split
from fraudlens.session import run_concurrently
from fraudlens.sources.tables import check_locations, write_parquet
from fraudlens.sources.workspace import create_literal_df, materialise
from fraudlens.stores.registry import ModelRegistry
from fraudlens.stores.run_log import Run, generate_run_id

log = logging.getLogger(__name__)

# Listed in tie-break order: earlier strategies take precedence.
STRATEGIES = ("none", "class_weights", "undersample", "oversample")


def undersample_table(
    spark: SparkSession, table: NumericTable, output_path: str
) -> DataFrame:
    """Write the minority class and an equal-sized majority sample. Return all valid rows with an ``is_kept`` flag."""
    check_locations(spark, table.path, output_path)
    flagged_df = with_undersampling(table.read(spark)[0], table.label, table.key)
    write_parquet(flagged_df.filter("is_kept").drop("is_kept"), output_path)
    return flagged_df


def oversample_table(
    spark: SparkSession, table: NumericTable, output_path: str
) -> DataFrame:
    """Write the valid rows plus synthetic fraud rows. Return the synthetic rows with their provenance."""
    check_locations(spark, table.path, output_path)
    valid_df, feature_cols = table.read(spark)
    synthetic_df = materialise(
        synthetic_positives(valid_df, feature_cols, table.label, table.key)
    )
    write_parquet(
        with_synthetic_rows(valid_df, synthetic_df, feature_cols, table.label),
        output_path,
    )
    return synthetic_df


def compare_strategies(
    spark: SparkSession, table: NumericTable, registry_path: str
) -> DataFrame:
    """Fit the baseline on the training set with each strategy, log the runs, and register the best as a challenger.

    Models are ranked by highest fraud recall on the held-out test set, which is not resampled, then by fewest
    false positives. Returns one row per strategy.
    """
    valid_df, feature_cols = table.read(spark)
    label_col, key_col = table.label, table.key
    split_df = materialise(with_stratified_split(valid_df, label_col, key_col))
    train_df, test_df = (
        split_df.filter(col("split") == split_name).drop("split")
        for split_name in ("train", "test")
    )
    require_both_classes(train_df, label_col)
    test_class_counts = class_sizes(test_df, label_col)

    def evaluate_strategy(strategy: str):
        fit_df = train_df
        if strategy == "undersample":
            fit_df = with_undersampling(train_df, label_col, key_col).filter("is_kept")
        elif strategy == "oversample":
            synthetic_df = materialise(
                synthetic_positives(train_df, feature_cols, label_col, key_col)
            )
            fit_df = with_synthetic_rows(
                train_df, synthetic_df, feature_cols, label_col
            )
        model = fit_logistic(
            fit_df, feature_cols, label_col, balanced=strategy == "class_weights"
        )
        fit_class_counts = class_sizes(fit_df, label_col)
        params = {
            "strategy": strategy,
            "rows_fit": sum(fit_class_counts),
            "frauds_fit": fit_class_counts[1],
            "rows_test": sum(test_class_counts),
            "frauds_test": test_class_counts[1],
        }
        return model, Run(
            generate_run_id(None),
            BASELINE_MODEL,
            None,
            params,
            measure(model, test_df, label_col),
        )

    models, runs = zip(
        *run_concurrently(
            spark, [partial(evaluate_strategy, strategy) for strategy in STRATEGIES]
        )
    )
    best_run = min(
        runs, key=lambda run: (-run.metrics["fraud_recall"], run.metrics["fp"])
    )
    log.info(
        "the baseline catches most fraud with the strategy %s",
        best_run.params["strategy"],
    )
    return create_literal_df(
        spark,
        log_runs_and_register_best(
            ModelRegistry(spark, registry_path), models, runs, best_run
        ),
        "strategy string, rows_fit bigint, frauds_fit bigint, rows_test bigint, frauds_test bigint, "
        "tp bigint, fp bigint, precision double, recall double, auc double, is_best boolean",
    )
