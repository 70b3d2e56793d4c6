"""Train, evaluate and register the random forest fraud model on a table of cleaned transactions."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product, zip_longest
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if

from fraudlens.functions.classification import COUNT_COLUMNS, Confusion, count_confusion
from fraudlens.functions.transactions import is_labelled, is_scorable
from fraudlens.operators.evaluation import SCORE, score_summary
from fraudlens.operators.models import (
    FOREST_FEATURES,
    ForestSize,
    TrainingDataError,
    fit_forest,
    fit_forests,
    estimate_forest_bytes,
    run_fits_within_memory,
    score,
)
from fraudlens.operators.splits import in_holdout
from fraudlens.session import run_concurrently
from fraudlens.sources.tables import read_transactions
from fraudlens.sources.workspace import cached, create_literal_df, materialise
from fraudlens.stores.registry import (
    DEFAULT_MODEL,
    ModelRegistry,
    ModelVersion,
    StagePolicy,
    promote_if_better,
)
from fraudlens.stores.run_log import Run, generate_run_id

log = logging.getLogger(__name__)

LABEL = "isfraud"
# Minimum number of valid rows required for training.
MIN_ROWS = 100
FOREST_SIZE_GRID = tuple(
    ForestSize(trees, depth) for trees, depth in product((30, 50), (4, 8))
)
WEEKLY_CUTOFF_STEPS = (168, 336, 504)


@dataclass(frozen=True, eq=False)
class Split:
    """A train/test split and its row counts."""

    train: DataFrame
    test: DataFrame
    rows_train: int
    rows_test: int
    frauds_test: int

    @classmethod
    def of(cls, examples_df: DataFrame, is_test: Column) -> "Split":
        return cls.several(examples_df, [(~is_test, is_test)])[0]

    @classmethod
    def several(
        cls, examples_df: DataFrame, predicate_pairs: Sequence[tuple[Column, Column]]
    ) -> list["Split"]:
        """Build a split for each pair of train and test predicates, computing all row counts in a single scan."""
        count_exprs = (
            array(
                count_if(is_train),
                count_if(is_test),
                count_if(is_test & (col(LABEL) == 1)),
            )
            for is_train, is_test in predicate_pairs
        )
        predicates_with_counts = zip(
            predicate_pairs, examples_df.agg(array(*count_exprs)).first()[0]
        )
        return [
            cls(*map(examples_df.where, predicates), *counts)
            for predicates, counts in predicates_with_counts
        ]

    @property
    def sizes(self) -> dict[str, int]:
        return {
            "rows_total": self.rows_train + self.rows_test,
            "rows_train": self.rows_train,
            "rows_test": self.rows_test,
            "frauds_test": self.frauds_test,
        }


def read_examples(
    spark: SparkSession, source: str, last_step: int | None = None
) -> DataFrame:
    """Read the cleaned transactions with a 0/1 label and finite features, up to and including ``last_step`` if given."""
    examples_df = read_transactions(spark, source).filter(
        is_labelled(LABEL) & is_scorable()
    )
    return (
        examples_df
        if last_step is None
        else examples_df.filter(col("step") <= last_step)
    )


def train_forest(
    spark: SparkSession,
    source: str,
    registry_path: str,
    size: ForestSize = ForestSize(),
    policy: StagePolicy = promote_if_better,
    model_name: str = DEFAULT_MODEL,
    row_cap: int = 0,
    last_step: int | None = None,
    run_key: str | None = None,
    number: int | None = None,
) -> ModelVersion:
    """Fit and evaluate a random forest on an 80/20 split, and register it in the stage selected by ``policy``.

    ``row_cap`` limits the number of examples for a trial run; 0 means no limit. Retries with the same ``run_key``,
    such as the scheduled time, are idempotent and return the already registered version. The version number
    is ``number`` if given, otherwise the next available one.
    """
    registry = ModelRegistry(spark, registry_path)
    run_id = generate_run_id("training", model_name, run_key)
    version = registry.find(model_name, run_id=run_id) if run_key is not None else None
    if version is None:
        examples_df = read_examples(spark, source, last_step)
        split = split_train_test(
            materialise(examples_df.limit(row_cap)) if row_cap > 0 else examples_df
        )
        model = fit_forest(split.train, size, LABEL, split.rows_train)
        artifact, metrics = run_concurrently(
            spark, [partial(registry.save, model), partial(measure, model, split.test)]
        )
        log.info(
            "measured the forest on %d held-out rows: %s", split.rows_test, metrics
        )
        run = Run(run_id, model_name, number, forest_params(size, split), metrics)
        version = registry.register(run, artifact, policy)
    registry.run_log.record([version])
    return version


def run_trials(
    spark: SparkSession,
    source: str,
    sizes: Sequence[ForestSize],
    model_name: str = DEFAULT_MODEL,
) -> tuple[list[PipelineModel], list[Run]]:
    """Fit and evaluate a random forest of each size on the same split, without registering any of them."""
    split = split_train_test(read_examples(spark, source))
    models = fit_forests(split.train, sizes, LABEL, split.rows_train)
    trial_metrics = run_concurrently(
        spark, [partial(measure, model, split.test) for model in models]
    )
    trials = zip((forest_params(size, split) for size in sizes), trial_metrics)
    return models, [
        Run(generate_run_id(None), model_name, None, params, metrics)
        for params, metrics in trials
    ]


def search_forest_sizes(
    spark: SparkSession,
    source: str,
    registry_path: str,
    sizes: Sequence[ForestSize] = FOREST_SIZE_GRID,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Run a grid search over forest sizes on one holdout, log every trial, and register the best as a challenger.

    Trials are ranked by highest fraud recall, then fewest false positives, fewest trees and lowest depth.
    Returns one row per trial.
    """
    models, runs = run_trials(spark, source, sizes, model_name)

    def ranking_key(run: Run) -> tuple[float, ...]:
        return (
            -run.metrics["fraud_recall"],
            run.metrics["fp"],
            run.params["num_trees"],
            run.params["max_depth"],
        )

    return create_literal_df(
        spark,
        log_runs_and_register_best(
            ModelRegistry(spark, registry_path),
            models,
            runs,
            min(runs, key=ranking_key),
        ),
        "num_trees int, max_depth int, rows_total bigint, rows_test bigint, frauds_test bigint, "
        "tp bigint, fp bigint, recall double, auc double, is_best boolean",
    )


def log_runs_and_register_best(
    registry: ModelRegistry,
    models: Sequence[PipelineModel],
    runs: Sequence[Run],
    best_run: Run,
) -> list[dict[str, Any]]:
    """Log all runs and register the best as a challenger. Returns a report row per run, with fraud-class metrics."""
    best_version = registry.register(
        best_run, registry.save(models[runs.index(best_run)])
    )
    registry.run_log.record([best_version if run is best_run else run for run in runs])
    fraud_metrics = (
        {name: run.metrics[f"fraud_{name}"] for name in ("precision", "recall")}
        for run in runs
    )
    return [
        {**run.params, **run.metrics, **overrides, "is_best": run is best_run}
        for run, overrides in zip(runs, fraud_metrics)
    ]


def backtest(
    spark: SparkSession,
    source: str,
    cuts: Sequence[int] = WEEKLY_CUTOFF_STEPS,
    size: ForestSize = ForestSize(),
) -> DataFrame:
    """Run a walk-forward backtest: fit on all steps up to each cutoff and evaluate on those up to the next cutoff.

    Returns one row per cutoff. Its metrics are null if there were too few training rows.
    """
    cutoffs, step = sorted(cuts), col("step")
    predicate_pairs = [
        (
            step <= cutoff,
            (
                step > cutoff
                if next_cutoff is None
                else (step > cutoff) & (step <= next_cutoff)
            ),
        )
        for cutoff, next_cutoff in zip_longest(cutoffs, cutoffs[1:])
    ]
    splits = Split.several(read_examples(spark, source), predicate_pairs)

    def run_fold(cutoff: int, split: Split) -> dict[str, Any]:
        metrics = {}
        if split.rows_train >= MIN_ROWS:
            metrics = measure(
                fit_forest(split.train, size, LABEL, split.rows_train), split.test
            )
        return {
            "cut_step": cutoff,
            **split.sizes,
            **metrics,
            "recall": metrics.get("fraud_recall"),
        }

    cached_bytes = sum(
        estimate_forest_bytes(size, split.rows_train) for split in splits
    )
    return create_literal_df(
        spark,
        run_fits_within_memory(
            spark,
            [partial(run_fold, *fold) for fold in zip(cutoffs, splits)],
            cached_bytes,
        ),
        "cut_step int, rows_train bigint, rows_test bigint, frauds_test bigint, "
        "tp bigint, fp bigint, fn bigint, tn bigint, recall double, auc double",
    )


def measure(
    model: PipelineModel, test: DataFrame, label: str = LABEL, **cut_rule: Any
) -> dict[str, float | None]:
    """Compute the evaluation metrics and confusion counts logged by training. ``cut_rule`` is passed to ``score``.

    ``precision``, ``recall`` and ``f1`` are weighted by class support, so recall equals accuracy.
    ``fraud_precision`` and ``fraud_recall`` cover the fraud class only.
    """
    confusion = Confusion.from_columns()
    weighted_cols = (
        getattr(confusion, f"weighted_{name}").alias(name)
        for name in ("precision", "recall", "f1")
    )
    fraud_cols = (
        getattr(confusion, name).alias(f"fraud_{name}")
        for name in ("precision", "recall")
    )
    metrics = [
        "auc",
        *confusion.columns("accuracy", "false_positive_rate"),
        *weighted_cols,
        *fraud_cols,
        *COUNT_COLUMNS,
    ]
    with cached(
        score(model, test, **cut_rule).select(label, SCORE, "prediction")
    ) as scored_df:
        summary_df = score_summary(scored_df, label=label)
        if cut_rule:
            threshold_counts_df = scored_df.agg(*count_confusion(label, "prediction"))
            summary_df = threshold_counts_df.withColumn(
                "auc", summary_df.select("auc").scalar()
            )
        return summary_df.select(metrics).first().asDict()


def split_train_test(examples_df: DataFrame) -> Split:
    """Return the 80/20 split shared by all jobs. Raises ``TrainingDataError`` if there are too few examples."""
    split = Split.of(examples_df, in_holdout())
    if split.sizes["rows_total"] < MIN_ROWS:
        raise TrainingDataError(
            f"training needs at least {MIN_ROWS} usable rows, but has {split.sizes['rows_total']}"
        )
    return split


def forest_params(size: ForestSize, split: Split) -> dict[str, Any]:
    """Return the parameters to log for a random forest training run."""
    features = ",".join(name.lstrip("_") for name in FOREST_FEATURES)
    return {
        "algorithm": "random_forest",
        **asdict(size),
        **split.sizes,
        "features": features,
        "label": LABEL,
    }
