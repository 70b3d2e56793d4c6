"""Run champion/challenger validation and record promotion decisions in the model registry."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fraudlens.functions.classification import Confusion
from fraudlens.jobs.training import LABEL, read_examples, train_forest
from fraudlens.operators import comparison
from fraudlens.operators.comparison import (
    AGREEMENT_COLUMNS,
    ALPHA,
    COMPARED_METRICS,
    RESAMPLES,
)
from fraudlens.operators.models import ForestSize
from fraudlens.operators.splits import in_holdout
from fraudlens.operators.versions import CANDIDATE, PRODUCTION, PROMOTE, ROLES, SKIP
from fraudlens.session import run_concurrently
from fraudlens.sources.tables import add_partition, write_csv
from fraudlens.stores.registry import (
    DEFAULT_MODEL,
    ModelRegistry,
    ModelVersion,
    await_validation,
)
from fraudlens.stores.run_log import Run, generate_run_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The result of a validation run. ``measures`` is empty unless two versions were compared."""

    decision: str
    champion_version: int | None
    challenger_version: int | None
    measures: Mapping[str, float] = field(default_factory=dict)

    @property
    def production_version(self) -> int | None:
        return (
            self.challenger_version
            if self.decision == PROMOTE
            else self.champion_version
        )

    def as_record(self) -> dict[str, Any]:
        """Return the metrics, decision and version numbers as a flat dict."""
        attr_names = (
            "decision",
            "champion_version",
            "challenger_version",
            "production_version",
        )
        return {**self.measures, **{name: getattr(self, name) for name in attr_names}}


def validate(
    spark: SparkSession,
    source: str,
    registry_path: str,
    model_name: str = DEFAULT_MODEL,
    resamples: int = RESAMPLES,
    alpha: float = ALPHA,
    last_step: int | None = None,
) -> ValidationResult:
    """Run an A/B comparison of the registered champion and challenger on the holdout set excluded from training.

    The paired predictions are saved as CSV in the registry, and the metrics are written to the run log. If there
    is no champion, the challenger is promoted without evaluation. If there is no challenger, this is a no-op.
    """
    registry = ModelRegistry(spark, registry_path)
    latest_by_stage = registry.newest_by_stage(model_name)
    champion = latest_by_stage.get(PRODUCTION)
    challenger = latest_by_stage.get(CANDIDATE)
    if challenger is None:
        log.info("%s has no challenger", model_name)
        return ValidationResult(SKIP, champion.version if champion else None, None)
    if champion is None:
        result = ValidationResult(PROMOTE, None, challenger.version)
    else:
        holdout_df = read_examples(spark, source, last_step).filter(in_holdout())
        result = _compare_versions(
            registry, champion, challenger, holdout_df, resamples, alpha
        )
    registry.decide(challenger, result.decision)
    log.info("validated %s: %s", model_name, result.as_record())
    return result


def retrain(
    spark: SparkSession,
    source: str,
    registry_path: str,
    run_key: str,
    model_name: str = DEFAULT_MODEL,
    size: ForestSize = ForestSize(),
    last_step: int | None = None,
    number: int | None = None,
) -> tuple[ModelVersion, ValidationResult]:
    """Run one scheduled retraining cycle: register a new challenger and, only if that succeeds, validate it.

    The two steps share only the source table and the registry. After an interruption, a retry with the same
    ``run_key`` resumes where the cycle left off.
    """
    common_kwargs = {"model_name": model_name, "last_step": last_step}
    challenger = train_forest(
        spark,
        source,
        registry_path,
        size,
        await_validation,
        run_key=run_key,
        number=number,
        **common_kwargs,
    )
    return challenger, validate(spark, source, registry_path, **common_kwargs)


def run_promotion_gate(
    predictions_df: DataFrame,
    registry_path: str,
    gate_run: int,
    resamples: int = RESAMPLES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute promotion decisions for all models from stored predictions, update their stages and return the decisions.

    The decisions are logged under ``gate_run`` before they are applied. A retry of that run applies the
    logged decisions instead of evaluating any version that has since become the challenger.
    """
    spark = predictions_df.sparkSession
    registry = ModelRegistry(spark, registry_path)
    decisions_df = comparison.gate_decisions(
        predictions_df, registry.versions(), resamples, alpha
    )
    add_partition(decisions_df, f"{registry_path}/decisions", "gate_run", gate_run)
    logged_df = spark.read.schema(decisions_df.schema).parquet(
        f"{registry_path}/decisions/gate_run={gate_run}"
    )
    registry.apply(logged_df)
    log.info("applied the decisions of gate run %d to %s", gate_run, registry_path)
    return logged_df


def _compare_versions(
    registry: ModelRegistry,
    champion: ModelVersion,
    challenger: ModelVersion,
    holdout_df: DataFrame,
    resamples: int,
    alpha: float,
) -> ValidationResult:
    scorers = run_concurrently(
        registry.spark,
        [partial(registry.scorer, version) for version in (champion, challenger)],
    )
    pairs_path = f"{registry.path}/validations/{uuid.uuid4().hex}"
    pairs_df = write_csv(
        comparison.pair_model_predictions(holdout_df, LABEL, *scorers),
        pairs_path,
        "errorifexists",
    )

    metric_cols = [
        getattr(Confusion.from_columns(f"{role}_"), attr_name).alias(f"{role}_{name}")
        for role in ROLES
        for name, attr_name in COMPARED_METRICS.items()
    ]
    row_count_col = Confusion.from_columns("champion_").row_count.alias("rows_test")
    significance_cols = [
        *AGREEMENT_COLUMNS,
        "statistic",
        "p_value",
        "diff_mean",
        "ci_low",
        "ci_high",
    ]
    decision_df = comparison.with_promotion_decision(
        comparison.pair_counts(pairs_df), resamples, alpha
    )
    metrics = (
        decision_df.select("decision", row_count_col, *metric_cols, *significance_cols)
        .first()
        .asDict()
    )
    decision = metrics.pop("decision")
    for name in COMPARED_METRICS:
        metrics[f"diff_{name}"] = (
            metrics[f"challenger_{name}"] - metrics[f"champion_{name}"]
        )

    params = {
        "champion_version": champion.version,
        "resamples": resamples,
        "alpha": alpha,
        "pairs": pairs_path,
        "decision": decision,
    }
    run_id = generate_run_id("validation", champion.run_id, challenger.run_id)
    registry.run_log.record(
        [Run(run_id, challenger.model_name, challenger.version, params, metrics)]
    )
    return ValidationResult(decision, champion.version, challenger.version, metrics)
