"""The model registry: saved pipelines, a table of their versions and stages, and the run log."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit, max_by, struct

from fraudlens.functions.numeric import all_of
from fraudlens.operators.models import Scorer, score
from fraudlens.operators.versions import ARCHIVED, CANDIDATE, PRODUCTION, stage_changes
from fraudlens.schemas import MODEL_VERSION
from fraudlens.sources.incremental import IncrementalTable, upsert_by_key
from fraudlens.sources.workspace import create_literal_df
from fraudlens.stores.run_log import Run, RunLog

log = logging.getLogger(__name__)

DEFAULT_MODEL = "fraud_detector"
REGISTERED_VERSION_SCHEMA = f"{MODEL_VERSION}, artifact string"


@dataclass(frozen=True)
class ModelVersion(Run):
    """A registered run. ``artifact`` identifies its saved pipeline."""

    stage: str
    artifact: str | None

    @classmethod
    def from_row(cls, row: Row) -> "ModelVersion":
        params, metrics = (
            dict(filter(None, entries or ())) for entries in (row.params, row.metrics)
        )
        return cls(
            row.run_id,
            row.model_name,
            row.version,
            params,
            metrics,
            row.stage,
            row.artifact,
        )


# Chooses a new run's stage, given the current Production version.
StagePolicy = Callable[[Run, ModelVersion | None], str]


def await_validation(run: Run, incumbent: ModelVersion | None) -> str:
    """Stage the new version as a challenger for the validation job."""
    return CANDIDATE


def promote_always(run: Run, incumbent: ModelVersion | None) -> str:
    """Promote the new version to Production unconditionally."""
    return PRODUCTION


def promote_if_better(run: Run, incumbent: ModelVersion | None) -> str:
    """Promote the new version if none is in Production or its logged recall is strictly higher; else archive it."""
    if incumbent is None or run.metrics["recall"] > (
        incumbent.metrics.get("recall") or 0.0
    ):
        return PRODUCTION
    return ARCHIVED


class ModelRegistry:
    """A file-based model registry. Concurrent writers are not supported.

    The pipeline is saved first, then its version and any stage transitions are committed in a single write.
    A failed job therefore never leaves a version without a model, or two versions in Production.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.run_log = RunLog(spark, f"{path}/runs")
        self._table = IncrementalTable(
            spark,
            f"{path}/versions",
            REGISTERED_VERSION_SCHEMA,
            upsert_by_key(["model_name", "version"]),
        )

    def versions(self) -> DataFrame:
        """Return every version of every model with its current stage."""
        return self._table.read()

    def find(self, model_name: str, **filters: str | int) -> ModelVersion | None:
        """Return the model's latest version matching the given ``stage``, ``version`` or ``run_id``, or None."""
        row = (
            self._matching(model_name=model_name, **filters)
            .orderBy(desc("version"))
            .first()
        )
        return ModelVersion.from_row(row) if row else None

    def newest_by_stage(self, model_name: str) -> dict[str, ModelVersion]:
        """Return the model's latest version in each stage that has one."""
        latest_df = (
            self._matching(model_name=model_name)
            .groupBy("stage")
            .agg(max_by(struct("*"), "version"))
        )
        return {stage: ModelVersion.from_row(row) for stage, row in latest_df.collect()}

    def resolve(
        self, model_name: str, stage: str = PRODUCTION, version: int | None = None
    ) -> ModelVersion:
        """Return ``version`` if given, otherwise the latest in ``stage``. Raise ``LookupError`` if not found."""
        filters = {"stage": stage} if version is None else {"version": version}
        model_version = self.find(model_name, **filters)
        if model_version is None:
            raise LookupError(
                f"the registry at {self.path} has no model {model_name} with {filters}"
            )
        return model_version

    def load(self, version: ModelVersion) -> PipelineModel:
        if version.artifact is None:
            raise LookupError(
                f"version {version.version} of {version.model_name} was imported without its model"
            )
        return PipelineModel.load(f"{self.path}/models/{version.artifact}")

    def scorer(self, version: ModelVersion) -> Scorer:
        """Return a scorer using the version's tuned threshold (inclusive) if it has one, else 0.5 (exclusive)."""
        threshold_args = (
            {"cut": float(version.params["cut"]), "inclusive": True}
            if "cut" in version.params
            else {}
        )
        return partial(score, self.load(version), **threshold_args)

    def save(self, model: PipelineModel) -> str:
        """Save a pipeline and return its artifact name. The artifact is unused until it is registered."""
        artifact = uuid.uuid4().hex
        model.save(f"{self.path}/models/{artifact}")
        return artifact

    def register(
        self, run: Run, artifact: str, policy: StagePolicy = await_validation
    ) -> ModelVersion:
        """Register a run and its saved pipeline as the model's latest version.

        Promoting it archives the current Production version. A run without a version number gets the next one.
        """
        latest_by_stage = self.newest_by_stage(run.model_name)
        max_version = max(
            (model_version.version for model_version in latest_by_stage.values()),
            default=0,
        )
        if run.version is None:
            run = replace(run, version=max_version + 1)
        elif run.version <= max_version:
            raise ValueError(
                f"{run.model_name} is at version {max_version} already, so {run.version} cannot be new"
            )
        stage = policy(run, latest_by_stage.get(PRODUCTION))

        now = datetime.now(UTC).replace(tzinfo=None)
        record = {
            **run.as_record(),
            "stage": stage,
            "created_at": now,
            "artifact": artifact,
        }
        changes_df = create_literal_df(self.spark, [record], REGISTERED_VERSION_SCHEMA)
        if stage == PRODUCTION:
            production_df = self._matching(model_name=run.model_name, stage=PRODUCTION)
            changes_df = changes_df.unionByName(
                production_df.withColumn("stage", lit(ARCHIVED))
            )
        self._table.append(changes_df)
        log.info(
            "registered version %d of %s in stage %s",
            run.version,
            run.model_name,
            stage,
        )
        return ModelVersion(
            run.run_id,
            run.model_name,
            run.version,
            run.params,
            run.metrics,
            stage,
            artifact,
        )

    def decide(self, challenger: ModelVersion, decision: str) -> None:
        """Promote or archive one challenger."""
        record = {
            "model_name": challenger.model_name,
            "challenger_version": challenger.version,
            "decision": decision,
        }
        self.apply(
            create_literal_df(
                self.spark,
                [record],
                "model_name string, challenger_version bigint, decision string",
            )
        )

    def apply(self, decisions_df: DataFrame) -> None:
        """Apply promotion decisions atomically. See ``operators.versions.stage_changes``."""
        self._table.append(stage_changes(self.versions(), decisions_df))

    def import_versions(self, versions_df: DataFrame) -> None:
        """Import versions from another registry, without their pipeline artifacts."""
        self._table.append(versions_df.withColumn("artifact", lit(None).cast("string")))

    def _matching(self, **filters: str | int) -> DataFrame:
        return self.versions().filter(
            all_of(col(name) == value for name, value in filters.items())
        )
