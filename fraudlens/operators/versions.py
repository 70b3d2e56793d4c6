"""Queries on a model versions table with the ``schemas.MODEL_VERSION`` schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    inline,
    lit,
    reverse,
    struct,
    transform,
    try_element_at,
    when,
)

from fraudlens.functions.numeric import nan_to_null
from fraudlens.operators.ordering import Ranges, with_running_aggregates

# Model version stages: newly registered, serving, retired.
CANDIDATE = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"
# Maps each role to a stage. The role is assigned to the model's latest version in that stage.
ROLES = {"champion": PRODUCTION, "challenger": CANDIDATE}
# Possible promotion decisions for a challenger.
PROMOTE = "promote"
ARCHIVE = "archive"
SKIP = "skip"


def get_latest_per_stage(versions: DataFrame) -> DataFrame:
    """Return the latest version per model and stage, with its role and the stage's version count."""
    latest = F.max(struct("version", "run_id", "created_at")).alias("newest")
    role = coalesce(
        *(when(col("stage") == stage, name) for name, stage in ROLES.items())
    )
    stages = versions.groupBy("model_name", "stage").agg(
        latest, count("*").alias("version_count")
    )
    return stages.select(
        "model_name", "stage", "newest.*", "version_count", role.alias("model_role")
    )


def get_champion_and_challenger(versions: DataFrame) -> DataFrame:
    """Return one row per model with ``champion_version`` and ``challenger_version``, each null if absent."""
    latest_version_cols = (
        F.max(when(col("stage") == stage, col("version"))).alias(f"{role}_version")
        for role, stage in ROLES.items()
    )
    return versions.groupBy("model_name").agg(*latest_version_cols)


def logged_metric(name: str) -> Column:
    """Return the last logged value of the named metric, or 0 if it is missing, null or NaN."""
    last_entry = try_element_at(
        F.filter("metrics", lambda entry: entry["name"] == name), lit(-1)
    )
    return coalesce(nan_to_null(last_entry["value"]), lit(0.0))


def replay_promotions(versions: DataFrame, metric: str = "recall") -> DataFrame:
    """Replay each model's version history, promoting a version only if it strictly outperforms the incumbent.

    The incumbent is always the earliest version with the best metric value so far, so the replay is a
    running maximum and needs no loop.
    """
    rank_key = struct(
        logged_metric(metric).alias("value"), (-col("version")).alias("seniority")
    )
    candidates = versions.select("model_name", "version", rank_key.alias("best"))
    ranges = Ranges.sampled_from(versions, ["model_name", "version"])
    replayed = with_running_aggregates(
        ranges.assign(candidates), F.max, ["best"], by=["model_name"], order=["version"]
    )
    return replayed.select(
        "model_name",
        "version",
        col("best.value").alias(metric),
        (-col("best_before.seniority")).alias("incumbent_version"),
        col("best_before.value").alias(f"incumbent_{metric}"),
        (
            col("best_before").isNull() | (col("best.value") > col("best_before.value"))
        ).alias("promoted"),
        when(col("best") == col("best_overall"), PRODUCTION)
        .otherwise(ARCHIVED)
        .alias("final_stage"),
    )


def to_log_entries(runs: DataFrame) -> DataFrame:
    """Explode parameters and metrics into one row per run, kind and name. Duplicate names keep the last value."""

    def build_entries(kind: str, source_col: str) -> Column:
        reversed_names = reverse(col(source_col)["name"])
        values = col(source_col)["value"]

        def get_last_entry(name: Column) -> Column:
            value = element_at(
                values, -array_position(reversed_names, name).cast("int")
            )
            text_value = value if kind == "param" else lit(None).cast("string")
            number_value = value if kind == "metric" else lit(None).cast("double")
            fields = {
                "kind": lit(kind),
                "name": name,
                "text_value": text_value,
                "number_value": number_value,
            }
            return struct(*(field.alias(column) for column, field in fields.items()))

        return coalesce(
            transform(array_compact(array_distinct(reversed_names)), get_last_entry),
            array(),
        )

    exploded = runs.select(
        "*",
        inline(
            concat(build_entries("param", "params"), build_entries("metric", "metrics"))
        ),
    )
    return exploded.select(
        "run_id", "kind", "name", "model_name", "version", "text_value", "number_value"
    )


def stage_changes(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return versions changed by decisions (``model_name``, ``challenger_version``, ``decision``), with new stages.

    A promotion also archives every other Production version of that model. A decision applies only while
    its challenger is still in the candidate stage, so decisions are idempotent whenever they are reapplied.
    """
    candidates = versions.filter(col("stage") == CANDIDATE).withColumnRenamed(
        "version", "challenger_version"
    )
    actionable = decisions.filter(col("decision") != SKIP).select(
        "model_name", "challenger_version", "decision"
    )
    pending = actionable.join(
        candidates, ["model_name", "challenger_version"], "left_semi"
    )
    is_challenger = col("version") == col("challenger_version")
    is_promotion = col("decision") == PROMOTE
    affected = versions.join(pending, "model_name").filter(
        is_challenger | (is_promotion & (col("stage") == PRODUCTION))
    )
    new_stage = when(is_challenger & is_promotion, PRODUCTION).otherwise(ARCHIVED)
    return affected.withColumn("stage", new_stage).select(*versions.columns)
