"""Queries on ``model_versions``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudlens.functions.timestamps import timestamp
from fraudlens.operators.partitioning import ensure_min_parallelism
from fraudlens.operators.versions import get_latest_per_stage, replay_promotions
from fraudlens.sources.tables import load_table
from fraudlens.sources.workspace import create_workspace
from fraudlens.stores.run_log import RunLog

SECOND_BATCH_START = datetime(2024, 3, 12)


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version per stage, labelling the champion and challenger."""
    return get_latest_per_stage(load_table(spark, data_dir, "model_versions"))


LATEST_MODEL_VERSIONS_SQL = """
SELECT model_name, stage, version, run_id, created_at, count(*) OVER same_stage AS version_count,
    CASE stage WHEN 'Production' THEN 'champion' WHEN 'None' THEN 'challenger' END AS model_role
FROM model_versions WINDOW same_stage AS (PARTITION BY model_name, stage)
QUALIFY version = max(version) OVER same_stage
"""


def promotion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the promotion decision for every version, promoting only when recall strictly improves."""
    return replay_promotions(load_table(spark, data_dir, "model_versions"))


PROMOTION_HISTORY_SQL = """
WITH recalls AS (
    SELECT model_name, version, [entry.value FOR entry IN metrics IF entry.name = 'recall'][-1] AS logged,
        if(NOT isnan(logged), logged, 0) AS recall
    FROM model_versions
), judged AS (
    SELECT *, coalesce(recall > max(recall) OVER earlier, true) AS promoted
    FROM recalls
    WINDOW earlier AS (PARTITION BY model_name ORDER BY version ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
)
SELECT model_name, version, recall,
    max(version) FILTER (promoted) OVER earlier AS incumbent_version,
    arg_max(recall, version) FILTER (promoted) OVER earlier AS incumbent_recall, promoted,
    if(version = max(version) FILTER (promoted) OVER (PARTITION BY model_name), 'Production', 'Archived') AS final_stage
FROM judged WINDOW earlier AS (PARTITION BY model_name ORDER BY version ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
"""


def record_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all run parameters and metrics in two batches. Appends are idempotent, so repeating the second is a no-op."""
    runs_df = ensure_min_parallelism(load_table(spark, data_dir, "model_versions"))
    in_first_batch = col("created_at") < timestamp(SECOND_BATCH_START)
    run_log = RunLog(spark, create_workspace(spark, "runs"))
    for batch_filter in (in_first_batch, ~in_first_batch, ~in_first_batch):
        run_log.append(runs_df.filter(batch_filter))
    return run_log.read()


RECORD_RUN_LOG_SQL = """
WITH entries AS (
    SELECT run_id, 'param' AS kind, model_name, version, generate_subscripts(params, 1) AS place,
        unnest(params).name AS name, unnest(params).value AS text_value
    FROM model_versions
    UNION ALL BY NAME
    SELECT run_id, 'metric' AS kind, model_name, version, generate_subscripts(metrics, 1) AS place,
        unnest(metrics).name AS name, unnest(metrics).value AS number_value
    FROM model_versions
)
SELECT run_id, kind, name, model_name, version, text_value, number_value FROM entries WHERE name IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY run_id, kind, name)
"""
