"""Streaming loaders and monitors, run on a replay of a stored table.

The table is replayed in several out-of-order batches, and the job restarts from its checkpoint between them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.alerts import POD_HIGH_CPU
from fraudlens.operators.taxi_features import HOURLY_STATS
from fraudlens.plans.cleaning import (
    KEPT_ROWS_SQL,
    KNOWN_TYPES_SQL,
    TRANSACTION_COLUMNS_SQL,
)
from fraudlens.plans.evaluation import CONFUSION_SQL, USABLE_PREDICTIONS_SQL
from fraudlens.plans.messages import DECODED_MESSAGES_SQL
from fraudlens.plans.monitoring import EPISODES_WITH_PEAKS_SQL
from fraudlens.plans.serving import INTERVAL_COUNTS_SQL
from fraudlens.sources.tables import load_table
from fraudlens.sources.workspace import create_workspace
from fraudlens.streaming import loaders, monitors
from fraudlens.streaming.alerts import monitor_alerts
from fraudlens.streaming.replay import replay_rows, stream_parquet
from fraudlens.streaming.running import Schedule

MIN_STATE_PARTITIONS = 4
ROWS_PER_STATE_PARTITION = 250_000

# Takes a streaming DataFrame, an output path, a checkpoint path and a schedule, and returns the output table.
StreamJob = Callable[[DataFrame, str, str, Schedule], DataFrame]


def decode_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON messages into typed rows, dropping those without an amount."""
    return _replay_stream(
        spark, data_dir, "txn_messages", loaders.load_decoded_messages
    )


DECODE_TRANSACTION_STREAM_SQL = (
    f"SELECT * EXCLUDE (topic_partition, arrived_at) FROM {DECODED_MESSAGES_SQL}"
)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch cleaning rules to the message stream and deduplicate transactions across micro-batches."""
    return _replay_stream(
        spark, data_dir, "txn_messages", loaders.load_cleaned_messages
    )


STREAM_CLEAN_TRANSACTIONS_SQL = f"""
WITH raw AS (SELECT {TRANSACTION_COLUMNS_SQL} FROM {DECODED_MESSAGES_SQL}) {KEPT_ROWS_SQL}
"""


def stream_hourly_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message count, total amount and labelled fraud count by event-time hour and transaction type."""
    return _replay_stream(
        spark, data_dir, "txn_messages", monitors.monitor_hourly_fraud
    )


STREAM_HOURLY_FRAUD_COUNTS_SQL = f"""
SELECT date_trunc('hour', CASE WHEN event_ts >= 0 AND event_ts < 4102444800
        THEN make_timestamp(floor(event_ts)::BIGINT * 1000000) ELSE arrived_at END) AS hour_start,
    if(type IN {KNOWN_TYPES_SQL}, type, 'OTHER') AS type_group, count(*) AS message_count,
    count(*) FILTER (isfraud = 1) AS fraud_count, coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM {DECODED_MESSAGES_SQL} GROUP BY hour_start, type_group
"""


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest hourly features per driver, handling late, corrected and duplicate rows."""
    return _replay_stream(
        spark,
        data_dir,
        HOURLY_STATS.name,
        partial(loaders.load_current_features, view=HOURLY_STATS),
    )


STREAM_FEATURE_UPSERT_SQL = """
FROM driver_hourly_stats
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC) = 1
"""


def stream_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily recall and false-positive rate from a stream of labelled predictions."""
    return _replay_stream(
        spark, data_dir, "model_predictions", monitors.monitor_model_quality
    )


STREAM_MODEL_QUALITY_SQL = f"""
SELECT run_id, scored_at::DATE AS score_date, {CONFUSION_SQL},
    tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_positive_rate
FROM {USABLE_PREDICTIONS_SQL} GROUP BY run_id, score_date
"""


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and dropped scoring requests in five-second tumbling windows."""
    return _replay_stream(
        spark, data_dir, "scoring_requests", monitors.monitor_request_outcomes
    )


STREAM_REQUEST_OUTCOMES_SQL = f"""
SELECT {INTERVAL_COUNTS_SQL}, ok_count / 5 AS ok_per_second FROM scoring_requests GROUP BY interval_start
"""


def stream_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all three scoring service alert rules on the metric stream and return the episodes that fired."""
    return _replay_stream(spark, data_dir, "metric_samples", monitor_alerts)


STREAM_ALERT_RULES_SQL = f"FROM ({EPISODES_WITH_PEAKS_SQL}) WHERE fired_at IS NOT NULL"


def stream_pod_cpu_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the metric stream for scoring pods that stay above 80% CPU for five minutes."""
    alerts_df = _replay_stream(
        spark, data_dir, "metric_samples", partial(monitor_alerts, rules=[POD_HIGH_CPU])
    )
    return alerts_df.drop("alert_name", "severity")


STREAM_POD_CPU_ALERTS_SQL = f"""
SELECT * EXCLUDE (alert_name, severity) FROM ({STREAM_ALERT_RULES_SQL}) WHERE alert_name = 'pod_high_cpu'
"""


def _replay_stream(
    spark: SparkSession, data_dir: str, table_name: str, job: StreamJob
) -> DataFrame:
    """Run a job once per replayed batch and return its final output. State partitions scale with total row count."""
    df = load_table(spark, data_dir, table_name)
    work_dir = create_workspace(spark, "stream")
    schedule = Schedule(
        state_partitions=max(
            MIN_STATE_PARTITIONS, df.count() // ROWS_PER_STATE_PARTITION
        )
    )
    for input_dir in replay_rows(df):
        result = job(
            stream_parquet(spark, input_dir, df.schema),
            f"{work_dir}/output",
            f"{work_dir}/checkpoint",
            schedule,
        )
    return result
