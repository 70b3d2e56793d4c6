"""Publishing transactions as messages, and batch reports on the message log ``txn_messages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudlens.operators.drift import ks_distances
from fraudlens.operators.messages import (
    decode_transactions,
    lag_quantiles,
    parse_transactions,
)
from fraudlens.operators.partitioning import ensure_min_parallelism
from fraudlens.schemas import MONEY_COLUMNS
from fraudlens.sources.tables import load_table, table_path
from fraudlens.sources.topics import FolderTopic
from fraudlens.sources.workspace import materialise, create_workspace
from fraudlens.streaming.scorer import publish_table


def _int_sql(field: str) -> str:
    return f"if(json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT'), try_cast(body ->> '{field}' AS INTEGER), NULL)"


def _double_sql(field: str) -> str:
    is_number = f"json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (body ->> '{field}') = 'NaN'"
    return f"if({is_number}, try_cast(body ->> '{field}' AS DOUBLE), NULL)"


DECODED_MESSAGES_SQL = f"""(
    SELECT message_id, topic_partition, arrived_at, {_int_sql("step")} AS step, body ->> 'type' AS type,
        {_double_sql("amount")} AS amount, body ->> 'nameOrig' AS nameorig,
        {_double_sql("oldbalanceOrg")} AS oldbalanceorg, {_double_sql("newbalanceOrig")} AS newbalanceorig,
        body ->> 'nameDest' AS namedest,
        {_double_sql("oldbalanceDest")} AS oldbalancedest, {_double_sql("newbalanceDest")} AS newbalancedest,
        {_int_sql("isFraud")} AS isfraud, {_int_sql("isFlaggedFraud")} AS isflaggedfraud,
        {_double_sql("_event_ts")} AS event_ts
    FROM (SELECT *, try_cast(value AS JSON) AS body FROM txn_messages) WHERE amount IS NOT NULL)"""


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every transaction to a file-backed topic, then read back and parse the messages."""
    topic = FolderTopic(f"{create_workspace(spark, 'topics')}/transactions")
    publish_table(spark, table_path(data_dir, "transactions"), topic)
    return parse_transactions(topic.read(spark))


def approx_message_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from send to arrival, per topic partition and day."""
    return lag_quantiles(_load_messages(spark, data_dir))


def message_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift (KS distance) of incoming monetary features against the historical transactions."""
    decoded = decode_transactions(_load_messages(spark, data_dir), ["arrived_at"])
    features = materialise(
        decoded.select(
            col("arrived_at").cast("date").alias("arrival_date"), *MONEY_COLUMNS
        )
    )
    return ks_distances(
        load_table(spark, data_dir, "transactions"),
        features,
        MONEY_COLUMNS,
        "arrival_date",
    )


MONEY_COLUMNS_SQL = (
    "amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest"
)
MESSAGE_INPUT_DRIFT_SQL = f"""
WITH arriving AS (
    SELECT arrived_at::DATE AS arrival_date, feature, value, 0 AS is_past
    FROM (UNPIVOT {DECODED_MESSAGES_SQL} ON {MONEY_COLUMNS_SQL} INTO NAME feature VALUE value) WHERE isfinite(value)
), past AS (
    SELECT arrival_date, feature, value, 1 AS is_past
    FROM (UNPIVOT transactions ON {MONEY_COLUMNS_SQL} INTO NAME feature VALUE value)
    JOIN (SELECT DISTINCT arrival_date, feature FROM arriving) USING (feature) WHERE isfinite(value)
), shares AS (
    SELECT *, sum(is_past) OVER so_far / sum(is_past) OVER whole AS past_share,
        sum(1 - is_past) OVER so_far / sum(1 - is_past) OVER whole AS current_share
    FROM (FROM arriving UNION ALL FROM past)
    WINDOW whole AS (PARTITION BY arrival_date, feature), so_far AS (PARTITION BY arrival_date, feature ORDER BY value)
)
SELECT arrival_date, feature, sum(is_past)::BIGINT AS baseline_count, sum(1 - is_past)::BIGINT AS current_count,
    max(abs(past_share - current_share)) AS distance
FROM shares GROUP BY arrival_date, feature HAVING baseline_count > 0
"""


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(load_table(spark, data_dir, "txn_messages"))
