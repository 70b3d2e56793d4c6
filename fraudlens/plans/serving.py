"""Scoring service queries on ``scoring_requests``: validation, scoring and load-test reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fraudlens.functions.transactions import TYPES
from fraudlens.jobs import scoring
from fraudlens.operators import throughput
from fraudlens.operators.encoding import fixed_index_sql
from fraudlens.operators.models import score
from fraudlens.operators.requests import (
    TRANSACTION_ROUTE,
    parse_transaction_requests,
    get_route_requests,
)
from fraudlens.schemas import MONEY_COLUMNS
from fraudlens.sources.tables import load_table, table_path, write_parquet
from fraudlens.sources.workspace import create_workspace

INTERVAL_COUNTS_SQL = """time_bucket(INTERVAL 5 SECOND, sent_at) AS interval_start,
    count(DISTINCT request_id) FILTER (outcome = 'ok') AS ok_count,
    count(DISTINCT request_id) FILTER (outcome IS NULL OR outcome NOT IN ('ok', 'dropped')) AS fail_count,
    count(DISTINCT request_id) FILTER (outcome = 'dropped') AS dropped_count"""
SESSION_INTERVALS_SQL = (
    f"(SELECT session_id, {INTERVAL_COUNTS_SQL} FROM scoring_requests GROUP BY ALL)"
)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transaction request, returning a validity flag and any errors."""
    parsed_df = parse_transaction_requests(_transaction_requests(spark, data_dir))
    return parsed_df.select(
        "request_id", (col("errors") == "").alias("is_valid"), "errors"
    )


VALIDATE_REQUESTS_SQL = r"""
WITH requests AS (
    SELECT DISTINCT request_id, try_cast(body AS JSON) AS body FROM scoring_requests WHERE route = 'transaction'
), members AS (
    SELECT request_id, json_type(body) AS body_kind, place, field, json_type(body, '$.' || field) AS kind,
        body ->> field AS text,
        try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM (
        SELECT *, unnest(range(9)) AS place, unnest(['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg',
            'newbalanceOrig', 'nameDest', 'oldbalanceDest', 'newbalanceDest']) AS field
        FROM requests
    )
), checked AS (
    SELECT request_id, if(any_value(body_kind) = 'OBJECT', coalesce(string_agg(field || ':' || CASE
        WHEN kind IS NULL OR kind = 'NULL' THEN 'missing'
        WHEN field IN ('type', 'nameOrig', 'nameDest') THEN if(kind <> 'VARCHAR', 'wrong_type', NULL)
        WHEN number IS NULL OR NOT isfinite(number) OR (field = 'step' AND number <> floor(number)) THEN 'wrong_type'
        WHEN number < 0 THEN 'negative' END, ',' ORDER BY place), ''), 'body:malformed') AS errors
    FROM members GROUP BY request_id
)
SELECT request_id, errors = '' AS is_valid, errors FROM checked
"""


def train_serving_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the compact random forest for serving, then score its training set with the reloaded model."""
    source_path = table_path(data_dir, "transactions")
    model = scoring.load_serving_model(
        spark, create_workspace(spark, "registry"), source_path
    )
    type_idx = expr(fixed_index_sql("type", TYPES)).alias("type_idx")
    scored_df = score(model, scoring.read_rule_examples(spark, source_path))
    return scored_df.select(
        "step", type_idx, *MONEY_COLUMNS, "rule_label", "probability", "prediction"
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring service's response to each transaction request."""
    scored_df = scoring.score_transaction_requests(
        _transaction_requests(spark, data_dir),
        create_workspace(spark, "registry"),
        table_path(data_dir, "transactions"),
    )
    return write_parquet(
        scored_df, f"{create_workspace(spark, 'scoring')}/answers"
    ).drop("errors")


def request_outcome_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and dropped requests per load test and 5-second interval, with running totals."""
    return throughput.session_progress(load_table(spark, data_dir, "scoring_requests"))


REQUEST_OUTCOME_INTERVALS_SQL = f"""
SELECT *, (sum(ok_count) OVER so_far)::BIGINT AS ok_total, (sum(fail_count) OVER so_far)::BIGINT AS fail_total,
    (sum(dropped_count) OVER so_far)::BIGINT AS dropped_total, ok_count / 5 AS ok_per_second
FROM {SESSION_INTERVALS_SQL} WINDOW so_far AS (PARTITION BY session_id ORDER BY interval_start)
"""


def load_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the total request counts and throughput of each load test."""
    return throughput.summarise_sessions(
        load_table(spark, data_dir, "scoring_requests")
    )


LOAD_TEST_SUMMARY_SQL = f"""
SELECT session_id, sum(ok_count)::BIGINT AS ok_count, sum(fail_count)::BIGINT AS fail_count,
    sum(dropped_count)::BIGINT AS dropped_count,
    date_diff('second', min(interval_start), max(interval_start)) + 5 AS duration_seconds,
    sum(ok_count + fail_count) / duration_seconds AS avg_rps, max(ok_count) / 5 AS peak_ok_per_second
FROM {SESSION_INTERVALS_SQL} GROUP BY session_id
"""


def _transaction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_route_requests(
        load_table(spark, data_dir, "scoring_requests"), TRANSACTION_ROUTE
    )
