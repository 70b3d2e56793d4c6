"""Operational reports: alerts on ``metric_samples`` and throughput from ``stream_progress``."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import alerts, throughput
from fraudlens.operators.series import SeriesSelector, counter_rates
from fraudlens.sources.tables import load_table


def _windowed_samples_sql(condition: str, minutes: int) -> str:
    """Build SQL that assigns deduplicated finite samples to sliding lookback windows ending every 30 seconds."""
    return f"""(
    FROM (
        SELECT *, time_bucket(INTERVAL 30 SECOND, ts) + unnest(range({2 * minutes + 1})) * INTERVAL 30 SECOND AS tick
        FROM (
            SELECT cluster_name, namespace, pod, container, ts, max(value) AS value
            FROM metric_samples WHERE isfinite(value) AND {condition} GROUP BY ALL
        )
    ) WHERE ts <= tick AND ts > tick - INTERVAL {minutes} MINUTE)"""


def cpu_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each container's per-second CPU usage over a sliding two-minute window, handling counter resets."""
    samples = load_table(spark, data_dir, "metric_samples")
    return counter_rates(
        samples, SeriesSelector(alerts.CPU_USAGE_METRIC), alerts.CONTAINER_LABELS
    )


CPU_COUNTER_RATE_SQL = f"""
SELECT cluster_name, namespace, pod, container, tick, count(*) AS sample_count,
    sum(if(value < earlier, value, value - earlier) ORDER BY ts) AS increase,
    increase / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
FROM (
    SELECT *, lag(value) OVER (PARTITION BY cluster_name, namespace, pod, container, tick ORDER BY ts) AS earlier
    FROM {_windowed_samples_sql("metric = 'container_cpu_usage_seconds_total'", 2)}
    WHERE namespace IS NOT NULL AND pod IS NOT NULL AND container IS NOT NULL
)
GROUP BY cluster_name, namespace, pod, container, tick HAVING count(*) >= 2
"""


def pod_cpu_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring pod's CPU usage as a fraction of its CPU request at every evaluation tick."""
    return alerts.pod_utilisation(load_table(spark, data_dir, "metric_samples"))


POD_CPU_UTILISATION_SQL = f"""
SELECT cluster_name, pod, tick, rate AS cpu_rate, requested_cores, rate / requested_cores AS utilisation
FROM ({CPU_COUNTER_RATE_SQL})
JOIN (
    SELECT cluster_name, namespace, pod, container, tick, last(value ORDER BY ts) AS requested_cores
    FROM {_windowed_samples_sql("metric = 'kube_pod_container_resource_requests' AND resource = 'cpu'", 5)} GROUP BY ALL
) USING (cluster_name, namespace, pod, container, tick)
WHERE namespace = 'fraud' AND container = 'fraud-api' AND regexp_full_match(pod, 'fraud-api-.*') AND requested_cores > 0
"""


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the scoring service's three alert rules and return all pending and fired episodes."""
    return alerts.alert_episodes(load_table(spark, data_dir, "metric_samples")).drop(
        "peak_utilisation"
    )


REPLICA_SAMPLES_SQL = "metric = 'kube_deployment_status_replicas' AND namespace = 'fraud' AND deployment = 'fraud-api'"
EPISODES_WITH_PEAKS_SQL = f"""
WITH busy AS (FROM ({POD_CPU_UTILISATION_SQL}) WHERE utilisation > 0.8),
at_limit AS (
    SELECT cluster_name, tick FROM {_windowed_samples_sql(REPLICA_SAMPLES_SQL, 5)}
    GROUP BY cluster_name, tick HAVING last(value ORDER BY ts, value) = 6
), breaches(cluster_name, alert_name, pod, severity, hold, tick, utilisation) AS (
    SELECT cluster_name, 'pod_high_cpu', pod, 'warning', INTERVAL 5 MINUTE, tick, utilisation FROM busy
    UNION ALL SELECT cluster_name, 'at_max_replicas', '', 'info', INTERVAL 2 MINUTE, tick, NULL FROM at_limit
    UNION ALL SELECT cluster_name, 'saturated_at_max_replicas', '', 'critical', INTERVAL 5 MINUTE, tick,
        max(utilisation)
    FROM at_limit JOIN busy USING (cluster_name, tick) GROUP BY cluster_name, tick
)
SELECT cluster_name, alert_name, pod, severity, min(tick) AS started_at,
    if(min(tick) + hold <= max(tick), min(tick) + hold, NULL) AS fired_at, max(tick) AS ended_at,
    max(utilisation) AS peak_utilisation
FROM (
    SELECT *,
        tick - INTERVAL 30 SECOND * row_number() OVER (PARTITION BY cluster_name, alert_name, pod ORDER BY tick) AS run
    FROM breaches
)
GROUP BY cluster_name, alert_name, pod, severity, hold, run
"""
EVALUATE_ALERT_RULES_SQL = (
    f"SELECT * EXCLUDE (peak_utilisation) FROM ({EPISODES_WITH_PEAKS_SQL})"
)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fired alerts by name and five-minute window for the on-call team."""
    return alerts.digest(evaluate_alert_rules(spark, data_dir))


ALERT_DIGEST_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, fired_at) AS period_start, alert_name, severity, count(*) AS alert_count,
    min(fired_at) AS first_fired_at, list_sort(list(DISTINCT cluster_name)) AS clusters
FROM ({EVALUATE_ALERT_RULES_SQL}) WHERE fired_at IS NOT NULL GROUP BY ALL
"""


def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each benchmark run's input and processing rates and flag runs with a growing backlog."""
    return throughput.summarise_runs(
        load_table(spark, data_dir, "stream_progress")
    ).drop("offered_rps")


RUN_RATES_SQL = """
SELECT stream_id, max(offered_rps) AS offered_rps, count(*) AS batch_count,
    avg(arriving) AS avg_input_rps, avg(processed) AS avg_processed_rps,
    max(arriving) AS max_input_rps, max(processed) AS max_processed_rps,
    sum(coalesce(num_input, 0))::BIGINT AS total_rows,
    avg_input_rps > 1.05 * avg_processed_rps AS has_backlog,
    if(has_backlog, 100 * (avg_input_rps - avg_processed_rps) / nullif(avg_processed_rps, 0), NULL) AS excess_percent
FROM (
    SELECT *, if(isfinite(input_rps), input_rps, 0) AS arriving,
        if(isfinite(processed_rps), processed_rps, 0) AS processed
    FROM stream_progress QUALIFY row_number() OVER (PARTITION BY stream_id, batch_id ORDER BY polled_at DESC) = 1
)
GROUP BY stream_id
"""
THROUGHPUT_SUMMARY_SQL = f"SELECT * EXCLUDE (offered_rps) FROM ({RUN_RATES_SQL})"


def backlog_by_offered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare benchmark runs by offered load and flag the scorer's maximum sustainable load."""
    return throughput.summarise_loads(load_table(spark, data_dir, "stream_progress"))


BACKLOG_BY_OFFERED_LOAD_SQL = f"""
SELECT *, coalesce(offered_rps = max(offered_rps) FILTER (avg_input_rps <= 1.05 * avg_processed_rps) OVER (), false)
    AS is_ceiling
FROM (
    SELECT offered_rps, count(*) AS run_count, count(*) FILTER (has_backlog) AS backlog_runs,
        avg(avg_input_rps) AS avg_input_rps, avg(avg_processed_rps) AS avg_processed_rps
    FROM ({RUN_RATES_SQL}) WHERE offered_rps IS NOT NULL GROUP BY offered_rps
)
"""
