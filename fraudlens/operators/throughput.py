"""Throughput metrics for streaming benchmarks and scoring service load tests."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from fraudlens.functions.numeric import finite_or_zero, holds
from fraudlens.functions.timestamps import period_start, whole_seconds_between
from fraudlens.operators.ordering import RANGE, running_total, with_running_aggregates

# A stream has a backlog when its input rate exceeds its processing rate by more than this factor.
BACKLOG_SLACK = 1.05
# Valid request outcomes and the default reporting interval for load tests.
REQUEST_OUTCOMES = ("ok", "fail", "dropped")
INTERVAL = timedelta(seconds=5)

OUTCOME_COUNTS = tuple(f"{outcome}_count" for outcome in REQUEST_OUTCOMES)


def has_backlog(tolerance_factor: float = BACKLOG_SLACK) -> Column:
    """Check whether the mean input rate exceeds ``tolerance_factor`` times the mean processing rate."""
    return col("avg_input_rps") > tolerance_factor * col("avg_processed_rps")


def summarise_runs(
    progress: DataFrame, tolerance_factor: float = BACKLOG_SLACK
) -> DataFrame:
    """Aggregate a progress log into offered load, rates and backlog status per ``stream_id``.

    Batches polled more than once are deduplicated to the latest poll. Missing rates are treated as 0.
    """
    batch_metrics = struct("offered_rps", "input_rps", "processed_rps", "num_input")
    batches = progress.groupBy("stream_id", "batch_id").agg(
        max_by(batch_metrics, "polled_at").alias("last")
    )
    input_rate = finite_or_zero("last.input_rps")
    processing_rate = finite_or_zero("last.processed_rps")
    runs = batches.groupBy("stream_id").agg(
        F.max("last.offered_rps").alias("offered_rps"),
        count("*").alias("batch_count"),
        avg(input_rate).alias("avg_input_rps"),
        avg(processing_rate).alias("avg_processed_rps"),
        F.max(input_rate).alias("max_input_rps"),
        F.max(processing_rate).alias("max_processed_rps"),
        coalesce(F.sum("last.num_input"), lit(0)).alias("total_rows"),
    )
    excess = try_divide(
        100 * (col("avg_input_rps") - col("avg_processed_rps")),
        col("avg_processed_rps"),
    )
    return runs.withColumns(
        {
            "has_backlog": has_backlog(tolerance_factor),
            "excess_percent": when(has_backlog(tolerance_factor), excess),
        }
    )


def summarise_loads(
    progress: DataFrame, tolerance_factor: float = BACKLOG_SLACK
) -> DataFrame:
    """Return one row per offered load, with the mean rates across its runs and ``is_ceiling``."""
    runs = summarise_runs(progress, tolerance_factor).filter(
        col("offered_rps").isNotNull()
    )
    load_stats = runs.groupBy("offered_rps").agg(
        count("*").alias("run_count"),
        count_if("has_backlog").alias("backlog_runs"),
        avg("avg_input_rps").alias("avg_input_rps"),
        avg("avg_processed_rps").alias("avg_processed_rps"),
    )
    return with_throughput_ceiling(load_stats, tolerance_factor)


def with_throughput_ceiling(
    load_stats: DataFrame, tolerance_factor: float = BACKLOG_SLACK
) -> DataFrame:
    """Add ``is_ceiling``, which flags the highest offered load sustained without a backlog."""
    max_sustained_rps = (
        load_stats.filter(~has_backlog(tolerance_factor))
        .agg(F.max("offered_rps"))
        .scalar()
    )
    return load_stats.withColumn(
        "is_ceiling", holds(col("offered_rps") == max_sustained_rps)
    )


def count_outcomes(
    requests: DataFrame, by: Sequence[str] = (), interval: timedelta = INTERVAL
) -> DataFrame:
    """Count deduplicated requests by group, ``interval_start`` and outcome. Unknown outcomes count as failures."""
    outcome = when(col("outcome").isin(*REQUEST_OUTCOMES), col("outcome")).otherwise(
        "fail"
    )
    counts = (
        count_if(outcome == name).alias(column)
        for name, column in zip(REQUEST_OUTCOMES, OUTCOME_COUNTS)
    )
    return requests.groupBy(
        *by, period_start("sent_at", interval).alias("interval_start")
    ).agg(*counts)


def ok_per_second(interval: timedelta = INTERVAL) -> Column:
    """Compute successful requests per second from the output of ``count_outcomes``."""
    return col("ok_count") / interval.total_seconds()


def session_progress(
    request_log: DataFrame, interval: timedelta = INTERVAL
) -> DataFrame:
    """Return outcome counts and running totals per session and interval."""
    by_day = _session_intervals(request_log, interval).withColumn(
        RANGE, col("interval_start").cast("date")
    )
    intervals = with_running_aggregates(
        by_day, F.sum, OUTCOME_COUNTS, by=["session_id"], order=["interval_start"]
    )
    totals = (
        running_total(f"{outcome}_count").alias(f"{outcome}_total")
        for outcome in REQUEST_OUTCOMES
    )
    rate = ok_per_second(interval).alias("ok_per_second")
    return intervals.select(
        "session_id", "interval_start", *OUTCOME_COUNTS, *totals, rate
    )


def summarise_sessions(
    request_log: DataFrame, interval: timedelta = INTERVAL
) -> DataFrame:
    """Return outcome totals and request rates per session. The rates exclude dropped requests."""
    duration = whole_seconds_between(
        F.min("interval_start"), F.max("interval_start") + lit(interval)
    )
    return (
        _session_intervals(request_log, interval)
        .groupBy("session_id")
        .agg(
            *(F.sum(name).alias(name) for name in OUTCOME_COUNTS),
            duration.alias("duration_seconds"),
            try_divide(F.sum("ok_count") + F.sum("fail_count"), duration).alias(
                "avg_rps"
            ),
            F.max(ok_per_second(interval)).alias("peak_ok_per_second"),
        )
    )


def _session_intervals(request_log: DataFrame, interval: timedelta) -> DataFrame:
    requests = request_log.select(
        "request_id", "session_id", "sent_at", "outcome"
    ).distinct()
    return count_outcomes(requests, ["session_id"], interval)
