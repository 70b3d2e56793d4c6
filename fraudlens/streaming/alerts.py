"""Raise alerts for the scoring service from the live metric stream, producing the same episodes as the batch job.

A late sample can extend, split or retract an alert episode, so results are never final. The streaming state holds
the distinct samples per series and half-hour time bucket (the ``stretch`` column). Each micro-batch re-evaluates
the affected time buckets and upserts them into the signals table. It then reads only the affected date partitions
of that table and upserts the same time buckets into the alerts table. Episodes are stored there as one interval
per time bucket and merged on read, so the cost of a micro-batch does not grow with history or episode length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    struct,
    timestamp_micros,
    when,
)

from fraudlens.functions.timestamps import epoch_micros, floor_to, from_epoch_micros
from fraudlens.operators.alerts import (
    BREACH_KEY,
    POD_LABELS,
    RULES,
    SCORING_SERVICE,
    AlertRule,
    Service,
    breach_runs_to_alerts,
    meets_any_condition,
    rule_breaches,
    compute_signals,
)
from fraudlens.operators.series import (
    EvaluationGrid,
    with_time_buckets,
    merge_adjacent_runs,
    find_runs_in_period,
)
from fraudlens.sources.incremental import IncrementalTable, upsert_by_key
from fraudlens.streaming.running import Schedule, store_updates

_POD_KEY = [*POD_LABELS, "stretch"]
_CLUSTER_KEY = ["cluster_name", "stretch"]
_SIGNALS_SCHEMA = (
    "cluster_name string, pod string, stretch bigint, "
    "ticks array<struct<tick timestamp_ntz, utilisation double, replicas double>>"
)
_BREACH_INTERVALS_SCHEMA = (
    "cluster_name string, stretch bigint, "
    "pieces array<struct<rule int, pod string, started_at timestamp_ntz, ended_at timestamp_ntz, peak double>>"
)


def monitor_alerts(
    samples: DataFrame,
    target: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
    rules: Sequence[AlertRule] = RULES,
    service: Service = SCORING_SERVICE,
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Maintain a table of fired alert episodes, including open ones, and return its current contents."""
    spark = samples.sparkSession
    signals_table = IncrementalTable(
        spark, f"{target}/signals", _SIGNALS_SCHEMA, upsert_by_key(_POD_KEY), _day()
    )
    intervals_table = _open_breach_intervals_table(spark, target)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> bool:
        is_new = signals_table.append(
            _evaluate_rules(updates_df, rules, grid), str(batch_id)
        )
        batch_keys_df = signals_table.last_batch().select(_CLUSTER_KEY).distinct()
        signals_df = signals_table.read(signals_table.buckets_of(batch_keys_df)).join(
            batch_keys_df, _CLUSTER_KEY, "semi"
        )
        intervals_table.append(
            batch_keys_df.join(
                _find_breach_intervals(signals_df, rules, grid), _CLUSTER_KEY, "left"
            ),
            str(batch_id),
        )
        return is_new

    distinct_samples = collect_set(struct("is_counter", "at", "value")).alias("samples")
    ends_at = timestamp_micros(col("stretch") + grid.stretch_length)
    bucketed_df = with_time_buckets(service.select(samples, rules), grid).withColumn(
        "ends_at", ends_at
    )
    aggregated_df = (
        schedule.with_watermark(bucketed_df, "ends_at")
        .groupBy(*_POD_KEY, "ends_at")
        .agg(distinct_samples)
    )
    store_updates(aggregated_df, upsert_batch, checkpoint, schedule)
    return read_alerts(spark, target, rules, grid)


def read_alerts(
    spark: SparkSession,
    target: str,
    rules: Sequence[AlertRule] = RULES,
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Read the fired alert episodes written by ``monitor_alerts``. Pass the same rules and grid that it used."""
    intervals_df = (
        _open_breach_intervals_table(spark, target)
        .read()
        .select("cluster_name", inline("pieces"))
    )
    return breach_runs_to_alerts(
        merge_adjacent_runs(intervals_df, BREACH_KEY, grid), rules
    ).filter(col("fired_at").isNotNull())


def _open_breach_intervals_table(spark: SparkSession, target: str) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{target}/alerts", _BREACH_INTERVALS_SCHEMA, upsert_by_key(_CLUSTER_KEY)
    )


def _day() -> Column:
    return from_epoch_micros("stretch").cast("date").cast("string")


def _evaluate_rules(
    aggregated_df: DataFrame, rules: Sequence[AlertRule], grid: EvaluationGrid
) -> DataFrame:
    """Collect the ticks that meet any rule's condition per pod and time bucket. An empty list retracts earlier ticks.

    Rows are repartitioned before their sample arrays are exploded. All later steps preserve that partitioning.
    """
    samples_df = aggregated_df.repartition(*_POD_KEY).select(
        *_POD_KEY, inline("samples")
    )
    ticks = collect_list(
        when(meets_any_condition(rules), struct("tick", "utilisation", "replicas"))
    )
    return compute_signals(samples_df, grid).groupBy(_POD_KEY).agg(ticks.alias("ticks"))


def _find_breach_intervals(
    signals_df: DataFrame, rules: Sequence[AlertRule], grid: EvaluationGrid
) -> DataFrame:
    """Collect the intervals of consecutive ticks that breach a rule, for each cluster and time bucket that has any."""
    breaches_df = rule_breaches(signals_df.select(*POD_LABELS, inline("ticks")), rules)
    bucketed_df = breaches_df.withColumn(
        "stretch", floor_to(epoch_micros("tick"), grid.stretch_length)
    )
    intervals_df = find_runs_in_period(
        bucketed_df.repartition(*_CLUSTER_KEY),
        [*BREACH_KEY, "stretch"],
        col("utilisation"),
        grid,
    )
    interval = struct("rule", "pod", "started_at", "ended_at", "peak")
    return intervals_df.groupBy(_CLUSTER_KEY).agg(
        collect_list(interval).alias("pieces")
    )
