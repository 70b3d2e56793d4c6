"""Evaluate monitoring time series (``metric``, label columns, ``ts``, ``value``) at regularly spaced ticks.

Samples are grouped into time buckets, and each series is evaluated one bucket at a time. This spreads a long
series across many tasks, and a streaming job only has to recompute the buckets that receive new samples.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from fraudlens.functions.numeric import all_of, is_finite
from fraudlens.functions.timestamps import (
    ceil_to,
    epoch_micros,
    floor_to,
    from_epoch_micros,
    micros,
)
from fraudlens.operators.partitioning import num_shuffle_partitions

TICKS_PER_BUCKET = 60


@dataclass(frozen=True)
class SeriesSelector:
    """Selects series by metric name, exact label values and fully anchored label regexes."""

    metric: str
    equals: Mapping[str, str] = field(default_factory=dict)
    matches: Mapping[str, str] = field(default_factory=dict)

    def condition(self) -> Column:
        """Return a predicate that matches the finite samples of the selected series."""
        return (
            (col("metric") == self.metric)
            & all_of(col(label) == value for label, value in self.equals.items())
            & all_of(
                col(label).rlike(rf"^(?:{pattern})\z")
                for label, pattern in self.matches.items()
            )
            & is_finite("value")
        )


@dataclass(frozen=True)
class EvaluationGrid:
    """Evaluation interval and lookback windows. Series are evaluated at each multiple of ``step`` since the epoch."""

    step: timedelta = timedelta(seconds=30)
    rate_window: timedelta = timedelta(minutes=2)
    gauge_lookback: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.step <= min(self.rate_window, self.gauge_lookback):
            raise ValueError(
                "the step must be positive and no longer than the rate window and the gauge lookback"
            )

    @property
    def stretch_length(self) -> int:
        """Length of a time bucket in microseconds."""
        return micros(self.step) * TICKS_PER_BUCKET

    def last_seen(self) -> Column:
        """Return the last epoch microsecond at which a sample is still within a tick's lookback window."""
        lookback = when(col("is_counter"), micros(self.rate_window)).otherwise(
            micros(self.gauge_lookback)
        )
        return col("at") + lookback - 1


def with_time_buckets(
    samples: DataFrame, grid: EvaluationGrid = EvaluationGrid()
) -> DataFrame:
    """Replace ``ts`` with ``at`` and add the bucket start time as ``stretch``, both in epoch microseconds.

    Samples need an ``is_counter`` column, which is false for gauges. The few samples that fall within the
    lookback windows of two buckets are duplicated into both.
    """
    bucket_length = grid.stretch_length
    bucket_starts = sequence(
        floor_to("at", bucket_length), grid.last_seen(), lit(bucket_length)
    )
    return (
        samples.withColumn("at", epoch_micros("ts"))
        .withColumn("stretch", explode(bucket_starts))
        .drop("ts")
    )


def evaluate_series(
    bucketed: DataFrame, labels: Sequence[str], grid: EvaluationGrid = EvaluationGrid()
) -> DataFrame:
    """Evaluate the output of ``with_time_buckets`` at each ``tick``, given one counter and one gauge per label set.

    ``sample_count``, ``increase`` and ``rate`` describe the counter within the rate window. A decrease is treated
    as a counter reset to 0. The rate is not extrapolated, so it is null with fewer than two samples.
    ``gauge`` is the latest value within the lookback. Samples are deduplicated by timestamp, keeping the maximum
    value. Evaluating counters and gauges in one pass avoids a join between them.
    """
    at, value, is_counter, bucket = map(col, ("at", "value", "is_counter", "stretch"))
    # All later steps reuse this shuffle. The partition count is explicit because adaptive execution would size
    # partitions by the small compressed input, not by the ticks it is exploded into.
    partitioned = bucketed.repartition(
        num_shuffle_partitions(bucketed.sparkSession), *labels, bucket
    )
    dedup_window = Window.partitionBy(*labels, bucket, is_counter, at).orderBy(
        value.desc()
    )
    deduplicated = partitioned.withColumn(
        "place", row_number().over(dedup_window)
    ).filter(col("place") == 1)
    series_window = Window.partitionBy(*labels, bucket, is_counter).orderBy(at)
    previous_value = lag(value).over(series_window)
    deltas = deduplicated.withColumns(
        {
            "growth": when(value < previous_value, value).otherwise(
                value - previous_value
            ),
            "previous_at": lag(at).over(series_window),
            "replaced_at": when(~is_counter, lead(at).over(series_window)),
        }
    )

    start = greatest(ceil_to(at, micros(grid.step)), bucket)
    end = least(
        grid.last_seen(), col("replaced_at") - 1, bucket + (grid.stretch_length - 1)
    )
    exploded = deltas.withColumn(
        "tick",
        explode(when(start <= end, sequence(start, end, lit(micros(grid.step))))),
    )

    counter_at = when(is_counter, at)
    is_delta_in_window = is_counter & (
        col("previous_at") > col("tick") - micros(grid.rate_window)
    )
    increase = F.sum(when(is_delta_in_window, col("growth")))
    ticks = exploded.groupBy(*labels, bucket, "tick").agg(
        count(counter_at).alias("sample_count"),
        increase.alias("increase"),
        try_divide(increase, (F.max(counter_at) - F.min(counter_at)) / 1e6).alias(
            "rate"
        ),
        F.max(when(~is_counter, value)).alias("gauge"),
    )
    return ticks.withColumn("tick", from_epoch_micros("tick"))


def counter_rates(
    samples: DataFrame,
    selector: SeriesSelector,
    labels: Sequence[str],
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Run ``evaluate_series`` on the selected counters that have all ``labels``, keeping only ticks with a rate."""
    selected = (
        samples.filter(selector.condition())
        .dropna(subset=list(labels))
        .withColumn("is_counter", lit(True))
    )
    rates = evaluate_series(with_time_buckets(selected, grid), labels, grid).filter(
        col("sample_count") >= 2
    )
    return rates.drop("stretch", "gauge")


def find_episodes(
    ticks: DataFrame,
    keys: Sequence[str],
    value: Column,
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Find maximal runs of consecutive ticks per key, with ``started_at``, ``ended_at`` and the ``peak`` of ``value``.

    ``ticks`` must have at most one row per key and ``tick``. Runs are found within each day first, and only
    those partial runs are then merged across day boundaries.
    """
    daily_runs = find_runs_in_period(
        ticks.withColumn("_day", col("tick").cast("date")), [*keys, "_day"], value, grid
    )
    return merge_adjacent_runs(daily_runs, keys, grid)


def find_runs_in_period(
    ticks: DataFrame,
    keys: Sequence[str],
    value: Column,
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Find runs as ``find_episodes`` does, but in a single pass, for keys that include a bounded time period."""
    tick = col("tick")
    single_tick_runs = ticks.select(
        *keys, tick.alias("started_at"), tick.alias("ended_at"), value.alias("peak")
    )
    return merge_adjacent_runs(single_tick_runs, keys, grid)


def merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], grid: EvaluationGrid = EvaluationGrid()
) -> DataFrame:
    """Merge each key's runs that follow each other without a gap (gaps and islands).

    A run's end time minus the cumulative duration is constant until there is a gap, so it identifies the merged run.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("started_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_duration = F.sum(
        col("ended_at") - col("started_at") + lit(grid.step)
    ).over(cumulative_window)
    grouped = runs.withColumn("_run", col("ended_at") - cumulative_duration).groupBy(
        *keys, "_run"
    )
    return grouped.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("peak").alias("peak"),
    ).drop("_run")
