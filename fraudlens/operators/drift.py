"""Measure feature drift between current data and a baseline.

Both inputs are unioned and unpivoted into ``feature`` and ``value`` columns. Baseline rows have a null period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    floor,
    get,
    greatest,
    lit,
    log1p,
    posexplode,
    signum,
    when,
)

from fraudlens.functions.numeric import is_finite
from fraudlens.operators.joins import union_all
from fraudlens.operators.ordering import RANGE, Ranges
from fraudlens.operators.partitioning import broadcast_if_small
from fraudlens.sources.workspace import materialise

# Histogram bins per factor of e, giving a relative bin width of about 0.4%.
BINS_PER_LOG_UNIT = 256

_ORDER = ("bin", "value")


def ks_distances(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], period: str
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov ``distance`` per feature and ``period`` of ``current``.

    Non-finite values are ignored. A histogram identifies the bins that could contain the maximum CDF
    distance, and every other bin is collapsed to one point before the shuffle. The points are then sorted
    within ranges, with one pass over the baseline regardless of the number of periods. Both inputs are read
    several times and should come from stored tables.
    """
    valid_current = current.filter(col(period).isNotNull()).select(period, *features)
    combined = union_all([valid_current, baseline.select(*features)])
    values = combined.select(
        period, posexplode(array(*features)).alias("feature", "value")
    ).filter(is_finite("value"))
    binned = values.withColumn(
        "bin", floor(signum("value") * log1p(F.abs("value")) * BINS_PER_LOG_UNIT)
    )

    flagged = binned.join(
        broadcast_if_small(_find_candidate_bins(binned, period)),
        ["feature", "bin"],
        "left",
    )
    collapsed = flagged.select(
        period, "feature", "bin", when(col("is_open"), col("value")).alias("value")
    )
    points = materialise(collapsed.groupBy(*collapsed.columns).count())
    distances = _max_cdf_distance(
        Ranges.sampled_from(points, ["feature", *_ORDER]).assign(points), period
    )
    return distances.withColumn("feature", get(lit(list(features)), "feature"))


def _find_candidate_bins(binned: DataFrame, period: str) -> DataFrame:
    """Find the bins in which a period's CDF distance could exceed its maximum over all bin edges."""
    bin_counts = _with_cumulative_counts(
        binned.groupBy("feature", "bin", period).count(), "bin", period
    )
    current_low, current_high, baseline_low, baseline_high = (
        col(f"{side}_{edge}") / col(side)
        for side in ("own", "past")
        for edge in ("before", "through")
    )
    edge_distance = greatest(
        F.abs(current_low - baseline_low), F.abs(current_high - baseline_high)
    )
    upper_bound = greatest(current_high - baseline_low, baseline_high - current_low)
    is_candidate = upper_bound > F.max(edge_distance).over(
        Window.partitionBy("feature", period)
    )
    return (
        bin_counts.select("feature", "bin", is_candidate.alias("is_open"))
        .filter("is_open")
        .distinct()
    )


def _max_cdf_distance(points: DataFrame, period: str) -> DataFrame:
    """Compute the maximum CDF distance, which occurs at or just below one of the period's own points."""
    range_keys = ["feature", RANGE, period]
    range_counts = _with_cumulative_counts(
        points.groupBy(range_keys).agg(F.sum("count").alias("count")), RANGE, period
    )

    def compute_distance(edge: str) -> Column:
        current_cdf, baseline_cdf = (
            (col(f"{side}_before") + col(f"{side}_{edge}")) / col(side)
            for side in ("own", "past")
        )
        return F.abs(current_cdf - baseline_cdf)

    return (
        _cumulative_counts_by_range(points, period)
        .join(range_counts, range_keys)
        .groupBy(period, "feature")
        .agg(
            F.max("past").alias("baseline_count"),
            F.max("own").alias("current_count"),
            F.max(greatest(compute_distance("below"), compute_distance("up_to"))).alias(
                "distance"
            ),
        )
    )


def _baseline_count(period: str) -> Column:
    return when(col(period).isNull(), col("count")).otherwise(0)


def _cumulative_counts_by_range(points: DataFrame, period: str) -> DataFrame:
    """Add exclusive and inclusive cumulative counts within each range, for the point's period and the baseline."""
    range_window = Window.partitionBy("feature", RANGE)
    current_running_count = F.sum("count").over(
        Window.partitionBy("feature", RANGE, period).orderBy(*_ORDER)
    )
    return points.withColumns(
        {
            "past_below": F.sum(_baseline_count(period)).over(
                range_window.orderBy(*_ORDER, asc_nulls_last(period))
            ),
            "past_up_to": F.sum(_baseline_count(period)).over(
                range_window.orderBy(*_ORDER)
            ),
            "own_up_to": current_running_count,
            "own_below": current_running_count - col("count"),
        }
    )


def _with_cumulative_counts(
    buckets: DataFrame, order_col: str, period: str
) -> DataFrame:
    """Add period (``own``) and baseline (``past``) counts: in total, ``_before`` each bucket and ``_through`` it."""
    sides = {
        "past": (_baseline_count(period), ["feature"]),
        "own": (col("count"), ["feature", period]),
    }
    frame_ends = {
        "": Window.unboundedFollowing,
        "_before": -1,
        "_through": Window.currentRow,
    }
    sums = {
        side
        + suffix: F.sum(count).over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, end)
        )
        for side, (count, partition_cols) in sides.items()
        for suffix, end in frame_ends.items()
    }
    return (
        buckets.withColumns(sums)
        .fillna(0, list(sums))
        .filter(col(period).isNotNull() & (col("past") > 0))
    )
