"""Exact quartiles and Tukey's fences, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from fraudlens.functions.numeric import is_finite
from fraudlens.operators.lookups import lookup
from fraudlens.operators.ordering import RANGE, Ranges
from fraudlens.sources.workspace import materialise

FENCE_SPREADS = 1.5
QUARTILES = ("lower_quartile", "median_value", "upper_quartile")


def outlier_counts(
    df: DataFrame, group_col: str, features: Sequence[str], is_fraud: Column
) -> DataFrame:
    """Compute quartiles, Tukey's fences and outlier counts over the finite values of each group and ``feature``.

    A quartile is the value at rank ceil(k * n / 4), without interpolation. Values are counted in ranges of roughly
    equal size, and only the distinct values in ranges that contain a quartile are shuffled and sorted.
    """
    by, value = [group_col, "feature"], col("value")
    wide_df = materialise(df.select(group_col, is_fraud.alias("_is_fraud"), *features))
    long_df = wide_df.unpivot(
        [group_col, "_is_fraud"], list(features), "feature", "value"
    ).filter(is_finite(value))

    quartiles = _quartiles(long_df, by, materialise(_quartile_ranges(long_df, by)))
    margin = FENCE_SPREADS * (col("upper_quartile") - col("lower_quartile"))
    fences = {
        "lower_fence": col("lower_quartile") - margin,
        "upper_fence": col("upper_quartile") + margin,
    }

    is_low = value < col("lower_fence")
    is_high = value > col("upper_fence")
    with_fences = lookup(
        long_df, struct(*by), materialise(quartiles.withColumns(fences))
    )
    return with_fences.groupBy(*by).agg(
        count("*").alias("value_count"),
        count_if("_is_fraud").alias("fraud_count"),
        *(F.max(name).alias(name) for name in (*QUARTILES, *fences)),
        count_if(is_low).alias("low_count"),
        count_if(is_high).alias("high_count"),
        count_if((is_low | is_high) & col("_is_fraud")).alias("outlier_fraud_count"),
    )


def _quartile_ranges(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``ranges`` per group ``key``: each quartile's range bounds and its rank (``place``) within that range."""
    ranged_df = Ranges.sampled_from(long_df, [*by, "value"]).assign(long_df)
    histogram = ranged_df.groupBy(*by, RANGE).agg(
        count("*").alias("rows"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("rows").over(group_window.orderBy(RANGE)) - col("rows")
    with_totals = histogram.withColumns(
        {"before": preceding_count, "overall": F.sum("rows").over(group_window)}
    )
    per_quartile = with_totals.withColumn(
        "quartile", explode(sequence(lit(1), lit(len(QUARTILES))))
    )
    with_ranks = per_quartile.withColumn(
        "place", expr("(quartile * overall + 3) div 4") - col("before")
    )
    grouped = with_ranks.filter(col("place").between(1, col("rows"))).groupBy(
        struct(*by).alias("key")
    )
    return grouped.agg(
        collect_list(struct("quartile", "least", "greatest", "place")).alias("ranges")
    )


def _quartiles(long_df: DataFrame, by: Sequence[str], ranges: DataFrame) -> DataFrame:
    """Return the quartile values per group ``key``, using the ranges and ranks from ``_quartile_ranges``."""
    joined = lookup(long_df, struct(*by), ranges).select(*by, "value", inline("ranges"))
    in_range = joined.filter(col("value").between(col("least"), col("greatest")))
    value_counts = in_range.groupBy(*by, "quartile", "place", "value").agg(
        count("*").alias("rows")
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*by, "quartile").orderBy("value")
    )
    candidates = value_counts.withColumn("so_far", cumulative_count).filter(
        col("so_far") >= col("place")
    )
    aggs = (
        F.min(when(col("quartile") == k, col("value"))).alias(name)
        for k, name in enumerate(QUARTILES, 1)
    )
    return candidates.groupBy(struct(*by).alias("key")).agg(*aggs)
