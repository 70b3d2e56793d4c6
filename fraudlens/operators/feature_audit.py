"""Audit point-in-time feature retrieval for freshness and data leakage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from fraudlens.functions.timestamps import whole_seconds_between
from fraudlens.operators.features import (
    FeatureView,
    null_if_expired,
    with_latest_records,
)
from fraudlens.operators.joins import as_of_join


def freshness_report(
    lookups: DataFrame,
    histories: Mapping[str, DataFrame],
    views: Sequence[FeatureView],
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Count fresh, expired and unmatched lookups per view and day, with the mean and max age of fresh matches."""
    valid_lookups = lookups.select(*views[0].keys, time_col).dropna()
    matched = with_latest_records(
        valid_lookups, histories, dict.fromkeys(views, ()), time_col
    )
    per_view = [
        struct(
            lit(view.name).alias("view_name"),
            col(view.name).isNotNull().alias("is_known"),
            whole_seconds_between(
                null_if_expired(col(view.name), view, time_col)[view.event_time],
                time_col,
            ).alias("age"),
        )
        for view in views
    ]
    ages = matched.select(
        col(time_col).cast("date").alias("lookup_date"), inline(array(*per_view))
    )
    return ages.groupBy("view_name", "lookup_date").agg(
        count("*").alias("lookup_count"),
        count("age").alias("fresh_count"),
        count_if(col("is_known") & col("age").isNull()).alias("expired_count"),
        count_if(~col("is_known")).alias("unknown_count"),
        avg("age").alias("mean_age_seconds"),
        F.max("age").alias("max_age_seconds"),
    )


def find_late_arriving_matches(
    lookups: DataFrame,
    history: DataFrame,
    view: FeatureView,
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Find distinct lookups whose match was written after the lookup time, and so was unavailable to online scoring.

    ``used_*`` are the matched record's timestamps. ``known_*`` are those of the record online scoring would have
    retrieved, found by the same as-of join on the later of each record's event time and created time.
    """
    valid_from = {
        "used": col(view.event_time),
        "known": greatest(view.event_time, view.created_time),
    }
    records = {
        name: history.select(
            *view.keys, view.record(()).alias(name), start.alias(time_col)
        )
        for name, start in valid_from.items()
    }
    matched = as_of_join(
        lookups.select(*view.keys, time_col).dropna(), records, view.keys, time_col
    )
    timestamps = [
        null_if_expired(col(name), view, time_col)[field].alias(f"{name}_{suffix}")
        for name in valid_from
        for suffix, field in (
            ("timestamp", view.event_time),
            ("created", view.created_time),
        )
    ]
    return (
        matched.select(*view.keys, time_col, *timestamps)
        .filter(col("used_created") > col(time_col))
        .distinct()
    )
