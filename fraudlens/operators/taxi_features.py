"""Feature views for taxi drivers, including derived efficiency features."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from fraudlens.functions.numeric import flag, nan_to_null
from fraudlens.operators.features import DerivedView, FeatureView

# Maximum rating, and the top-driver thresholds for revenue per trip (exclusive) and rating (inclusive).
BEST_RATING = 5.0
TOP_REVENUE_PER_TRIP = 50.0
TOP_RATING = 4.5

HOURLY_STATS = FeatureView(
    name="driver_hourly_stats",
    keys=("driver_id",),
    ttl=timedelta(days=2),
    features=("conv_rate", "acc_rate", "avg_daily_trips"),
)
TRIP_STATS = FeatureView(
    name="driver_trip_stats",
    keys=("driver_id",),
    ttl=timedelta(days=7),
    features=("total_trips", "total_distance_km", "total_revenue", "avg_rating"),
)


def with_efficiency(rows: DataFrame) -> DataFrame:
    """Add per-trip revenue and distance, a rating-weighted conversion score and the top-driver flag.

    The added columns are never null: they default to 0 for null or NaN inputs, or zero trips.
    """

    def coalesce_to_zero(value: Column) -> Column:
        return coalesce(nan_to_null(value), lit(0.0))

    rating = nan_to_null("avg_rating")
    revenue_per_trip = coalesce_to_zero(try_divide("total_revenue", "total_trips"))
    completion_rate = nan_to_null("conv_rate") * nan_to_null("acc_rate")
    return rows.withColumns(
        {
            "revenue_per_trip": revenue_per_trip,
            "distance_per_trip": coalesce_to_zero(
                try_divide("total_distance_km", "total_trips")
            ),
            "effective_conv_score": coalesce_to_zero(
                completion_rate * (rating / BEST_RATING)
            ),
            "is_top_driver": flag(
                (revenue_per_trip > TOP_REVENUE_PER_TRIP) & (rating >= TOP_RATING)
            ),
        }
    )


EFFICIENCY = DerivedView(
    name="driver_efficiency",
    inputs=(
        "driver_hourly_stats:conv_rate",
        "driver_hourly_stats:acc_rate",
        "driver_trip_stats:total_trips",
        "driver_trip_stats:total_distance_km",
        "driver_trip_stats:total_revenue",
        "driver_trip_stats:avg_rating",
    ),
    schema=StructType(
        [
            StructField("revenue_per_trip", DoubleType()),
            StructField("distance_per_trip", DoubleType()),
            StructField("effective_conv_score", DoubleType()),
            StructField("is_top_driver", LongType()),
        ]
    ),
    derive=with_efficiency,
)

STORED_VIEWS = (HOURLY_STATS, TRIP_STATS)
VIEWS = (*STORED_VIEWS, EFFICIENCY)
