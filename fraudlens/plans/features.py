"""Feature retrieval for the two taxi feature views and for payments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudlens.functions.timestamps import whole_seconds_between
from fraudlens.operators import feature_audit
from fraudlens.operators.cleaning import clean
from fraudlens.operators.features import (
    FeatureRequest,
    all_features,
    deduplicate_history,
    snapshot,
    with_unexpired_records,
)
from fraudlens.operators.joins import table_diff, union_all
from fraudlens.operators.ordering import with_rank
from fraudlens.operators.receiver_features import with_prior_activity
from fraudlens.operators.taxi_features import (
    EFFICIENCY,
    HOURLY_STATS,
    STORED_VIEWS,
    TRIP_STATS,
    VIEWS,
)
from fraudlens.plans.cleaning import CLEAN_TRANSACTIONS_SQL
from fraudlens.sources.tables import load_table
from fraudlens.sources.workspace import materialise, create_workspace
from fraudlens.stores.feature_store import FeatureStore

# End times of the feature store's incremental loads. The last is the as-of time of the current snapshots.
LOAD_ENDS = (datetime(2024, 3, 8), datetime(2024, 3, 11), datetime(2024, 3, 15))
PREVIOUS_END, CURRENT_END = LOAD_ENDS[-2:]

STORED_FEATURES_SQL = "conv_rate, acc_rate, avg_daily_trips, total_trips, total_distance_km, total_revenue, avg_rating"


def _or_zero_sql(expression: str) -> str:
    return f"if(NOT isnan({expression}), {expression}, 0)"


def _as_of_lookup_sql(view: str, ttl_days: int, condition: str = "true") -> str:
    """Build a lateral subquery for the view's latest unexpired record as of each ``lookup`` row."""
    return f"""LATERAL (
    SELECT * EXCLUDE (driver_id) FROM {view} AS history
    WHERE history.driver_id = lookup.driver_id AND {condition}
        AND history.event_timestamp BETWEEN lookup.event_timestamp - INTERVAL {ttl_days} DAY AND lookup.event_timestamp
    ORDER BY history.event_timestamp DESC, history.created DESC LIMIT 1)"""


def _latest_rows_sql(view: str, condition: str) -> str:
    return f"""(FROM {view} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC) = 1)"""


EFFICIENCY_SQL = f"""{_or_zero_sql("total_revenue / nullif(total_trips, 0)")} AS revenue_per_trip,
    {_or_zero_sql("total_distance_km / nullif(total_trips, 0)")} AS distance_per_trip,
    {_or_zero_sql("(conv_rate::DOUBLE * acc_rate::DOUBLE) * (avg_rating::DOUBLE / 5)")} AS effective_conv_score,
    coalesce(revenue_per_trip > 50 AND avg_rating >= 4.5 AND NOT isnan(avg_rating), false)::BIGINT AS is_top_driver"""
HOURLY_SNAPSHOT_SQL = _latest_rows_sql(
    "driver_hourly_stats", "event_timestamp BETWEEN '2024-03-13' AND '2024-03-15'"
)
TRIP_SNAPSHOT_SQL = _latest_rows_sql(
    "driver_trip_stats", "event_timestamp BETWEEN '2024-03-08' AND '2024-03-15'"
)


def load_histories(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the history table of each stored view, keyed by view name."""
    return {view.name: load_table(spark, data_dir, view.name) for view in STORED_VIEWS}


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored and derived features as of each lookup timestamp."""
    request = FeatureRequest(VIEWS, all_features(*VIEWS))
    return request.historical(
        load_table(spark, data_dir, "driver_lookups"), load_histories(spark, data_dir)
    )


BUILD_TRAINING_SET_SQL = f"""
SELECT lookup.*, {STORED_FEATURES_SQL}, {EFFICIENCY_SQL}
FROM driver_lookups AS lookup
LEFT JOIN {_as_of_lookup_sql("driver_hourly_stats", 2)} ON true
LEFT JOIN {_as_of_lookup_sql("driver_trip_stats", 7)} ON true
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest unexpired hourly feature record as of each lookup, with its timestamps and age."""
    lookups = load_table(spark, data_dir, "driver_lookups")
    features_by_view = {HOURLY_STATS: HOURLY_STATS.features}
    match = col(HOURLY_STATS.name)
    return with_unexpired_records(
        lookups, load_histories(spark, data_dir), features_by_view, "event_timestamp"
    ).select(
        *lookups.columns,
        match["event_timestamp"].alias("feature_timestamp"),
        match["created"].alias("feature_created"),
        whole_seconds_between(match["event_timestamp"], "event_timestamp").alias(
            "age_seconds"
        ),
        *(match[name].alias(name) for name in HOURLY_STATS.features),
    )


POINT_IN_TIME_FEATURES_SQL = f"""
SELECT lookup.*, found.event_timestamp AS feature_timestamp, created AS feature_created,
    (epoch_us(lookup.event_timestamp) - epoch_us(found.event_timestamp)) // 1000000 AS age_seconds,
    conv_rate, acc_rate, avg_daily_trips
FROM driver_lookups AS lookup LEFT JOIN {_as_of_lookup_sql("driver_hourly_stats", 2)} AS found ON true
"""


def backfill_efficiency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the efficiency features for every hour in the trip history."""
    histories = load_histories(spark, data_dir)
    trip_stats = materialise(
        deduplicate_history(histories[TRIP_STATS.name], TRIP_STATS)
    )
    hourly_request = FeatureRequest(
        VIEWS,
        [name for name in EFFICIENCY.inputs if name in all_features(HOURLY_STATS)],
    )
    derived = EFFICIENCY.apply(hourly_request.historical(trip_stats, histories))
    return derived.select("driver_id", "event_timestamp", *EFFICIENCY.features)


BACKFILL_EFFICIENCY_FEATURES_SQL = f"""
SELECT driver_id, lookup.event_timestamp, {EFFICIENCY_SQL}
FROM (
    FROM driver_trip_stats QUALIFY row_number() OVER (PARTITION BY driver_id, event_timestamp ORDER BY created DESC) = 1
) AS lookup
LEFT JOIN {_as_of_lookup_sql("driver_hourly_stats", 2)} ON true
"""


def latest_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild and return the stored snapshot of the latest trip features."""
    store = FeatureStore(
        spark,
        create_workspace(spark, "features"),
        [TRIP_STATS],
        load_histories(spark, data_dir),
    )
    store.rebuild(CURRENT_END)
    return store.read(TRIP_STATS)


LATEST_FEATURE_SNAPSHOT_SQL = f"FROM {TRIP_SNAPSHOT_SQL}"


def refresh_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads of the feature store and return a full outer join of both views."""
    store = _build_refreshed_store(spark, data_dir)
    hourly, trips = (
        store.read(view).select(
            *view.keys, col(view.event_time).alias(name), *view.features
        )
        for view, name in (
            (HOURLY_STATS, "hourly_timestamp"),
            (TRIP_STATS, "trip_timestamp"),
        )
    )
    return hourly.join(trips, "driver_id", "full")


LOADED_ROWS_SQL = """(event_timestamp BETWEEN '{first_start}' AND '2024-03-08' AND created <= '2024-03-08')
    OR (event_timestamp BETWEEN '2024-03-08' AND '2024-03-11' AND created <= '2024-03-11')
    OR (event_timestamp BETWEEN '2024-03-11' AND '2024-03-15' AND created <= '2024-03-15')"""
HOURLY_STORE_SQL = _latest_rows_sql(
    "driver_hourly_stats", LOADED_ROWS_SQL.format(first_start="2024-03-06")
)
TRIP_STORE_SQL = _latest_rows_sql(
    "driver_trip_stats", LOADED_ROWS_SQL.format(first_start="2024-03-01")
)
REFRESH_FEATURE_SNAPSHOT_SQL = f"""
SELECT driver_id, hourly.event_timestamp AS hourly_timestamp, conv_rate, acc_rate, avg_daily_trips,
    trips.event_timestamp AS trip_timestamp, total_trips, total_distance_km, total_revenue, avg_rating
FROM {HOURLY_STORE_SQL} AS hourly FULL JOIN {TRIP_STORE_SQL} AS trips USING (driver_id)
"""


def feature_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training-serving skew in the incrementally loaded feature store."""
    store = _build_refreshed_store(spark, data_dir)
    return union_all(
        [
            store.audit(view).select(lit(view.name).alias("view_name"), "*")
            for view in STORED_VIEWS
        ]
    )


STORE_PROBLEMS_SQL = """
SELECT '{view}' AS view_name, driver_id,
    CASE WHEN kept.created IS NULL THEN 'missing' WHEN due.created IS NULL THEN 'expired' ELSE 'stale' END AS problem,
    kept.event_timestamp AS stored_timestamp, due.event_timestamp AS due_timestamp
FROM {store} AS kept FULL JOIN {snapshot} AS due USING (driver_id)
WHERE kept.event_timestamp IS DISTINCT FROM due.event_timestamp OR kept.created IS DISTINCT FROM due.created
"""
FEATURE_STORE_AUDIT_SQL = f"""
{STORE_PROBLEMS_SQL.format(view="driver_hourly_stats", store=HOURLY_STORE_SQL, snapshot=HOURLY_SNAPSHOT_SQL)}
UNION ALL
{STORE_PROBLEMS_SQL.format(view="driver_trip_stats", store=TRIP_STORE_SQL, snapshot=TRIP_SNAPSHOT_SQL)}
"""


def lookup_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the current stored and derived features for each requested key from the stored snapshots."""
    store = FeatureStore(
        spark,
        create_workspace(spark, "features"),
        VIEWS,
        load_histories(spark, data_dir),
    )
    store.rebuild(CURRENT_END)
    keys = (
        load_table(spark, data_dir, "driver_lookups")
        .select("driver_id")
        .dropna()
        .distinct()
    )
    return store.lookup(keys, all_features(*VIEWS))


LOOKUP_CURRENT_FEATURES_SQL = f"""
SELECT driver_id, {STORED_FEATURES_SQL}, {EFFICIENCY_SQL}
FROM (SELECT DISTINCT driver_id FROM driver_lookups WHERE driver_id IS NOT NULL)
LEFT JOIN {HOURLY_SNAPSHOT_SQL} USING (driver_id) LEFT JOIN {TRIP_SNAPSHOT_SQL} USING (driver_id)
"""


def rank_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all taxi drivers in the current snapshots by effective conversion score."""
    histories = load_histories(spark, data_dir)
    snapshots = {
        view.name: snapshot(histories[view.name], view, CURRENT_END)
        for view in STORED_VIEWS
    }
    scores = materialise(
        FeatureRequest(VIEWS, all_features(EFFICIENCY)).current_for_all(snapshots)
    )
    ranked = with_rank(
        scores, "driver_rank", [-col("effective_conv_score"), "driver_id"]
    )
    return ranked.select("driver_id", "driver_rank", *EFFICIENCY.features)


RANK_DRIVERS_SQL = f"""
SELECT driver_id, row_number() OVER (ORDER BY effective_conv_score DESC, driver_id) AS driver_rank,
    * EXCLUDE (driver_id)
FROM (SELECT driver_id, {EFFICIENCY_SQL} FROM {HOURLY_SNAPSHOT_SQL} FULL JOIN {TRIP_SNAPSHOT_SQL} USING (driver_id))
"""


def feature_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys added, updated or deleted between the previous and current trip snapshots."""
    history = load_table(spark, data_dir, TRIP_STATS.name)
    old, new = (
        snapshot(history, TRIP_STATS, end) for end in (PREVIOUS_END, CURRENT_END)
    )
    changed = table_diff(old, new, TRIP_STATS.keys, TRIP_STATS.features).filter(
        col("change") != "keep"
    )
    return changed.select(
        *TRIP_STATS.keys,
        col("change").alias("change_type"),
        col("old.event_timestamp").alias("old_timestamp"),
        col("new.event_timestamp").alias("new_timestamp"),
    )


FEATURE_SNAPSHOT_DIFF_SQL = f"""
SELECT driver_id,
    CASE WHEN old.created IS NULL THEN 'add' WHEN new.created IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old.event_timestamp AS old_timestamp, new.event_timestamp AS new_timestamp
FROM {_latest_rows_sql("driver_trip_stats", "event_timestamp BETWEEN '2024-03-04' AND '2024-03-11'")} AS old
FULL JOIN {TRIP_SNAPSHOT_SQL} AS new USING (driver_id)
WHERE change_type <> 'update' OR old.total_trips IS DISTINCT FROM new.total_trips
    OR old.total_distance_km IS DISTINCT FROM new.total_distance_km
    OR old.total_revenue IS DISTINCT FROM new.total_revenue OR old.avg_rating IS DISTINCT FROM new.avg_rating
"""


def feature_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookups with a fresh, expired or missing feature record, per view and day."""
    lookups = load_table(spark, data_dir, "driver_lookups")
    return feature_audit.freshness_report(
        lookups, load_histories(spark, data_dir), STORED_VIEWS
    )


FEATURE_FRESHNESS_REPORT_SQL = """
WITH lookups AS (FROM driver_lookups WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL),
matched AS (
    SELECT 'driver_hourly_stats' AS view_name, INTERVAL 2 DAY AS ttl,
        event_timestamp AS wanted, history.event_timestamp AS found
    FROM lookups ASOF LEFT JOIN driver_hourly_stats AS history USING (driver_id, event_timestamp)
    UNION ALL
    SELECT 'driver_trip_stats', INTERVAL 7 DAY, event_timestamp, history.event_timestamp
    FROM lookups ASOF LEFT JOIN driver_trip_stats AS history USING (driver_id, event_timestamp)
), aged AS (
    SELECT *, found >= wanted - ttl AS fresh, (epoch_us(wanted) - epoch_us(found)) // 1000000 AS age FROM matched
)
SELECT view_name, wanted::DATE AS lookup_date, count(*) AS lookup_count, count(*) FILTER (fresh) AS fresh_count,
    count(*) FILTER (NOT fresh) AS expired_count, count(*) FILTER (found IS NULL) AS unknown_count,
    avg(age) FILTER (fresh) AS mean_age_seconds, max(age) FILTER (fresh) AS max_age_seconds
FROM aged GROUP BY ALL
"""


def late_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookups that matched late-arriving hourly features, written after the lookup timestamp."""
    lookups, history = (
        load_table(spark, data_dir, name)
        for name in ("driver_lookups", HOURLY_STATS.name)
    )
    return feature_audit.find_late_arriving_matches(lookups, history, HOURLY_STATS)


LATE_FEATURE_AUDIT_SQL = f"""
SELECT lookup.*, used.event_timestamp AS used_timestamp, used.created AS used_created,
    known.event_timestamp AS known_timestamp, known.created AS known_created
FROM (SELECT DISTINCT * FROM driver_lookups) AS lookup
JOIN {_as_of_lookup_sql("driver_hourly_stats", 2)} AS used ON true
LEFT JOIN {_as_of_lookup_sql("driver_hourly_stats", 2, "history.created <= lookup.event_timestamp")} AS known ON true
WHERE used.created > lookup.event_timestamp
"""


def receiver_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned transaction with features from its receiver's previous active hour."""
    return with_prior_activity(
        materialise(clean(load_table(spark, data_dir, "transactions")))
    )


RECEIVER_POINT_IN_TIME_FEATURES_SQL = f"""
WITH cleaned AS ({CLEAN_TRANSACTIONS_SQL}),
hours AS (
    SELECT namedest, step, {{'prior_step': step, 'prior_count': count(*),
        'prior_amount': coalesce(sum(amount) FILTER (isfinite(amount)), 0)}} AS activity
    FROM cleaned GROUP BY namedest, step
), priors AS (
    SELECT namedest, step, lag(activity) OVER (PARTITION BY namedest ORDER BY step) AS earlier FROM hours
)
SELECT cleaned.*, unnest(if(earlier.prior_step >= step::BIGINT - 48, earlier, NULL))
FROM cleaned JOIN priors USING (namedest, step)
"""


def _build_refreshed_store(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = FeatureStore(
        spark,
        create_workspace(spark, "features"),
        VIEWS,
        load_histories(spark, data_dir),
    )
    for end in LOAD_ENDS:
        store.refresh(end)
    return store
