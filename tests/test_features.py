from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from fraudlens.operators.feature_audit import find_late_arriving_matches
from fraudlens.operators.features import (
    DerivedView,
    FeatureRequest,
    FeatureView,
    snapshot,
)
from fraudlens.operators.taxi_features import (
    EFFICIENCY,
    STORED_VIEWS,
    TRIP_STATS,
    VIEWS,
)
from fraudlens.session import default_settings
from fraudlens.sources.tables import load_table
from fraudlens.stores.feature_store import FeatureStore
from tests.support import (
    NAN,
    as_tuples,
    assert_same_rows,
    create_df,
    get_physical_plan,
    write_table,
)

ONE_MICROSECOND = timedelta(microseconds=1)
HISTORY_SCHEMA = "id int, event_timestamp timestamp_ntz, created timestamp_ntz, x int"
LOOKUP_SCHEMA = "id int, event_timestamp timestamp_ntz"
STORED_VIEW = FeatureView("stored", ("id",), timedelta(days=2), ("x",))
DERIVED_VIEW = DerivedView(
    "derived",
    inputs=("stored:x",),
    schema=StructType([StructField("twice", LongType())]),
    derive=lambda df: df.withColumn("twice", col("x") * 2),
)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month)


def test_point_in_time_lookup_returns_latest_revision_within_ttl(spark):
    history = [
        (1, day(3), day(3), 10),
        (1, day(3), day(9), 11),
        (2, day(3), day(3), 20),
        (2, day(4), day(4), None),
    ]
    expected = [
        (1, day(3) - ONE_MICROSECOND, None),
        (1, day(3), 11),
        (1, day(5), 11),
        (1, day(5), 11),
        (1, day(5) + ONE_MICROSECOND, None),
        (2, day(4), None),
        (3, day(4), None),
        (None, day(4), None),
        (1, None, None),
    ]
    lookups_df = create_df(spark, [row[:2] for row in expected], LOOKUP_SCHEMA)
    result_df = FeatureRequest([STORED_VIEW], ["stored:x"]).historical(
        lookups_df, {"stored": create_df(spark, history * 2, HISTORY_SCHEMA)}
    )
    assert_same_rows(result_df, expected)


def test_request_supports_views_with_different_join_keys(spark):
    regional_view = FeatureView("regional", ("region",), timedelta(days=9), ("y",))
    histories = {
        "stored": create_df(spark, [(1, day(3), day(3), 10)], HISTORY_SCHEMA),
        "regional": create_df(
            spark, [(7, day(1), day(1), 70)], HISTORY_SCHEMA
        ).withColumnsRenamed({"id": "region", "x": "y"}),
    }
    lookups_df = create_df(spark, [(1, day(4), 7)], f"{LOOKUP_SCHEMA}, region int")
    result_df = FeatureRequest(
        [STORED_VIEW, regional_view], ["regional:y", "stored:x"]
    ).historical(lookups_df, histories)
    assert as_tuples(result_df) == [(1, day(4), 7, 70, 10)]


@pytest.mark.parametrize("name", ["x", "stored:twice", "other:x"])
def test_rejects_unknown_features(name):
    with pytest.raises(ValueError, match="unknown feature"):
        FeatureRequest([STORED_VIEW, DERIVED_VIEW], [name])


def test_derived_view_enforces_schema(spark):
    df = create_df(spark, [(1,)], "x int")
    assert DERIVED_VIEW.apply(df).dtypes == [("x", "int"), ("twice", "bigint")]
    with pytest.raises(ValueError, match="does not return twice"):
        replace(DERIVED_VIEW, derive=lambda input_df: input_df).apply(df)


def test_efficiency_is_zero_without_trips_or_inputs(spark):
    input_schema = "conv_rate float, acc_rate float, total_trips bigint, total_distance_km double, total_revenue double"
    rows = [
        (0.5, 0.5, 2, 8.0, 102.0, 5.0),
        (0.5, 0.5, 0, 8.0, 102.0, None),
        (None, 0.5, 2, NAN, 102.0, NAN),
    ]
    derived_df = EFFICIENCY.apply(
        create_df(spark, rows, f"{input_schema}, avg_rating float")
    ).select(*EFFICIENCY.features)
    assert as_tuples(derived_df) == [
        (51.0, 4.0, 0.25, 1),
        (0.0, 0.0, 0.0, 0),
        (51.0, 0.0, 0.0, 0),
    ]


def test_late_arrival_audit_reports_rows_available_at_serving_time(spark):
    history_df = create_df(
        spark, [(1, day(2), day(2), 1), (1, day(3), day(9), 2)], HISTORY_SCHEMA
    )
    late_matches_df = find_late_arriving_matches(
        create_df(spark, [(1, day(2)), (1, day(4)), (1, day(5))], LOOKUP_SCHEMA),
        history_df,
        STORED_VIEW,
    )
    assert_same_rows(
        late_matches_df,
        [
            (1, day(4), day(3), day(9), day(2), day(2)),
            (1, day(5), day(3), day(9), None, None),
        ],
    )


def test_incremental_refresh_resumes_and_misses_backdated_rows_until_rebuild(
    spark, tmp_path
):
    history = [
        (1, day(3), day(3), 10),
        (1, day(5), day(5), 11),
        (2, day(2), day(2), 20),
        (3, day(3), day(5), 30),
        (4, day(3), day(3), 40),
        (4, day(3), day(5), 41),
    ]

    def open_store() -> FeatureStore:
        return FeatureStore(
            spark,
            str(tmp_path),
            [STORED_VIEW, DERIVED_VIEW],
            {"stored": create_df(spark, history, HISTORY_SCHEMA)},
        )

    for end in (day(4), day(5), day(5), day(4)):
        open_store().refresh(end)
    store = open_store()
    keys_df = create_df(spark, [(1,), (2,), (3,), (4,)], "id int")
    assert store.loaded_until(STORED_VIEW) == day(5)
    assert_same_rows(
        store.lookup(keys_df, ["derived:twice"]), [(1, 22), (2, 40), (3, None), (4, 80)]
    )
    assert_same_rows(
        store.audit(STORED_VIEW).select("id", "problem"),
        [(2, "expired"), (3, "missing"), (4, "stale")],
    )

    store.rebuild(day(5))
    assert_same_rows(
        store.lookup(keys_df, ["stored:x"]), [(1, 11), (2, None), (3, 30), (4, 41)]
    )
    assert store.audit(STORED_VIEW).isEmpty()


def test_scans_use_column_pruning_and_timestamp_pushdown(spark, data_dir):
    histories = {
        view.name: load_table(spark, data_dir, view.name) for view in STORED_VIEWS
    }
    request = FeatureRequest(VIEWS, ["driver_hourly_stats:conv_rate"])
    plan = get_physical_plan(
        request.historical(load_table(spark, data_dir, "driver_lookups"), histories)
    )
    assert "conv_rate" in plan and "acc_rate" not in plan and "total_trips" not in plan
    plan = get_physical_plan(snapshot(histories[TRIP_STATS.name], TRIP_STATS, day(15)))
    assert "GreaterThanOrEqual(event_timestamp" in plan


def test_lookup_time_range_is_pushed_down_to_history_scan(spark, tmp_path):
    history_df = spark.read.parquet(
        write_table(tmp_path, TRIP_STATS.name, [(1, day(3), day(3), 5, 1.0, 1.0, 4.0)])
    )
    lookups_df = create_df(
        spark, [(1, day(10)), (1, day(11)), (1, None)], "driver_lookups"
    )
    request = FeatureRequest(VIEWS, ["driver_trip_stats:total_trips"])
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = request.historical(lookups_df, {TRIP_STATS.name: history_df})
        scans = [
            line.partition("PushedFilters")[2]
            for line in get_physical_plan(result_df).splitlines()
            if "FileScan" in line
        ]
    predicates = (
        "GreaterThanOrEqual(event_timestamp,2024-03-03T00:00)",
        "LessThanOrEqual(event_timestamp,2024-03-11T00:00)",
    )
    assert scans and all(
        predicate in scan for predicate in predicates for scan in scans
    )
    assert_same_rows(result_df, [(1, day(10), 5), (1, day(11), None), (1, None, None)])
