"""Ordered operations must match a global sort while spreading hot keys and duplicate rows across tasks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fraudlens.operators import partitioning
from fraudlens.operators.joins import as_of_join, table_diff
from fraudlens.operators.ordering import (
    RANGE,
    Ranges,
    top_rows,
    with_rank,
    with_running_aggregates,
)
from tests.support import (
    INF,
    NAN,
    as_tuples,
    assert_same_rows,
    create_df,
    get_physical_plan,
)


def test_hot_key_is_split_into_ordered_ranges(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, 500).otherwise(col("id") % 1000)
    )
    sort_key = struct("key", "id")
    ranged_df = Ranges.sampled_from(skewed_df, ["key", "id"]).assign(skewed_df)
    range_stats = sorted(
        ranged_df.groupBy(RANGE)
        .agg(F.min(sort_key), F.max(sort_key), count("*"))
        .collect()
    )
    assert max(size for *_, size in range_stats) < 60_000 / 10
    assert all(
        previous[2] < current[1]
        for previous, current in zip(range_stats, range_stats[1:])
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("double", [None, NAN, INF, -INF, 0.0, 1e-300, -2.5]),
        ("string", [None, "", '"', "a\n", "é", "😀", "\uffff"]),
    ],
)
def test_ranks_match_global_row_number(spark, many_ranges, kind, values):
    df = create_df(spark, list(enumerate(values * 20)), f"id int, value {kind}")
    expected_df = df.withColumn(
        "rank", row_number().over(Window.orderBy("value", "id"))
    )
    assert_same_rows(with_rank(df, "rank", ["value", "id"]), expected_df)


@pytest.mark.parametrize(("combine", "plain"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates_carry_across_ranges(spark, many_ranges, combine, plain):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), position, rng.randrange(-9, 99))
        for position in range(300)
    ]
    df = create_df(spark, rows, "key string, place int, x bigint")
    ranged_df = Ranges.sampled_from(df, ["key", "place"]).assign(df)

    def aggregate_preceding(key, position):
        preceding_values = [x for row_key, _, x in rows[:position] if row_key == key]
        return plain(preceding_values) if preceding_values else None

    result_df = with_running_aggregates(
        ranged_df, combine, ["x"], by=["key"], order=["place"]
    )
    expected = [
        (position, aggregate_preceding(key, position), aggregate_preceding(key, 300))
        for key, position, _ in rows
    ]
    assert_same_rows(result_df.select("place", "x_before", "x_overall"), expected)


@pytest.mark.parametrize("history_rows", [0, 3, 200])
def test_as_of_join_matches_brute_force_search(spark, many_ranges, history_rows):
    rng = Random(history_rows)
    keys = [1, 1, 1, 2, 3, None]
    times = [*range(60), None]
    lookups = [(rng.choice(keys), rng.choice(times)) for _ in range(200)] + [
        (1, 30)
    ] * 150
    history = [
        (rng.choice(keys), rng.choice(times), rng.randrange(1000))
        for _ in range(history_rows)
    ]
    history += [(1, 30, 2000 + i) for i in range(history_rows // 2)]

    def find_max_as_of(key, time):
        candidates = (
            value
            for k, t, value in history
            if None not in (k, t, time) and k == key and t <= time
        )
        return max(candidates, default=None)

    history_dfs = {
        "found": create_df(spark, history, "key int, time int, found int").repartition(
            3
        )
    }
    joined_df = as_of_join(
        create_df(spark, lookups, "key int, time int").repartition(5),
        history_dfs,
        ["key"],
        "time",
    )
    assert_same_rows(
        joined_df, [(*lookup, find_max_as_of(*lookup)) for lookup in lookups]
    )


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts_df = create_df(
        spark, [("hot", 400_001), ("rare", 1), ("gone", 0)], "name string, times bigint"
    )
    repeated_rows = as_tuples(
        partitioning.repeat_rows(counts_df, "times", 8).select(
            "name", spark_partition_id()
        )
    )
    assert Counter(name for name, _ in repeated_rows) == {"hot": 400_001, "rare": 1}
    assert (
        max(Counter(partition_id for _, partition_id in repeated_rows).values())
        < 400_000 / 3
    )


@pytest.mark.parametrize("bound", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_broadcast_respects_row_and_byte_limits(spark, monkeypatch, bound):
    small_df = spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(10**12).join(partitioning.broadcast_if_small(small_df), "id")
    )
    monkeypatch.setattr(partitioning, bound, 99)
    assert partitioning.broadcast_if_small(small_df) is small_df


def test_repartitions_only_below_min_parallelism(spark):
    partitioned_df = spark.range(100, numPartitions=16)
    assert partitioning.ensure_min_parallelism(partitioned_df) is partitioned_df
    assert (
        partitioning.ensure_min_parallelism(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == 4
    )


def test_top_rows_avoids_global_sort(spark):
    top_df = top_rows(spark.range(1000), 2, "place", [-col("id")])
    assert as_tuples(top_df) == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_table_diff_is_null_and_nan_safe(spark):
    old_df = create_df(
        spark, [(1, None), (2, NAN), (3, None), (4, None)], "key int, x double"
    )
    new_df = create_df(
        spark, [(1, None), (2, NAN), (3, NAN), (5, None)], "key int, x double"
    )
    changes_df = table_diff(old_df, new_df, ["key"], ["x"]).select("key", "change")
    assert_same_rows(
        changes_df, [(1, "keep"), (2, "keep"), (3, "update"), (4, "delete"), (5, "add")]
    )
