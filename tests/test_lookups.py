import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from fraudlens.operators import lookups
from fraudlens.operators.lookups import lookup, unique_column_names
from tests.support import assert_same_rows, create_df


@pytest.fixture
def unaided(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("may_broadcast", [True, False])
def test_lookup_matches_standard_join(unaided, monkeypatch, how, may_broadcast):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 2)
    df = create_df(
        unaided, [(1, 0)] * 9 + [(2, 1), (3, 2), (None, 3)], "key bigint, n bigint"
    )
    lookup_df = create_df(
        unaided,
        [(1, "a"), (1, "b"), (2, None), (4, "d"), (None, "e")],
        "key bigint, value string",
    )
    assert_same_rows(
        lookup(df, "key", lookup_df, how, may_broadcast=may_broadcast),
        df.join(lookup_df, "key", how),
    )


def test_only_tables_within_size_threshold_are_broadcast(unaided):
    unaided.conf.set(lookups.BROADCAST_SETTING, "1k")
    for size, should_broadcast in ((10, True), (1000, False)):
        lookup_df = create_df(
            unaided, [(1, ["x" * size])], "key bigint, values array<string>"
        )
        assert lookups.fits_broadcast(lookup_df) == should_broadcast


def test_lookup_spreads_skewed_key_across_partitions(unaided):
    skewed_df = unaided.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined_df = lookup(
        skewed_df, "key", unaided.range(60_000).withColumn("value", lit(1))
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 7500
    )


def test_temporary_column_names_do_not_collide_with_existing_columns(spark):
    (last_name,) = unique_column_names(spark.range(1), 1)
    existing_name = f"_WORK{int(last_name.removeprefix('_work')) + 1}"
    assert unique_column_names(spark.range(1).toDF(existing_name), 1) != [
        existing_name.lower()
    ]
