"""Joins with no built-in Spark operator, designed to handle heavily skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from fraudlens.functions.numeric import all_of
from fraudlens.operators.ordering import RANGE, Ranges

# Salts rows that share a key and time by their input partition ID. History salts are negative, so
# history rows sort before lookups with the same timestamp.
_SALT = "_lane"


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_of_join(
    lookups: DataFrame,
    histories: Mapping[str, DataFrame],
    keys: Sequence[str],
    time_col: str,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup row to each history's maximum value for its key at or before its timestamp.

    ``histories[name]`` must contain the ``keys``, ``time_col`` and an orderable column ``name``, which is
    added to the lookups. Use a struct with the timestamp as its first field to get the latest full row. The
    value is null if there is no match or the key or timestamp is null. Every lookup row is returned exactly once.

    Lookups and histories are unioned and range-partitioned evenly by key and time. A hot key spans many
    ranges, and salting distributes even duplicate rows. Each row is shuffled once, regardless of the number
    of histories. Range boundaries are sampled from the inputs. If those are expensive to compute, pass a
    cheaper DataFrame with a similar key and time distribution as ``spread_like``.
    """
    salt = spark_partition_id()
    sort_cols = [*keys, time_col, _SALT]
    has_key_and_time = all_of(col(name).isNotNull() for name in (*keys, time_col))
    sources = enumerate(histories.items())
    history = union_all(
        [
            df.select(*keys, time_col, name, lit(i).alias("_source"))
            for i, (name, df) in sources
        ]
    )
    history = history.filter(has_key_and_time)
    union_df = union_all(
        [
            lookups.withColumn(_SALT, salt),
            history.drop("_source").withColumn(_SALT, -1 - salt),
        ]
    )
    ranges = Ranges.sampled_from(
        union_df if spread_like is None else spread_like.withColumn(_SALT, salt),
        sort_cols,
    )

    carry_forward_df = _carry_forward_values(history, keys, list(histories), ranges)
    window = (
        Window.partitionBy(*keys, RANGE)
        .orderBy(time_col, _SALT)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_max_cols = {name: F.max(name).over(window) for name in histories}
    matched_df = union_all([ranges.assign(union_df), carry_forward_df]).withColumns(
        running_max_cols
    )
    return matched_df.filter(col(_SALT) >= 0).select(*lookups.columns, *histories)


def _carry_forward_values(
    history: DataFrame, keys: Sequence[str], value_cols: Sequence[str], ranges: Ranges
) -> DataFrame:
    """Return the running maximum of the last key before each range, per history.

    Only that key can cross the boundary into the range. A null salt assigns a row to the first range that
    contains its key and time, regardless of its salt in the join. The windows here run over one row per range.
    """
    assigned_df = ranges.assign(history.withColumn(_SALT, lit(None).cast("int")))
    end_state_df = assigned_df.groupBy(RANGE, "_source").agg(
        F.max(struct(*keys, *value_cols)).alias("state")
    )
    window = Window.partitionBy("_source").orderBy(RANGE)
    spans_df = end_state_df.select(
        F.max("state").over(window).alias("state"),
        (col(RANGE) + 1).alias("first"),
        lead(RANGE, 1, ranges.count).over(window).alias("last"),
    )
    return spans_df.select(
        "state.*", explode(sequence("first", "last")).alias(RANGE), lit(-1).alias(_SALT)
    )


def table_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Compare two tables with unique, non-null keys.

    Returns the keys, structs ``old`` and ``new`` with each side's non-key columns (null if the row is missing),
    and ``change``: ``add``, ``delete``, ``update`` or ``keep``. Comparison is null-safe, and NaN equals NaN.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*(column for column in df.columns if column not in keys)).alias(name)
        )

    is_unchanged = all_of(
        col("old")[name].eqNullSafe(col("new")[name]) for name in compare_cols
    )
    change = (
        when(col("old").isNull(), "add")
        .when(col("new").isNull(), "delete")
        .when(is_unchanged, "keep")
    )
    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full"
    )
    return joined_df.withColumn("change", change.otherwise("update"))
