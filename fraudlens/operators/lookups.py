"""Size- and skew-aware lookup joins for tables whose non-key columns have arbitrary names and types."""

import itertools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField

from fraudlens.functions.numeric import as_column
from fraudlens.operators.partitioning import estimate_size, num_shuffle_partitions

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
HOT_KEYS = 4096
ROWS_PER_SALT = 1000

_serials = itertools.count()


def unique_column_names(df: DataFrame, count: int, prefix: str = "work") -> list[str]:
    """Generate temporary column names that are never reused and are not in ``df`` (case-insensitive)."""
    existing_names = {name.lower() for name in df.columns}
    return list(
        itertools.islice(
            (name for n in _serials if (name := f"_{prefix}{n}") not in existing_names),
            count,
        )
    )


def field_column(field: StructField) -> Column:
    """Return the column for a field, escaping any dots or backticks in its name."""
    return col(f"`{field.name.replace('`', '``')}`")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    (temp_col,) = unique_column_names(df, 1)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def fits_broadcast(stored: DataFrame) -> bool:
    """Check whether a stored table is within the session's broadcast join threshold.

    The size is measured on the executors, because Spark's own estimate uses the compressed file size.
    """
    threshold = stored.sparkSession.conf.get(BROADCAST_SETTING).lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", threshold).groups()
    return estimate_size(stored)[1] <= int(number) * 1024 ** " kmgt".index(unit or " ")


def lookup(
    df: DataFrame,
    key: Column | str,
    stored: DataFrame,
    how: str = "inner",
    *,
    skewed: bool = True,
    rows_per_key: str | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``df`` on ``key`` to the first column of a stored table, adding the table's remaining columns.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, and the hottest keys are
    salted across many tasks. Detecting hot keys takes an extra scan of ``df``, unless ``skewed`` is false or
    ``rows_per_key`` names a column of the table with precomputed counts.
    """
    (join_key,) = unique_column_names(
        df, 1, re.sub(r"\W", "", stored.columns[0], flags=re.ASCII).lower()
    )
    payload_col, salt_col = unique_column_names(df, 2)
    df = df.withColumn(join_key, as_column(key))
    table = stored.select(
        col(stored.columns[0]).alias(join_key),
        F.struct(*stored.columns[1:]).alias(payload_col),
    )
    if not may_broadcast:
        table = table.hint("merge")
    if may_broadcast and fits_broadcast(stored):
        joined_df = df.join(broadcast(table), join_key, how)
    elif skewed:
        key_counts = (
            stored.select(stored.columns[0], rows_per_key)
            if rows_per_key
            else df.groupBy(join_key).count()
        )
        joined_df = _salted_join(
            df, table, key_counts.toDF("key", "count"), join_key, salt_col, how
        )
    else:
        joined_df = df.join(table, join_key, how)
    return with_struct_fields(joined_df, col(payload_col)).drop(
        join_key, payload_col, salt_col
    )


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    key_counts: DataFrame,
    key: str,
    salt_col: str,
    how: str,
) -> DataFrame:
    spark = df.sparkSession
    skewed_counts = key_counts.filter(col("count") > ROWS_PER_SALT).select(
        xxhash64("key").alias("hash"), "count"
    )
    hot_keys = skewed_counts.orderBy(desc("count"), "hash").limit(HOT_KEYS).collect()
    if not hot_keys:
        return df.join(table, key, how)

    # Salt factors are powers of four, so only a few set lookups are needed to find a key's factor.
    num_salts = lit(1)
    for salt_factor in (4**n for n in range(1, 10)):
        hashes = [
            row["hash"]
            for row in hot_keys
            if salt_factor // 4 < row["count"] / ROWS_PER_SALT
        ]
        if hashes:
            in_tier = expr(
                f"xxhash64({key}) IN ({', '.join(f'{value}L' for value in hashes)})"
            )
            num_salts = when(
                in_tier, min(salt_factor, 4 * num_shuffle_partitions(spark))
            ).otherwise(num_salts)
    # Hashing the partition ID distributes even duplicate rows, and the salt is deterministic across task retries.
    integer_cols = [
        field_column(field)
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    salted_df = df.withColumn(
        salt_col, pmod(F.hash(spark_partition_id(), *integer_cols), num_salts)
    )
    return salted_df.join(
        table.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
        [key, salt_col],
        how,
    )
