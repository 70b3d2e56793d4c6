"""Partitioning helpers that balance load across tasks for small, skewed or heavily duplicated tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fraudlens.sources.workspace import cached

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 << 20
COPIES_PER_SHARE = 10_000


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated in-memory size, in bytes, of the rows if collected."""
    row_count, size_bytes = df.agg(
        count("*"), F.sum(_estimate_bytes(struct("*"), df.schema))
    ).first()
    return row_count, size_bytes or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Return a broadcast copy of a narrow DataFrame if it is within the row and byte limits, or else ``df`` unchanged.

    Spark estimates an aggregate of a large table to be large, and would shuffle the other side of the join on a
    handful of keys. Above the limits that shuffle still happens, and adaptive execution splits the skewed partitions.
    """
    with cached(df.limit(BROADCAST_ROWS + 1)) as head:
        row_count, size_bytes = estimate_size(head)
        if row_count > BROADCAST_ROWS or size_bytes > BROADCAST_BYTES:
            return df
        return broadcast(df.sparkSession.createDataFrame(head.toArrow(), df.schema))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Use before expensive per-row work.

    Only small tables are shuffled; large ones already have enough partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def repeat_rows(
    df: DataFrame, count_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts into chunks that are spread across partitions.

    Partitioning depends only on row values. ``num_partitions`` defaults to the session's shuffle partitions and is
    set explicitly, because adaptive execution would size the stage by its input bytes before the explode.
    """
    columns = [name for name in df.columns if name != count_col]
    num_partitions = num_partitions or num_shuffle_partitions(df.sparkSession)
    starts = explode(sequence(lit(1), col(count_col), lit(COPIES_PER_SHARE)))
    chunks = (
        df.filter(col(count_col) > 0)
        .withColumn("_start", starts)
        .repartition(num_partitions, *columns, "_start")
    )
    copy_indices = sequence(
        "_start", least(col("_start") + COPIES_PER_SHARE - 1, col(count_col))
    )
    return chunks.withColumn("_copy", explode(copy_indices)).select(*columns)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(16),
        )
    payload_bytes = lit(0).cast("bigint")
    if isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
    elif isinstance(kind, (StringType, BinaryType)):
        payload_bytes = payload_bytes + octet_length(value)
    return 8 + coalesce(payload_bytes, lit(0))
