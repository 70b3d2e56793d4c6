"""Deterministic train/test splits that depend only on row values, never on partitioning or row order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fraudlens.functions.numeric import holds
from fraudlens.operators.partitioning import broadcast_if_small
from fraudlens.schemas import TRANSACTION_COLUMNS

# The global random seed, and the test fractions for the forest models and the baseline model.
SEED = 42
HOLDOUT_FRACTION = 0.2
STRATIFIED_TEST_FRACTION = 0.25


def in_holdout(
    columns: Sequence[Column | str] = TRANSACTION_COLUMNS,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> Column:
    """Return a predicate that selects a random ``fraction`` of the distinct rows by a seeded hash of their values.

    Duplicates always land in the same split, and assignments stay stable across jobs as the table grows.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) < int(fraction * 2**53)


def with_holdout_split(
    df: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) by applying ``in_holdout`` to all columns."""
    return df.withColumn("split", _split_name(in_holdout(df.columns, fraction, seed)))


def with_stratified_split(
    df: DataFrame,
    label_col: str,
    key_col: str,
    fraction: float = STRATIFIED_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` to the labelled rows, with exactly floor(fraction * n + 0.5) ``test`` rows per class of size n."""
    key_hash = xxhash64(lit(seed), key_col)
    flagged = with_class_samples(
        df,
        label_col,
        key_col,
        key_hash,
        lambda size: floor(size * fraction + 0.5),
        "split",
    )
    return flagged.withColumn("split", _split_name(col("split")))


def with_class_samples(
    df: DataFrame,
    label_col: str,
    key_col: str,
    key_hash: Column,
    quota: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Add a flag ``output_col`` to the labelled rows that is true for exactly ``quota(n)`` rows per class of size n.

    ``key_hash`` is a 64-bit hash of the unique ``key_col``, and the lowest hashes in each class are sampled. A
    histogram of the hashes locates the bucket containing the cutoff, and only that bucket is sorted to find it.
    The histogram and the bucket each hold about sqrt(row count) rows, so the full table is scanned but never
    shuffled or sorted.
    """
    bucket_bits = max(1, df.count().bit_length() // 2)
    hashed = df.filter(col(label_col).isNotNull()).withColumns(
        {
            "_draw": struct(key_hash.alias("hash"), key_col),
            "_bucket": shiftright(key_hash, 64 - bucket_bits),
        }
    )

    class_window = Window.partitionBy(label_col)
    histogram = hashed.groupBy(label_col, "_bucket").agg(count("*").alias("_size"))
    sample_size = quota(F.sum("_size").over(class_window))
    preceding_count = F.sum("_size").over(class_window.orderBy("_bucket")) - col(
        "_size"
    )
    boundaries = histogram.withColumn("_quota", sample_size - preceding_count)
    boundaries = boundaries.filter(col("_quota").between(1, col("_size")))

    candidates = hashed.select(label_col, "_bucket", "_draw").join(
        broadcast_if_small(boundaries), [label_col, "_bucket"]
    )
    ranked = candidates.withColumn(
        "_place",
        row_number().over(Window.partitionBy(label_col, "_bucket").orderBy("_draw")),
    )
    cutoffs = ranked.filter(col("_place") == col("_quota")).select(
        label_col, col("_draw").alias("_last_draw")
    )

    with_cutoffs = hashed.join(broadcast_if_small(cutoffs), label_col, "left")
    return with_cutoffs.select(
        *df.columns, holds(col("_draw") <= col("_last_draw")).alias(output_col)
    )


def _split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")
