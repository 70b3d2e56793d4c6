"""Ranks and running aggregates that never sort a whole group in one task.

A plain window sends each group, or the whole table, to a single task. These operators partition the sort key
into ranges of roughly equal size. Windows run within each range, and all preceding ranges are carried in as
one pre-aggregated offset row.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from fraudlens.functions.numeric import as_column, flag
from fraudlens.operators.partitioning import estimate_size, num_shuffle_partitions

RANGE = "_range"
ROWS_PER_RANGE = 100_000
MIN_ROWS_PER_RANGE = 2_000
# Ranges are hash-partitioned across tasks, so each task needs several to keep the load balanced.
RANGES_PER_TASK = 8
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16
SAMPLE_BYTES = 32 << 20

SortKey = Sequence[Column | str]


@dataclass(frozen=True, eq=False)
class Ranges:
    """Boundaries that partition the sort key ``position`` (ascending, nulls first) into ``count`` ranges.

    ``levels`` stores the boundaries as a binary search tree: the median, then both quartiles, and so on. They are
    literals in the query plan, so range assignment is deterministic under recomputation. They affect load
    balancing only, never the results.
    """

    position: Column
    levels: Sequence[Column]

    @classmethod
    def sampled_from(cls, df: DataFrame, sort_key: SortKey) -> "Ranges":
        """Estimate the size of the sort keys, then choose boundaries from about ``SAMPLES_PER_RANGE`` keys per range.

        Wide keys get fewer ranges, so that the sample stays near ``SAMPLE_BYTES``.
        """
        keys_df = df.select(*_sort_key_columns(sort_key))
        row_count, size_bytes = estimate_size(keys_df)
        target_ranges = max(
            row_count / ROWS_PER_RANGE,
            RANGES_PER_TASK * num_shuffle_partitions(df.sparkSession),
        )
        max_ranges_by_size = (
            SAMPLE_BYTES * row_count / max(size_bytes * SAMPLES_PER_RANGE, 1)
        )
        num_ranges = min(
            target_ranges,
            max_ranges_by_size,
            row_count // MIN_ROWS_PER_RANGE,
            MAX_RANGES,
        )
        if num_ranges < 2:
            return cls(struct(*_sort_key_columns(sort_key)), [])
        depth = math.ceil(math.log2(num_ranges))
        sample = keys_df.sample(
            fraction=min(1.0, (SAMPLES_PER_RANGE << depth) / row_count), seed=0
        )
        sorted_keys = sort_array(collect_list(struct("*")))
        json_keys = sample.agg(
            transform(sorted_keys, lambda key: to_json(key))
        ).first()[0] or ["null"]

        def build_level(num_boundaries: int) -> Column:
            boundaries = (
                json_keys[len(json_keys) * (2 * n + 1) // (2 * num_boundaries)]
                for n in range(num_boundaries)
            )
            return from_json(
                lit(f"[{','.join(boundaries)}]"), ArrayType(keys_df.schema)
            )

        return cls(
            struct(*_sort_key_columns(sort_key)),
            [build_level(1 << n) for n in range(depth)],
        )

    @property
    def count(self) -> int:
        return 1 << len(self.levels)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``RANGE``, each row's zero-based range index, by binary search with one comparison per level."""
        df = df.withColumns({"_position": self.position, RANGE: lit(0)})
        for boundaries in self.levels:
            df = df.withColumn(
                RANGE, 2 * col(RANGE) + flag(get(boundaries, RANGE) <= col("_position"))
            )
        return df.drop("_position")


def with_running_aggregates(
    ranged_df: DataFrame,
    agg_func: Callable[[str], Column],
    measures: Sequence[str],
    *,
    by: Sequence[str] = (),
    order: SortKey,
) -> DataFrame:
    """Add ``<measure>_before`` and ``<measure>_overall`` for each measure, grouped by the ``by`` columns.

    ``agg_func`` is ``F.sum``, ``F.max`` or ``F.min``. *Before* aggregates the preceding rows in ascending ``order``
    and is null on a group's first row; *overall* aggregates the whole group. The input needs a ``RANGE`` column
    that is non-decreasing in ``order`` within each group, from ``Ranges.assign`` or a calendar period.
    """
    group_window = Window.partitionBy(*by).orderBy(RANGE)
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_range = ranged_df.groupBy(*by, RANGE).agg(
        *(agg_func(name).alias(name) for name in measures)
    )
    offsets = per_range.select(
        *by,
        RANGE,
        lit(False).alias("_is_row"),
        *(
            agg_func(name).over(all_ranges).alias(f"{name}_overall")
            for name in measures
        ),
        *(agg_func(name).over(preceding_ranges).alias(name) for name in measures),
    )

    preceding_rows = (
        Window.partitionBy(*by, RANGE)
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = {
        f"{name}_before": agg_func(name).over(preceding_rows) for name in measures
    }
    overall = {
        f"{name}_overall": first(f"{name}_overall").over(preceding_rows)
        for name in measures
    }
    with_offsets = ranged_df.withColumn("_is_row", lit(True)).unionByName(
        offsets, allowMissingColumns=True
    )
    return (
        with_offsets.withColumns(before | overall)
        .filter("_is_row")
        .drop(RANGE, "_is_row")
    )


def running_total(measure: str) -> Column:
    """Return the running total including the current row. Requires ``with_running_aggregates`` with ``F.sum``."""
    return coalesce(f"{measure}_before", lit(0)) + col(measure)


def with_rank(df: DataFrame, name: str, order: SortKey) -> DataFrame:
    """Add a global row number, starting at 1, in ascending ``order``. Negate a numeric key to sort descending.

    The input is scanned several times and should be materialised.
    """
    ranged_df = (
        Ranges.sampled_from(df, order)
        .assign(df)
        .withColumn("_one", lit(1).cast("bigint"))
    )
    return with_running_aggregates(ranged_df, F.sum, ["_one"], order=order).select(
        *df.columns, running_total("_one").alias(name)
    )


def top_rows(df: DataFrame, count: int, name: str, order: SortKey) -> DataFrame:
    """Return the first ``count`` rows in ascending ``order``, ranked from 1. Each task keeps at most ``count`` rows."""
    entry = struct(*_sort_key_columns(order), struct(*df.columns).alias("row"))
    top_df = (
        df.orderBy(*order)
        .limit(count)
        .agg(sort_array(collect_list(entry)).alias("leaders"))
    )
    return top_df.select(posexplode("leaders")).select(
        (col("pos") + 1).alias(name), "col.row.*"
    )


def _sort_key_columns(sort_key: SortKey) -> list[Column]:
    return [as_column(column).alias(f"p{n}") for n, column in enumerate(sort_key)]
