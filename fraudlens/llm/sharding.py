"""Shard a corpus by proportional stratified interleaving, so each shard preserves the source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from fraudlens.llm.copies import seeded_row_hash, build_row_proxies, join_proxy_columns
from fraudlens.operators.ordering import (
    Ranges,
    running_total,
    with_rank,
    with_running_aggregates,
)
from fraudlens.sources.workspace import materialise


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 42,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    Each source's rows are shuffled with the seed and ranked. Sorting all rows by (rank - 1/2) / source row count
    then interleaves the sources evenly, and the result is split into shards whose row counts differ by at most
    one. Each shard, and any long slice of it, therefore preserves the source proportions. Both rankings run on
    narrow rows in equal-sized range partitions, regardless of source skew.

    Null counts as a separate source and null keys are allowed. Duplicate rows are shuffled independently and get
    separate slots. Ties are broken by source hash, then row hash. With fewer rows than shards, some are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    proxies = build_row_proxies(docs, source=col(source), key=col(key))
    num_rows = proxies.count()
    proxies = proxies.withColumns(
        {"draw": seeded_row_hash(f"shard {seed}"), "one": lit(1)}
    )

    shuffle_order = ["draw", "row.high", "row.low", "copy"]
    partitioned = Ranges.sampled_from(
        proxies, [xxhash64("source"), *shuffle_order]
    ).assign(proxies)
    ranked = with_running_aggregates(
        partitioned, F.sum, ["one"], by=["source"], order=shuffle_order
    )
    fraction = (running_total("one") - 0.5) / col("one_overall")
    ranked = materialise(
        ranked.select(
            "row", "copy", fraction.alias("fraction"), xxhash64("source").alias("tie")
        )
    )

    sharded = with_rank(ranked, "place", ["fraction", "tie", "row.high", "row.low"])
    sharded = sharded.withColumn(
        "shard",
        expr(f"(place - 1) * {num_shards:d} DIV {max(num_rows, 1)}L").cast("int"),
    )
    sharded = sharded.withColumn(
        "slot",
        expr(f"place - 1 - (shard * {num_rows}L + {num_shards - 1}) DIV {num_shards}"),
    )
    return join_proxy_columns(docs, sharded, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=N`` directory. Reading its files in name order gives rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
