"""Helpers that avoid shuffling text: content digests, broadcast models and Bloom-filtered joins."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, struct, xxhash64

from fraudlens.llm.bloom import BloomFilter
from fraudlens.operators.lookups import lookup

BROADCAST_MODEL_BYTES = 256 << 20
MAX_FILTER_BLOCKS = 1 << 23

Model = TypeVar("Model")


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions negligible across trillions of rows."""
    hashes = struct(xxhash64(lit(1), *cols), xxhash64(lit(2), *cols))
    # Match the type of a materialised digest. A join key of any other type would cost a second shuffle.
    return hashes.cast("struct<high: bigint, low: bigint>")


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a fitted model after checking its size, and return a function that loads it in a task."""
    payload = cloudpickle.dumps(model)
    if len(payload) > BROADCAST_MODEL_BYTES:
        raise ValueError(f"a model of {len(payload):,} bytes is too large to broadcast")
    broadcast_var = spark.sparkContext.broadcast(payload)
    return lambda: pickle.loads(broadcast_var.value)


def might_be_in(key: Column, stored: DataFrame) -> Column:
    """Test whether a key may be in the first column of a materialised table, using a broadcast Bloom filter.

    There are no false negatives and normally few false positives. The filter is capped at 64 MB, so beyond a
    few hundred million keys most absent keys pass too.
    """
    bloom = BloomFilter(stored, MAX_FILTER_BLOCKS)
    filled_blocks = bloom.filled.toArrow()
    blocks = np.zeros(bloom.size, np.int64)
    blocks[filled_blocks["number"].to_numpy()] = filled_blocks["bits"].to_numpy()
    get_blocks = broadcast_model(stored.sparkSession, blocks)

    @arrow_udf("bigint")
    def read_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pa.array(get_blocks()).take, batches)

    # Mark the UDF non-deterministic, or the optimiser would copy the predicate across every join on the key.
    return bloom.might_hold(key, read_block.asNondeterministic())


def sparse_lookup(
    df: DataFrame, key: Column, stored: DataFrame, how: str, *, skewed: bool
) -> DataFrame:
    """Run ``lookup`` on wide rows with a low match rate, shuffling only the rows that pass a Bloom filter."""
    might_match = might_be_in(key, stored)
    joined = lookup(
        df.filter(might_match), key, stored, how, skewed=skewed, may_broadcast=False
    )
    if how == "inner":
        return joined
    return joined.union(
        df.filter(~might_match).withColumns(
            dict.fromkeys(stored.columns[1:], lit(None))
        )
    )
