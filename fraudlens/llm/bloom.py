"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), implemented with built-in Spark functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_KEY = 16
PROBES = 5


class BloomFilter:
    """Bloom filter over the first column of a materialised DataFrame. Each key maps to a single 64-bit block.

    The filter has ``size`` blocks, capped at ``max_blocks``. Exceeding capacity only raises the false positive rate.
    ``filled`` holds the ``number`` and ``bits`` of each non-zero block.
    """

    def __init__(self, stored: DataFrame, max_blocks: int):
        key = col(stored.columns[0])
        self.size = min(max_blocks, stored.count() * BITS_PER_KEY // 64 + 1)
        self.filled = stored.groupBy(self._block(key).alias("number")).agg(
            bit_or(_bit_mask(key)).alias("bits")
        )

    def might_hold(self, key: Column, read_block: Callable[[Column], Column]) -> Column:
        """Test membership, with few false positives and no false negatives. ``read_block`` maps block index to bits."""
        return _bit_mask(key).bitwiseAND(bitwise_not(read_block(self._block(key)))) == 0

    def _block(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self.size)).cast("int")


def _bit_mask(key: Column) -> Column:
    # shiftleft uses only the low six bits of the shift amount, so each probe reads a different six bits of the hash.
    shifts = (shiftright(F.hash(key), 6 * probe) for probe in range(PROBES))
    probe_bits = (
        call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), probe_bits)
