"""Sliding-window SimHash fingerprints (Charikar, 2002) and Hamming distance search by multi-index hashing."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from fraudlens.llm.arrays import lengths_to_offsets, run_bounds, spread

BLOCKS = 4
ENTRIES_AT_ONCE = 1 << 14
_BLOCK_BITS = 16
_BLOCK_VALUES = np.arange(1 << _BLOCK_BITS, dtype=np.uint16)
# Offset of each block's first bucket. The buckets of all blocks are stored contiguously in one table.
_FIRST_BUCKETS = np.arange(BLOCKS)[:, None] * len(_BLOCK_VALUES)


class SlidingSimHash:
    """Prefix sums of 64 signed bit votes per word, so any window's fingerprint takes one subtraction."""

    def __init__(
        self, word_hashes: np.ndarray, weights: np.ndarray, max_window_size: int
    ):
        # Prefix sums may overflow: the difference over a window is still correct as long as it fits the dtype.
        max_weight = int(weights.max(initial=1))
        dtype = np.min_scalar_type(-max_window_size * max_weight - 1)
        self._may_wrap = len(word_hashes) * max_weight > np.iinfo(dtype).max
        votes = np.unpackbits(word_hashes.view(np.uint8)).view(np.int8).reshape(-1, 64)
        votes += votes
        votes -= 1
        votes *= weights[:, None]
        self._sums = _running_sums(votes, dtype)

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window of ``size`` words."""
        end_sums = self._sums[size:]
        start_sums = self._sums[:-size]
        return np.packbits(
            end_sums - start_sums > 0 if self._may_wrap else end_sums > start_sums
        ).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within ``radius`` bits of a query (Norouzi, Punjani and Fleet, 2012).

    Two such fingerprints differ by at most ``radius // BLOCKS`` bits in one of their 16-bit blocks. Each block is
    therefore indexed under all values within that distance, and a query probes one bucket per block. A query is
    pruned if the sum of its blocks' minimum distances to indexed blocks already exceeds the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._least_distances = [
            _least_distances(block) for block in _split_into_blocks(fingerprints)
        ]
        flip_masks = _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // BLOCKS]
        sizes, members = [], []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes.append(np.bincount(keys, minlength=len(_BLOCK_VALUES)))
            members.append(
                (np.argsort(keys, kind="stable") // len(flip_masks)).astype(np.int32)
            )
        self._bounds = lengths_to_offsets(np.concatenate(sizes)).astype(np.int32)
        self._members = np.concatenate(members)

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of query and entry indices within the radius. Pairs appear once per matching block."""
        lower_bounds = sum(
            dists.take(block)
            for dists, block in zip(self._least_distances, _split_into_blocks(queries))
        )
        candidates = np.flatnonzero(lower_bounds <= self._radius)
        buckets = (_split_into_blocks(queries[candidates]) + _FIRST_BUCKETS).ravel()
        probe_query_ids = np.tile(candidates, BLOCKS)
        starts = self._bounds.take(buckets)
        sizes = self._bounds.take(buckets + 1) - starts
        for start, end in pairwise(run_bounds(np.cumsum(sizes) // ENTRIES_AT_ONCE)):
            positions, probe_ids = spread(starts[start:end], sizes[start:end])
            query_ids = probe_query_ids.take(start + probe_ids)
            entry_ids = self._members.take(positions)
            is_match = (
                np.bitwise_count(
                    queries.take(query_ids) ^ self._fingerprints.take(entry_ids)
                )
                <= self._radius
            )
            if is_match.any():
                yield query_ids[is_match], entry_ids[is_match]


def _running_sums(rows: np.ndarray, kind: np.dtype) -> np.ndarray:
    """Return the prefix sums of the rows, starting with a row of zeros.

    ``np.cumsum`` adds one element at a time. Splitting the rows into chunks and accumulating all chunks together
    lets numpy vectorise the additions. Each chunk is then offset by the total of the preceding chunks.
    """
    num_rows, width = rows.shape
    chunk_size = math.isqrt(num_rows) + 1
    sums = np.zeros((chunk_size * chunk_size, width), kind)
    sums[1 : num_rows + 1] = rows
    chunks = sums.reshape(chunk_size, chunk_size, width)
    totals = np.zeros((chunk_size, width), kind)
    for offset in range(chunk_size):
        totals += chunks[:, offset]
        chunks[:, offset] = totals
    chunks[1:] += np.cumsum(totals[:-1, None], axis=0, dtype=kind)
    return sums[: num_rows + 1]


def _least_distances(block: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance from every possible block value to any of the given values."""
    distances = np.full(len(_BLOCK_VALUES), _BLOCK_BITS, np.uint8)
    distances[block] = 0
    for bit in range(_BLOCK_BITS):
        distances = np.minimum(
            distances, distances.take(_BLOCK_VALUES ^ (1 << bit)) + 1
        )
    return distances


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
