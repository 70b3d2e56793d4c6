"""Find equal substrings in a block of bytes using the Burrows-Wheeler transform (BWT)."""

import numpy as np

from fraudlens.llm.arrays import run_bounds, spread


def group_equal_substrings(
    block: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's cyclic suffix array and the boundaries of groups sharing a ``length``-byte prefix."""
    suffix_array = sorted_rotations(block, length)
    return suffix_array, np.flatnonzero(
        bounded_common_prefixes(block[suffix_array - 1], length) < length
    )


def sorted_rotations(block: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the block's rotations, sorted by at least their first ``depth`` bytes.

    Each pass packs as many ranks from the previous pass as fit into a 64-bit sort key. A BWT built from this order
    supports backward search for strings of up to ``depth`` bytes.
    """
    ranks = block.astype(np.uint64)
    num_ranks = 256
    sorted_depth = 1
    while True:
        bits_per_rank = max(1, (num_ranks - 1).bit_length())
        ranks_per_key = min(64 // bits_per_rank, -(-depth // sorted_depth))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= bits_per_rank
            keys |= np.roll(ranks, -i * sorted_depth)
        order = np.argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return order
        sorted_keys = keys[order]
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(
            sorted_keys[1:] != sorted_keys[:-1], dtype=np.uint64
        )
        num_ranks = int(ranks[order[-1]]) + 1


def bounded_common_prefixes(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute each row's longest common prefix (LCP) with the previous row, capped at ``limit``. Both ends are 0.

    Row intervals are extended by breadth-first backward search (Beller, Gog, Ohlebusch and Schnattinger, 2013).
    When the interval of an ``n + 1``-byte string is the first to end at a row, the LCP at that row is ``n``.
    Only those intervals are extended further, and the search stops at ``limit`` regardless of repeat length.
    """
    size = len(bwt)
    last_to_first = np.empty(size, np.intp)
    last_to_first[np.argsort(bwt, kind="stable")] = np.arange(size)
    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(limit):
        rows, intervals = spread(starts, ends - starts)
        symbols = bwt[rows]
        order = np.argsort(symbols, kind="stable")
        bounds = run_bounds(symbols[order], intervals[order])
        ends = last_to_first[rows[order[bounds[1:] - 1]]] + 1
        is_new = lcp[ends] == limit
        starts = last_to_first[rows[order[bounds[:-1][is_new]]]]
        ends = ends[is_new]
        lcp[ends] = length
        if not len(ends):
            break
    return lcp
