"""Numpy building blocks for the work inside a task."""

import numpy as np

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit hashes, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit numbers that follow from the seed. Multiplying by one permutes the hashes."""
    return mix(mix(np.array([seed])) + np.arange(count, dtype=np.uint64)) | 1


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index inside the given ranges, and the number of the range that it comes from."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return (
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
        owners,
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of rows that are equal in all columns."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[0] = changes[-1] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def find_sorted(
    ordered: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of the values occur in a sorted array, and the places at which those do."""
    places = np.searchsorted(ordered, values)
    found = places < len(ordered)
    found[found] = ordered[places[found]] == values[found]
    return found, places[found]


class RollingHash:
    """Polynomial hashes of any stretches of a sequence of at most ``capacity`` symbols, from one running sum."""

    def __init__(self, capacity: int, seed: int = 0):
        base = int(odd_multipliers(1, seed)[0])
        self._powers = np.cumprod(np.full(capacity, base, np.uint64))
        self._inverses = (
            np.cumprod(np.full(capacity + 1, pow(base, -1, 1 << 64), np.uint64))
            * GOLDEN_RATIO
        )

    def of_ranges(
        self, symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, self._powers[: len(symbols)], out=sums[1:])
        np.cumsum(sums, out=sums)
        return (sums[ends] - sums[starts]) * self._inverses[starts]

    def of_windows(self, symbols: np.ndarray, width: int) -> np.ndarray:
        return self.of_ranges(
            symbols, slice(max(0, len(symbols) - width + 1)), slice(width, None)
        )
