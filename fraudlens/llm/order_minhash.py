"""Order MinHash sketches (Marcais, DeBlasio, Pandey and Kingsford, 2019) and alignment-based match verification."""

import math
from dataclasses import dataclass

import numpy as np

from fraudlens.llm.arrays import find_sorted, mix, odd_multipliers, run_bounds
from fraudlens.llm.text import Sequences, shingles

FIRST_BAND = 64
_PLACE = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch and compare texts as sequences of k-mers of ``kmer_words`` words.

    Similarity is the fraction of matching columns in the best alignment using only insertions and deletions. It
    equals the Jaccard index of the k-mers if the shared ones appear in the same order, and is lower otherwise.
    Two texts with similarity ``s`` collide on a sketch with probability about ``s ** kmers_per_sketch`` or more,
    so the defaults give a false negative rate of 1 in 100,000 at the threshold and less above it.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    sketches: int = 16
    kmers_per_sketch: int = 3
    seed: int = 42

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.kmer_words, self.sketches, self.kmers_per_sketch) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all counts positive"
            )

    def labelled_kmers(self, words: Sequences) -> Sequences:
        """Hash each k-mer with its occurrence index within the text, so that repeated k-mers get distinct hashes."""
        kmers = shingles(words, self.kmer_words)
        text_indices = kmers.owners
        order = np.argsort(kmers.values, kind="stable")
        runs = run_bounds(kmers.values[order], text_indices[order])
        occurrence_idx = np.empty(len(order), np.uint64)
        occurrence_idx[order] = np.arange(len(order)) - np.repeat(
            runs[:-1], np.diff(runs)
        )
        return Sequences(mix(kmers.values + occurrence_idx), kmers.bounds)

    def sketch(self, words: Sequences) -> list[np.ndarray]:
        """For each text and permutation, hash the lowest-ranked labelled k-mers in their order of appearance.

        A text without words has no sketches.
        """
        kmers = self.labelled_kmers(words)
        has_words = kmers.lengths > 0
        starts = kmers.bounds[:-1][has_words]
        positions = np.arange(len(kmers.values), dtype=np.uint64)
        sketches = np.empty((len(starts), self.sketches), np.uint64)
        for column, multiplier in enumerate(odd_multipliers(self.sketches, self.seed)):
            # Pack the position into the low bits, so that the minimum rank also gives the argmin.
            ranks = kmers.values * multiplier & ~_PLACE | positions
            selected = []
            for _ in range(self.kmers_per_sketch):
                selected.append(np.minimum.reduceat(ranks, starts) & _PLACE)
                ranks[selected[-1]] |= ~_PLACE
            sketches[:, column] = multiplier
            for position in np.sort(selected, axis=0):
                sketches[:, column] = (
                    sketches[:, column] * multiplier + kmers.values[position]
                )
        return np.split(
            sketches.view(np.int64).ravel(), np.cumsum(has_words)[:-1] * self.sketches
        )

    def are_similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two k-mer sequences meet the similarity threshold. The check is exact."""
        return has_alignment(
            a,
            b,
            math.ceil((len(a) + len(b)) * self.threshold / (1 + self.threshold) - 1e-9),
        )


def has_alignment(a: np.ndarray, b: np.ndarray, matches: int) -> bool:
    """Return whether two sequences have an alignment with at least ``matches`` matching symbols.

    Such an alignment has few gaps, so it stays in a band around the diagonal. Symbols found on only one side and
    the common prefix and suffix are removed first, and narrow bands are tried before the full one.
    """
    a, b = a[find_sorted(np.sort(b), a)[0]], b[find_sorted(np.sort(a), b)[0]]
    for _ in ("start", "end"):
        min_len = min(len(a), len(b))
        prefix_len = int(np.append(a[:min_len] != b[:min_len], True).argmax())
        a = a[prefix_len:][::-1]
        b = b[prefix_len:][::-1]
        matches = matches - prefix_len
    if matches <= 0 or matches > min(len(a), len(b)):
        return matches <= 0
    max_skips_a = len(a) - matches
    max_skips_b = len(b) - matches
    band_width = FIRST_BAND
    while (
        _matches_in_band(
            a, b, min(band_width, max_skips_a), min(band_width, max_skips_b)
        )
        < matches
    ):
        if band_width >= max(max_skips_a, max_skips_b):
            return False
        band_width *= 16
    return True


def _matches_in_band(
    a: np.ndarray, b: np.ndarray, lower_width: int, upper_width: int
) -> int:
    lcs_lengths = np.zeros(len(b) + 1, np.int32)
    for row, symbol in enumerate(a[: len(b) + lower_width]):
        start = max(0, row - lower_width)
        end = min(len(b), row + upper_width + 1)
        band = lcs_lengths[start + 1 : end + 1]
        np.maximum.accumulate(
            np.maximum(band, lcs_lengths[start:end] + (b[start:end] == symbol)),
            out=band,
        )
    return int(lcs_lengths.max())
