"""Detect benchmark contamination in documents using SimHash over sliding windows.

A window roughly the size of a benchmark item starts at every word of every document. Its fingerprint, with words
weighted by rarity, is looked up in the benchmark index. Each hit aligns an item with a passage of exactly the
item's length, and the candidate is verified by the exact similarity of their weighted shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fraudlens.llm.arrays import find_sorted, mix, run_bounds, spread
from fraudlens.llm.frames import broadcast_model, digest
from fraudlens.llm.simhash import HammingIndex, SlidingSimHash
from fraudlens.llm.text import (
    Sequences,
    WordTokenizer,
    apply_text_udf,
    shingles,
    iter_text_batches,
    utf8,
)
from fraudlens.operators.joins import union_all
from fraudlens.operators.lookups import lookup, unique_column_names
from fraudlens.sources.workspace import materialise

BENCHMARK_BYTES_PER_PASS = 2 << 20
CANDIDATES_AT_ONCE = 1 << 20
WINDOWS_AT_ONCE = 1 << 15
# Prefix sums over this many words take 1 MB and fit in 16 bits even if all words are rare.
WORDS_SUMMED_AT_ONCE = 8_000
SIZES_PER_ITEM = 2
RARE_WORD_WEIGHT = 4
_WORD_BITS = 18
_MATCH = "struct<similarity: double, item_id: bigint, word: bigint>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages to benchmark items.

    Similarity is weighted containment: the fraction, by weight, of an item's distinct shingles found in a passage.
    Shingles are IDF-weighted across items, so boilerplate instructions contribute little. Every window whose 64-bit
    fingerprint is within Hamming distance ``radius`` of an item's is checked, so exact copies are always found.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7


def window_sizes(num_words: int, min_size: int) -> list[int]:
    """Return the largest window sizes that fit in an item, from a geometric sequence shared by all items.

    Sizes grow by about 25%, which limits the number of distinct sizes and still finds items truncated at one end.
    """
    sizes = [min_size]
    while (next_size := sizes[-1] + max(1, sizes[-1] // 4)) <= num_words:
        sizes.append(next_size)
    return sizes[-SIZES_PER_ITEM:] if num_words >= min_size else []


class BenchmarkIndex:
    """Index of the fingerprints and weighted shingles in one size-limited shard of the benchmark."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        tokenizer = WordTokenizer()
        words = Sequences.joined(
            [tokenizer.words(batch) for batch in iter_text_batches(items["text"])]
        )
        self._search = config
        self._ids = items["item_id"].to_pylist()
        self._lengths = words.lengths

        word_freqs = np.bincount(
            _word_buckets(words.values), minlength=1 << _WORD_BITS
        ) / max(len(words.values), 1000)
        self._word_weights = (
            RARE_WORD_WEIGHT - np.digitize(word_freqs, [0.002, 0.004, 0.008])
        ).astype(np.int8)

        item_shingles = items["shingles"].combine_chunks()
        keys = item_shingles.flatten().field("shingle").to_numpy().view(np.uint64)
        keys = keys ^ mix(
            np.repeat(np.arange(len(items)), item_shingles.value_lengths().to_numpy())
        )
        weights = item_shingles.flatten().field("share").to_numpy()
        self._shingles = np.sort(keys)
        self._shares = weights[np.argsort(keys)]

        entries: dict[int, list[np.ndarray]] = {}
        for item_idx, item_words in enumerate(words):
            hasher = self._sliding(item_words, len(item_words))
            for size in window_sizes(len(item_words), config.shingle_words):
                fingerprints, offsets = np.unique(
                    hasher.fingerprints(size).view(np.int64), return_index=True
                )
                entries.setdefault(size, []).append(
                    np.stack([fingerprints, offsets, np.full(len(offsets), item_idx)])
                )
        self._windows = {}
        for size, chunks in entries.items():
            fingerprints, offsets, item_indices = np.hstack(chunks)
            self._windows[size] = (
                HammingIndex(fingerprints.view(np.uint64), config.radius),
                offsets,
                item_indices,
            )

    def matches(self, words: Sequences) -> list[list[dict]]:
        """For each text, return the best passage per matched item, breaking ties by earliest position."""
        best: list[dict] = [{} for _ in words.lengths]
        for candidates in self._candidates(words):
            batch_size = max(
                1, CANDIDATES_AT_ONCE // self._lengths[candidates[:, 1]].max()
            )
            for batch_start in range(0, len(candidates), batch_size):
                text_idx, item_idx, starts = candidates[
                    batch_start : batch_start + batch_size
                ].T
                ends = np.minimum(
                    starts + self._lengths[item_idx], words.bounds[text_idx + 1]
                )
                starts = np.maximum(starts, words.bounds[text_idx])
                similarities = self._similarities(words.values, starts, ends, item_idx)
                for i in np.flatnonzero(similarities >= self._search.threshold):
                    hit = float(similarities[i]), int(
                        words.bounds[text_idx[i]] - starts[i]
                    )
                    best[text_idx[i]][item_idx[i]] = max(
                        hit, best[text_idx[i]].get(item_idx[i], hit)
                    )
        return [
            [
                {"similarity": score, "item_id": self._ids[item], "word": -neg_offset}
                for item, (score, neg_offset) in hits.items()
            ]
            for hits in best
        ]

    def _sliding(self, words: np.ndarray, max_window: int) -> SlidingSimHash:
        return SlidingSimHash(
            words, self._word_weights[_word_buckets(words)], max_window
        )

    def _fingerprints(
        self, words: np.ndarray, max_window: int
    ) -> dict[int, np.ndarray]:
        """Compute all window fingerprints in cache-sized chunks and return them keyed by window size."""
        # Chunks overlap by the largest window, so keep them large relative to that overlap.
        chunk_size = max(WORDS_SUMMED_AT_ONCE, 8 * max_window)
        chunks_by_size: dict[int, list[np.ndarray]] = {
            size: [] for size in self._windows
        }
        for start in range(0, len(words), chunk_size):
            hasher = self._sliding(
                words[start : start + chunk_size + max_window - 1], max_window
            )
            for size, chunks in chunks_by_size.items():
                chunks.append(hasher.fingerprints(size)[:chunk_size])
        return {
            size: np.concatenate(chunks_by_size.pop(size)) for size in self._windows
        }

    def _candidates(self, words: Sequences) -> Iterator[np.ndarray]:
        """Yield deduplicated batches of (text index, item index, start word offset) candidates."""
        max_window = max(self._windows)
        for start in range(0, len(words.values), WINDOWS_AT_ONCE):
            fingerprints = self._fingerprints(
                words.values[start : start + WINDOWS_AT_ONCE + max_window - 1],
                max_window,
            )
            buffer = []
            for size, (index, offsets, item_idx) in self._windows.items():
                for window_idx, entry_idx in index.near(
                    fingerprints.pop(size)[:WINDOWS_AT_ONCE]
                ):
                    window_starts = start + window_idx
                    text_idx = (
                        np.searchsorted(words.bounds, window_starts, side="right") - 1
                    )
                    rows = np.column_stack(
                        [
                            text_idx,
                            item_idx[entry_idx],
                            window_starts - offsets[entry_idx],
                        ]
                    )
                    buffer.append(
                        rows[window_starts + size <= words.bounds[text_idx + 1]]
                    )
                    if sum(map(len, buffer)) >= CANDIDATES_AT_ONCE:
                        yield _concat_distinct_rows(buffer)
                        buffer = []
            if any(map(len, buffer)):
                yield _concat_distinct_rows(buffer)

    def _similarities(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        word_idx, passage_idx = spread(starts, ends - starts)
        passage_shingles = shingles(
            Sequences(words[word_idx], run_bounds(passage_idx)),
            self._search.shingle_words,
        )
        passage_idx = passage_shingles.owners.astype(np.intp)
        is_match, shingle_idx = find_sorted(
            self._shingles, passage_shingles.values ^ mix(item_idx)[passage_idx]
        )
        passage_idx, shingle_idx = np.divmod(
            np.unique(passage_idx[is_match] * len(self._shingles) + shingle_idx),
            len(self._shingles),
        )
        return np.bincount(passage_idx, self._shares[shingle_idx], len(starts)).round(9)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``: each match's similarity, ``item_id`` and word offset, best first.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Documents are scanned in full without a shuffle.
    A large benchmark is split into shards of about ``BENCHMARK_BYTES_PER_PASS``, with one scan per shard, and the
    hits are then joined back to the documents.

    Matching ignores case and punctuation. Null items, items shorter than one shingle, and null or empty documents
    never match. Items are deduplicated by text, keeping the smallest ID. Duplicate documents get identical
    results.
    """
    (matches_col,) = unique_column_names(docs, 1)
    output_cols = {
        "contaminated": F.size(matches_col) > 0,
        "matches": sort_array(matches_col, asc=False),
    }
    return (
        _with_matches(docs, benchmark, config, text, matches_col)
        .withColumns(output_cols)
        .drop(matches_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_benchmark_items`` flags as contaminated, leaving the rest unchanged."""
    (matches_col,) = unique_column_names(docs, 1)
    return (
        _with_matches(docs, benchmark, config, text, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, text: str, name: str
) -> DataFrame:
    items = _weighted_items(benchmark, config)
    empty_matches = array().cast(f"array<{_MATCH}>")
    num_shards = (
        1
        + (items.agg(F.sum(length("text"))).first()[0] or 0) // BENCHMARK_BYTES_PER_PASS
    )

    def match_shard(shard_id: int) -> Column:
        shard = items.filter(
            pmod(xxhash64("text"), lit(num_shards)) == shard_id
        ).toArrow()
        return (
            _match_column(docs, BenchmarkIndex(shard, config), text)
            if len(shard)
            else empty_matches
        )

    def materialise_hits(shard_id: int) -> DataFrame:
        matches_df = docs.select(
            digest(utf8(text)).alias("digest"), match_shard(shard_id).alias(name)
        )
        return materialise(matches_df.filter(F.size(name) > 0).distinct())

    if num_shards == 1:
        return docs.withColumn(name, match_shard(0))
    hits = union_all([materialise_hits(shard_id) for shard_id in range(num_shards)])
    hits_by_digest = materialise(
        hits.groupBy("digest").agg(flatten(collect_list(name)).alias(name))
    )
    return lookup(docs, digest(utf8(text)), hits_by_digest, "left").withColumn(
        name, coalesce(name, empty_matches)
    )


def _match_column(docs: DataFrame, index: BenchmarkIndex, text: str) -> Column:
    get_index = broadcast_model(docs.sparkSession, index)

    def match_batches(batches: Iterator[list[str]]):
        local_index = get_index()
        tokenizer = WordTokenizer()
        return ([local_index.matches(tokenizer.words(batch))] for batch in batches)

    return apply_text_udf(text, f"matches array<{_MATCH}>", match_batches)["matches"]


def _weighted_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Materialise the items that have at least one shingle, with a normalised IDF weight per distinct shingle."""

    def extract_distinct_shingles(batches: Iterator[list[str]]):
        tokenizer = WordTokenizer()
        for words in map(tokenizer.words, batches):
            pairs = zip(
                shingles(words, config.shingle_words),
                words.lengths >= config.shingle_words,
            )
            yield [
                [
                    np.unique(hashes.view(np.int64)) if has_shingles else []
                    for hashes, has_shingles in pairs
                ]
            ]

    items = benchmark.select(col("item_id").cast("bigint"), utf8("text").alias("text"))
    items = items.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.withColumn(
        "found",
        apply_text_udf("text", "found array<bigint>", extract_distinct_shingles)[
            "found"
        ],
    )
    items = materialise(
        items.filter(F.size("found") > 0).withColumn(
            "item", monotonically_increasing_id()
        )
    )

    item_shingles = items.select("item", explode("found").alias("shingle"))
    idf_weights = item_shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    weighted = lookup(item_shingles, "shingle", materialise(idf_weights)).groupBy(
        "item"
    )
    weighted = weighted.agg(
        collect_list(struct("shingle", "weight")).alias("all"),
        F.sum("weight").alias("total"),
    )
    normalised = transform(
        "all", lambda entry: entry.withField("share", entry["weight"] / col("total"))
    )
    return materialise(
        items.join(weighted, "item").select(
            "item_id", "text", normalised.alias("shingles")
        )
    )


def _word_buckets(words: np.ndarray) -> np.ndarray:
    return (words >> 64 - _WORD_BITS).astype(np.intp)


def _concat_distinct_rows(parts: list[np.ndarray]) -> np.ndarray:
    rows = np.vstack(parts)
    rows = rows[np.lexsort(rows.T)]
    return rows[run_bounds(*rows.T)[:-1]]
