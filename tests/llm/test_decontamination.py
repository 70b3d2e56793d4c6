import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from fraudlens.llm import arrays, decontamination, simhash
from fraudlens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from fraudlens.llm.queries import contaminated_documents, read_table
from fraudlens.llm.simhash import HammingIndex, SlidingSimHash
from fraudlens.llm.text import WordTokenizer
from tests.llm.corpus import documents, apply_random_edits, generate_text, word_shingles
from tests.support import as_tuples, assert_same_rows, create_df

ITEM_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark items.
ITEMS = [
    generate_text(("item", length), length)
    for length in (5, 9, 14, 23, 37, 48, 59, 80, 300)
]


def matches(spark, texts, items=ITEMS, config=MatchConfig()) -> list[dict[int, float]]:
    result_df = find_benchmark_items(
        documents(spark, texts),
        create_df(spark, list(enumerate(items)), ITEM_SCHEMA),
        config,
    )
    rows = result_df.orderBy("doc_id").collect()
    assert all(row.contaminated == bool(row.matches) for row in rows)
    return [{match.item_id: match.similarity for match in row.matches} for row in rows]


def brute_force_similarities(text: str, items: list[str]) -> dict[int, float]:
    """Return each matching item's maximum similarity over all sliding windows of the text."""
    item_frequency = Counter(
        shingle for item in items for shingle in set(word_shingles(item))
    )
    text_shingles = word_shingles(text)
    similarities = {}
    for item_id, item_shingles in enumerate(map(word_shingles, items)):
        weights = {
            shingle: math.log1p(len(items) / item_frequency[shingle])
            for shingle in item_shingles
        }
        windows = (
            set(text_shingles[max(0, start) : start + len(item_shingles)])
            for start in range(-len(item_shingles), len(text_shingles))
        )
        similarity = max(
            sum(weights.get(shingle, 0) for shingle in window) for window in windows
        ) / sum(weights.values())
        if similarity >= 0.8 - 1e-9:
            similarities[item_id] = pytest.approx(similarity)
    return similarities


@pytest.mark.parametrize("size", [1, 20, 100])
def test_sliding_fingerprints_match_per_window_computation(size):
    rng = np.random.default_rng(size)
    word_hashes = np.repeat(
        rng.integers(0, 2**64, 100, np.uint64), rng.integers(1, 60, 100)
    )
    weights = rng.integers(1, 5, len(word_hashes), np.int8)
    votes = (
        np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
    ) * weights[:, None]
    expected = [
        np.packbits(votes[n : n + size].sum(axis=0) > 0).view(np.uint64)[0]
        for n in range(len(word_hashes) - size + 1)
    ]
    assert (
        list(SlidingSimHash(word_hashes, weights, size).fingerprints(size)) == expected
    )


def test_prefix_fingerprints_match_leading_fingerprints_of_full_text():
    word_hashes = np.random.default_rng(0).integers(0, 2**64, 70, np.uint64)
    weights = np.full(70, 4, np.int8)
    all_fingerprints = list(SlidingSimHash(word_hashes, weights, 5).fingerprints(5))
    for length in range(len(word_hashes)):
        assert (
            list(
                SlidingSimHash(word_hashes[:length], weights[:length], 5).fingerprints(
                    5
                )
            )
            == all_fingerprints[: max(0, length - 4)]
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    queries = np.repeat(indexed, 10) ^ np.packbits(
        rng.random((2000, 64)) < (radius + 1) / 64
    ).view(np.uint64)
    actual = {
        pair
        for query_ids, entry_ids in HammingIndex(indexed, radius).near(queries)
        for pair in zip(query_ids, entry_ids)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


def test_finds_fingerprint_at_radius_for_any_distance_split_across_blocks():
    block_distances = [
        bits for bits in product(range(9), repeat=4) if sum(bits) in (7, 8)
    ]
    queries = (
        (2 ** np.array(block_distances) - 1).astype(np.uint16).view(np.uint64).ravel()
    )
    actual = {
        query_id
        for query_ids, _ in HammingIndex(np.zeros(1, np.uint64), 7).near(queries)
        for query_id in query_ids
    }
    assert actual == {
        query_id for query_id, bits in enumerate(block_distances) if sum(bits) == 7
    }


def test_unrelated_fingerprints_produce_few_candidates(monkeypatch):
    def spread_spy(starts, sizes):
        candidate_counts.append(sizes.sum())
        return arrays.spread(starts, sizes)

    candidate_counts = []
    rng = np.random.default_rng(0)
    monkeypatch.setattr(simhash, "spread", spread_spy)
    index = HammingIndex(rng.integers(0, 2**64, 100, np.uint64), 7)
    queries = arrays.mix(np.arange(20_000))
    assert not list(index.near(queries))
    assert sum(candidate_counts) < len(queries) / 100


def test_skewed_buckets_are_fully_scanned_in_bounded_batches():
    fingerprints = np.repeat(arrays.mix(np.arange(2)), [40_000, 1])
    batches = [
        query_ids
        for query_ids, _ in HammingIndex(fingerprints, 7).near(fingerprints[-10:])
    ]
    assert list(np.bincount(np.concatenate(batches)) // simhash.BLOCKS) == [
        40_000
    ] * 9 + [1]
    assert max(map(len, batches)) < 60_000


def test_finds_item_spanning_chunk_boundary(spark, monkeypatch):
    items = decontamination._weighted_items(
        create_df(spark, [(0, ITEMS[0])], ITEM_SCHEMA), MatchConfig()
    ).toArrow()
    index = decontamination.BenchmarkIndex(items, MatchConfig())
    tokenizer = WordTokenizer()
    monkeypatch.setattr(decontamination, "WORDS_SUMMED_AT_ONCE", 50)
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 120)
    for offset in range(250):
        actual = index.matches(tokenizer.words(["ka " * offset + ITEMS[0]]))
        assert actual == [[{"similarity": 1.0, "item_id": 0, "word": offset}]]


def test_finds_unedited_item_at_any_position(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 50)
    contexts = [
        ("", ""),
        (generate_text(1, 70), ""),
        ("", generate_text(2, 70)),
        (generate_text(3, 45), generate_text(4, 9)),
    ]
    texts = [
        f"{prefix} {item.title().replace(' ', ', ')} {suffix}"
        for item in ITEMS
        for prefix, suffix in contexts
    ]
    texts = [text.replace("Ss", "ß") for text in texts]
    assert matches(spark, texts) == [
        {item_id: 1.0} for item_id in range(len(ITEMS)) for _ in contexts
    ]


def test_edited_item_similarities_match_brute_force(spark):
    items = [
        *ITEMS[3:8],
        *(
            f"{generate_text('instruction', 20)} {generate_text(n, 25)}"
            for n in range(3)
        ),
    ]
    edited_items = [
        apply_random_edits(item, n, n % 3 + 1) for item in items for n in range(6)
    ]
    edited_items += [
        " ".join(item.split()[span])
        for item in items
        for span in (slice(3, None), slice(-4), slice(20))
    ]
    texts = [
        f"{generate_text(n, n % 7)} {passage} {generate_text(-n, n % 5)}"
        for n, passage in enumerate(edited_items)
    ]
    expected = [brute_force_similarities(text, items) for text in texts]
    assert 20 < sum(map(bool, expected)) < len(texts) - 20
    assert matches(spark, texts, items, MatchConfig(radius=15)) == expected
    assert sum(map(bool, matches(spark, texts, items))) >= 0.95 * sum(
        map(bool, expected)
    )


def test_handles_clean_empty_and_very_long_documents(spark):
    first_half = ITEMS[4].split()[:18]
    second_half = ITEMS[4].split()[18:]
    texts = [
        None,
        "",
        generate_text(1, 500),
        " ".join(first_half),
        " ".join(second_half),
        f"{generate_text(2, 70_000)} {ITEMS[2]} {ITEMS[3]}",
    ]
    assert matches(spark, texts) == [{}] * 5 + [{2: 1.0, 3: 1.0}]


def test_handles_short_null_and_duplicate_items(spark):
    items = [None, "", "ka lo", ITEMS[2], ITEMS[2]]
    assert matches(spark, ["ka lo", ITEMS[2]], items) == [{}, {3: 1.0}]
    assert matches(spark, ["ka lo"], []) == [{}]


def test_rows_with_null_or_duplicate_ids_are_flagged_independently(spark):
    expected = [
        (1, ITEMS[3], True),
        (1, ITEMS[3], True),
        (1, "?!", False),
        (None, ITEMS[3], True),
        (None, None, False),
    ]
    docs_df = create_df(
        spark, [row[:2] for row in expected], "doc_id bigint, text string"
    )
    assert_same_rows(
        find_benchmark_items(
            docs_df, create_df(spark, [(0, ITEMS[3])], ITEM_SCHEMA)
        ).drop("matches"),
        expected,
    )


def test_searches_large_benchmark_in_multiple_passes(spark, monkeypatch, at_scale):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", 1500)
    assert matches(spark, [" ".join(ITEMS), generate_text(1, 50)]) == [
        dict.fromkeys(range(len(ITEMS)), 1.0),
        {},
    ]


def test_drop_contaminated_keeps_clean_rows(spark):
    clean_df = drop_contaminated(
        documents(spark, [ITEMS[2], None, "ka"]),
        create_df(spark, [(None, ITEMS[2])], ITEM_SCHEMA),
    )
    assert sorted(as_tuples(clean_df)) == [(1, None), (2, "ka")]


def test_flags_sample_documents_by_shingle_containment(spark, data_dir):
    item_shingles = [
        set(word_shingles(text))
        for _, text in as_tuples(read_table(spark, data_dir, "benchmark"))
    ]
    result_df = contaminated_documents(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    flagged_count = 0
    for text, contaminated in as_tuples(result_df.select("text", "contaminated")):
        text_shingles = set(word_shingles(text))
        containment = max(
            len(shingles & text_shingles) / len(shingles) for shingles in item_shingles
        )
        assert (containment == 1) <= contaminated <= (containment >= 0.8)
        flagged_count += contaminated
    assert flagged_count
