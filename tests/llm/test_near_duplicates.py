from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm import near_duplicates, order_minhash
from fraudlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from fraudlens.llm.order_minhash import OrderMinHash, has_alignment
from fraudlens.llm.text import WordTokenizer
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    find_connected_components,
    word_shingles,
)
from tests.support import as_tuples, assert_same_rows, create_df


def longest_common_subsequence(a, b) -> int:
    row = [0] * (len(b) + 1)
    for item_a in a:
        prev_row, row = row, [0]
        for column, item_b in enumerate(b):
            row.append(
                prev_row[column] + 1
                if item_a == item_b
                else max(row[-1], prev_row[column + 1])
            )
    return row[-1]


def are_similar(text_a: str, text_b: str) -> bool:
    a = word_shingles(text_a)
    b = word_shingles(text_b)
    return bool(set(a) & set(b)) and 9 * longest_common_subsequence(a, b) >= 4 * (
        len(a) + len(b)
    )


def get_duplicate_classes(spark, texts, method=OrderMinHash()) -> dict[int, int]:
    rows = as_tuples(
        near_duplicate_classes(documents(spark, texts), method).select(
            "doc_id", "class_id", "kept"
        )
    )
    assert len(rows) == len(texts) and all(
        is_kept == (doc_id == class_id) for doc_id, class_id, is_kept in rows
    )
    return {doc_id: class_id for doc_id, class_id, _ in rows}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=40), st.lists(st.integers(1, 5), max_size=40)
)
def test_banded_alignment_is_exact(a, b):
    lcs_length = longest_common_subsequence(a, b)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "FIRST_BAND", 1)
        assert has_alignment(np.array(a), np.array(b), lcs_length)
        assert not has_alignment(np.array(a), np.array(b), lcs_length + 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    lines = [generate_text(n, 200) for n in range(12)]
    texts = [
        " ".join(lines),
        " ".join(lines).upper().replace("SS", "ß"),
        " ".join(lines[::-1]),
        " ".join(lines * 3),
    ]
    original, *variants = OrderMinHash(sketches=200).sketch(
        WordTokenizer().words(texts)
    )
    uppercase_score, reversed_score, tripled_score = (
        np.mean(original == variant) for variant in variants
    )
    assert uppercase_score == 1 and reversed_score < 0.1 and tripled_score < 0.1


def test_classes_match_all_pairs_alignment(spark):
    texts = [
        apply_random_edits(generate_text(group, 90), (group, n), n % 4)
        for group in range(4)
        for n in range(10)
    ]
    texts += [
        f"{generate_text('footer', 80)} {generate_text(('own', n), n + 4)}"
        for n in range(20)
    ]
    halves = generate_text("first", 50), generate_text("second", 50)
    texts += [
        " ".join(halves),
        " ".join(halves[::-1]),
        "ka " * 50,
        "ka " * 55,
        "ka " * 200,
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if are_similar(texts[a], texts[b])
    ]
    assert get_duplicate_classes(spark, texts) == find_connected_components(
        range(len(texts)), edges
    )


def test_finds_matches_beyond_first_member_of_large_bucket(spark, either_scale):
    method = OrderMinHash(sketches=1, kmers_per_sketch=1)
    texts = [
        f"{generate_text('footer', 100)} {generate_text(('own', n), 30)}"
        for n in range(6)
    ]
    texts += [apply_random_edits(texts[1 + n % 4], n, 1 + n % 3) for n in range(36)]
    del texts[1:3]
    sketches = method.sketch(WordTokenizer().words(texts))
    candidates = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if sketches[a] == sketches[b]
    ]
    edges = [(a, b) for a, b in candidates if are_similar(texts[a], texts[b])]
    assert len(candidates) > 3 * len(edges) > 60
    assert get_duplicate_classes(spark, texts, method) == find_connected_components(
        range(len(texts)), edges
    )


@pytest.fixture
def aligned(monkeypatch):
    """Record the number of distinct pairs aligned in each pass."""
    counts = []
    original_align = near_duplicates._aligned

    def align_spy(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_align(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", align_spy)
    return counts


def test_variants_near_threshold_get_exact_classes_with_few_alignments(
    spark, monkeypatch, aligned
):
    monkeypatch.setattr(near_duplicates, "FIRST_OUTSIDERS", 16)
    texts = [
        apply_random_edits(generate_text("absent original", 200), n, 3)
        for n in range(500)
    ]
    kmers = [set(word_shingles(text)) for text in texts]
    pairs = list(combinations(range(len(texts)), 2))
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(kmers[a] & kmers[b]) >= 4 * len(kmers[a] | kmers[b])
    ]
    assert 0.01 < len(edges) / len(pairs) < 0.2
    assert get_duplicate_classes(spark, texts) == find_connected_components(
        range(len(texts)), edges
    )
    assert sum(aligned) < 15 * len(texts)


def test_skewed_groups_need_few_alignments_per_document(spark, aligned):
    base_text = generate_text("base", 200)
    texts = [apply_random_edits(base_text, n, 2) for n in range(600)] + [
        base_text
    ] * 600
    texts += [
        f"{generate_text('footer', 100)} {generate_text(n, 25)}" for n in range(600)
    ]
    assert get_duplicate_classes(spark, texts) == {
        n: n if n >= 1200 else 0 for n in range(1800)
    }
    assert sum(aligned) < 5 * len(texts)


def test_handles_short_empty_and_very_long_texts(spark):
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        "?",
        "!",
        "?",
        "Ka, lo.",
        "ka lo",
        "ka",
        long_text,
        apply_random_edits(long_text, 1, 300),
        long_text[: len(long_text) // 2],
    ]
    assert list(dict(sorted(get_duplicate_classes(spark, texts).items())).values()) == [
        0,
        0,
        2,
        3,
        2,
        5,
        5,
        7,
        8,
        8,
        10,
    ]


def test_keeps_one_row_per_class_with_null_or_duplicate_keys(spark):
    a, b, c = (generate_text(seed, 80) for seed in "abc")
    rows = [
        (None, a),
        (7, apply_random_edits(a, 1, 1)),
        (None, b),
        (None, b),
        (7, c),
        (7, c),
        (8, c),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    assert_same_rows(deduplicated_df, [rows[1], (None, b), (7, c)])
