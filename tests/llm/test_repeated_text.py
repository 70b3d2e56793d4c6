import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm import anchors, repeated_text
from fraudlens.llm.burrows_wheeler import bounded_common_prefixes, sorted_rotations
from fraudlens.llm.queries import read_table, repeated_passages
from fraudlens.llm.repeated_text import remove_repeats
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support import as_tuples, assert_same_rows, get_data_folder, create_df


def brute_force_remove_repeats(
    texts, window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes, using a set of all previously seen windows."""
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                repeat_mask[start : start + window] = b"\1" * window
            seen.add(content[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(content, repeat_mask) if not is_repeat
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", repeat_mask)], kept_bytes)
        )
    return results


def removed(spark, texts, window: int):
    rows = remove_repeats(documents(spark, texts), window).orderBy("doc_id").collect()
    return [(list(map(tuple, row.removed)), bytes(row.kept_bytes)) for row in rows]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=12),
    st.integers(1, 6),
    st.integers(1, 40),
)
def test_bwt_common_prefixes_match_comparison_of_adjacent_rotations(
    pattern, repeats, limit
):
    content = bytes(pattern) * repeats + bytes(pattern[: limit % 3])
    block = np.frombuffer(content, np.uint8)
    order = sorted_rotations(block, limit)
    rotations = [(content * (limit + 1))[start : start + limit] for start in order]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert list(bounded_common_prefixes(block[order - 1], limit)) == [0, *expected, 0]


def test_repeats_require_full_window_and_do_not_cross_document_boundaries(spark):
    a = generate_text("a", 40).encode("ascii", "ignore").decode()
    b = generate_text("b", 60)
    texts = [
        f"<{a[:100]}>",
        f"[{a[:99]}]",
        f"({a[:100]})",
        a[:60],
        a[60:100],
        None,
        "",
        "x" * 100,
        "y" * 101,
    ]
    texts += [f"{b}|{b}", "é" * 300, f"{'ü' * 70}é", f"{'ü' * 70}è"]
    results = removed(spark, texts, 100)
    assert results == brute_force_remove_repeats(texts, 100)
    assert [spans for spans, _ in results[:9]] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [],
        [],
        [],
        [(1, 101)],
    ]


@pytest.mark.parametrize("window", [1, 7, 40])
def test_matches_brute_force_across_window_sizes(spark, window):
    texts = [apply_random_edits(generate_text(n % 3, 80), n, n) for n in range(9)]
    assert removed(spark, texts, window) == brute_force_remove_repeats(texts, window)


def test_frequent_passages_and_long_texts_are_split_without_missing_repeats(
    spark, monkeypatch, either_scale
):
    for module in (anchors, repeated_text):
        monkeypatch.setattr(module, "PIECE_WINDOWS", 300)
    monkeypatch.setattr(anchors, "SAMPLED_PIECES", 3)
    monkeypatch.setattr(repeated_text, "HOME_BYTES", 1500)
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 5000)
    anchor_lengths = []
    original_search = repeated_text._search

    def search_spy(chunks_df, anchoring):
        anchor_lengths.append(anchoring.anchor)
        return original_search(chunks_df, anchoring)

    monkeypatch.setattr(repeated_text, "_search", search_spy)
    texts = [
        f"{generate_text(n, 8)} {generate_text('passage', 12)} {generate_text(-n, 8)}"
        for n in range(1, 120)
    ]
    texts += [
        apply_random_edits(generate_text("base", 100), n, n % 3) for n in range(30)
    ] + ["ab" * 3000, generate_text("long", 900) * 2]
    assert removed(spark, texts, 30) == brute_force_remove_repeats(texts, 30)
    assert anchor_lengths[:3] == [12, 24, 30]


def test_handles_null_and_duplicate_keys(spark):
    text = generate_text("a", 40)
    rows = [(None, text), (5, text), (5, text), (6, f"{text}é"), (7, f"{text}è")]
    df = create_df(spark, rows, "doc_id int, text string")
    expected = [(None, ""), (5, text), (5, text), (6, "é"), (7, "\ufffd")]
    assert_same_rows(remove_repeats(df).select("doc_id", "kept_text"), expected)


def test_repeated_passages_matches_brute_force_on_sample_data(spark):
    data_dir = get_data_folder("sf0.001")
    doc_ids, texts = zip(
        *sorted(
            as_tuples(read_table(spark, data_dir, "documents").select("doc_id", "text"))
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, brute_force_remove_repeats(texts, 100)
        )
    ]
    assert_same_rows(repeated_passages(spark, data_dir), expected)
