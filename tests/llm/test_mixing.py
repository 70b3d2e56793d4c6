import random
import re
from collections import Counter
from itertools import cycle

import pytest

from fraudlens.llm.mixing import (
    Mixture,
    mix_sources,
    named_weights,
    plan_mix,
    prose_quality,
    word_count,
)
from fraudlens.llm.queries import read_table, source_mix, training_mixture
from tests.llm.corpus import documents, generate_text
from tests.support import NAN, as_tuples, assert_same_rows, create_df

ROW_SCHEMA = "doc_id bigint, source string, words bigint, merit double"


def compute_expected_targets(sizes: dict) -> dict:
    """Compute the training mixture's source targets, redistributing the excess until none exceeds its cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = {
            name: 2 * sizes[name]
            for name, target in targets.items()
            if target > 2 * sizes[name]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def assert_meets_targets(rows) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 2
        assert 0 <= row.copies - row.target // max(row.source_size, 1) <= 1
    for name, target in targets.items():
        assert (
            abs(sampled_sizes[name] - target)
            <= max(row.size for row in rows if row.source == name) / 2 + 1e-6
        )


def test_sources_meet_capped_targets_with_full_epochs_plus_sample(spark, either_scale):
    rng = random.Random(3)
    counts = {
        "b": 300,
        "a": 5,
        "Z": 40,
        "é": 90,
        "😀": 20,
        "\uffff": 60,
        None: 70,
        "": 30,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (n, name, rng.randint(0, 200), rng.random()) for n, name in enumerate(sources)
    ]
    rows += [(None, "copies", 50, None)] * 200 + [
        (900, "empty", None, NAN),
        (901, "empty", -4, -1.0),
    ]
    planned = plan_mix(
        create_df(spark, rows, ROW_SCHEMA), training_mixture("words", "merit")
    ).collect()
    assert_same_rows([row[:4] for row in planned], rows)
    assert_meets_targets(planned)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    rows = [(n, str(n // 2), 10, 3.0 if n % 2 else 1.0) for n in range(4000)]
    mixed_df = mix_sources(
        create_df(spark, rows, ROW_SCHEMA),
        Mixture(named_weights({}, default=1), "words", "merit", 0.5),
    )
    counts_by_quality = Counter(quality for *_, quality in as_tuples(mixed_df))
    assert counts_by_quality.total() == 2000
    assert counts_by_quality[3.0] / 2000 == pytest.approx(0.75, abs=0.03)


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark):
    rows = [(n, "abc"[n % 3], 10, 1.0) for n in range(60)]
    mixture = Mixture(named_weights({"a": 5, "b": 1}), "words", "merit")
    planned = plan_mix(create_df(spark, rows, ROW_SCHEMA), mixture).collect()
    mixed = as_tuples(
        mix_sources(create_df(spark, rows[::-1], ROW_SCHEMA).repartition(3), mixture)
    )
    assert_same_rows(mixed, [row[:4] for row in planned for _ in range(row.copies)])
    assert Counter(source for _, source, *_ in mixed) == {"a": 50, "b": 10}


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        " a  b\tc\vd ",
        "a\u00a0b\u2003c\x1cd",
        "x " * 300_000,
    ]
    counts_df = documents(spark, texts).orderBy("doc_id").select(word_count())
    assert [count for (count,) in as_tuples(counts_df)] == [0, 0, 0, 4, 1, 300_000]


def test_prose_scores_higher_than_low_quality_text(spark):
    texts = [
        generate_text(1, 200),
        generate_text(1, 200).replace(" ", "$$$ "),
        "ka " * 200,
        "",
        None,
    ]
    good, *poor = (
        score
        for (score,) in as_tuples(
            documents(spark, texts).orderBy("doc_id").select(prose_quality())
        )
    )
    assert 1 >= good > 1.5 * max(poor) and poor[2:] == [0, 0]


def test_source_mix_meets_targets_on_sample_data(spark, data_dir):
    rows = (
        source_mix(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.size == len(re.findall(r"[^\x20\x09-\x0D]+", row.text)) for row in rows
    )
    assert_meets_targets(rows)
