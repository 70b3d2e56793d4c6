from collections import Counter

import numpy as np
import pytest

from fraudlens.jobs.balancing import (
    STRATEGIES,
    compare_strategies,
    oversample_table,
    undersample_table,
)
from fraudlens.jobs.baseline import BASELINE_MODEL, NumericTable
from fraudlens.operators import neighbours
from fraudlens.operators.balancing import synthetic_positives, with_undersampling
from fraudlens.operators.models import TrainingDataError
from fraudlens.schemas import PAYMENT_FEATURES
from fraudlens.sources.tables import table_path
from fraudlens.stores.registry import ModelRegistry
from tests.support import NAN, as_tuples, assert_same_rows, create_df, write_table

RNG = np.random.default_rng(8)
FEATURES = np.column_stack(
    [RNG.gamma(2, 50, 1000), RNG.integers(24, size=1000), RNG.random(1000)]
)
# The row index is the transaction ID, and the first 120 rows are labelled as fraud.
PAYMENTS = [
    (key, amount, int(hour), risk, int(key < 120))
    for key, (amount, hour, risk) in enumerate(FEATURES)
]


@pytest.fixture
def table(spark, tmp_path):
    invalid_rows = [(-1, NAN, 1, 0.5, 1), (-2, 1.0, 1, 0.5, None)]
    return NumericTable(
        write_table(tmp_path, "labelled_payments", PAYMENTS + invalid_rows)
    )


@pytest.mark.parametrize(
    ("rows", "per_cell"), [(700, 40), (700, 20_000), (30, 2), (3, 1)]
)
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, rows, per_cell):
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", per_cell)
    monkeypatch.setattr(neighbours, "POINTS_PER_LEAF", 8)
    rng = np.random.default_rng(rows)
    points = np.column_stack(
        [rng.lognormal(0, 2, rows), rng.integers(3, size=rows), rng.random(rows)]
    ).round(1)
    points[: rows // 3] = points[0]
    points_df = create_df(
        spark, list(enumerate(points.tolist())), "id bigint, point array<double>"
    )
    results = neighbours.nearest_neighbours(points_df, 5).collect()
    assert len(results) == rows
    for row in results:
        distances = np.linalg.norm(points - points[row.id], axis=1)
        neighbour_ids = [neighbour.id for neighbour in row.neighbours]
        assert len({row.id, *neighbour_ids}) == len(neighbour_ids) + 1
        assert [neighbour.distance for neighbour in row.neighbours] == pytest.approx(
            sorted(distances)[1:6]
        )
        assert [neighbour.distance for neighbour in row.neighbours] == pytest.approx(
            distances[neighbour_ids]
        )


def test_undersampling_keeps_minority_class_and_samples_majority_uniformly(
    spark, table, tmp_path
):
    flagged_df = undersample_table(spark, table, str(tmp_path / "balanced"))
    sampled_rows = [row[:-1] for row in as_tuples(flagged_df) if row[-1]]
    assert flagged_df.count() == len(PAYMENTS) and Counter(
        row[-1] for row in sampled_rows
    ) == {0: 120, 1: 120}
    assert np.mean([row[0] for row in sampled_rows if not row[-1]]) == pytest.approx(
        560, abs=70
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "balanced")), sampled_rows)

    reordered_df = create_df(spark, PAYMENTS[::-1], "labelled_payments").repartition(3)
    assert_same_rows(
        with_undersampling(reordered_df, "is_fraud", "transaction_id"), flagged_df
    )
    assert (
        with_undersampling(
            reordered_df.filter("is_fraud = 0"), "is_fraud", "transaction_id"
        )
        .filter("is_kept")
        .isEmpty()
    )


def test_smote_interpolates_between_fraud_and_one_of_five_nearest_neighbours(
    spark, table, tmp_path
):
    synthetic_rows = oversample_table(
        spark, table, str(tmp_path / "balanced")
    ).collect()
    assert sorted(row[:2] for row in synthetic_rows) == [
        (base, copy) for base in range(120) for copy in range(1, 7)
    ]
    scaled_features = FEATURES[:120] / FEATURES.std(axis=0)
    rank_counts = Counter()
    for row in synthetic_rows:
        distances = np.linalg.norm(
            scaled_features - scaled_features[row.base_id], axis=1
        )
        rank_counts[list(np.argsort(distances)).index(row.neighbour_id)] += 1
        base, neighbour = FEATURES[[row.base_id, row.neighbour_id]]
        assert row.radius == pytest.approx(np.sort(distances)[5])
        assert row[-3:] == pytest.approx(base + row.fraction * (neighbour - base))
    assert set(rank_counts) == {1, 2, 3, 4, 5} and min(rank_counts.values()) > 100
    assert sorted(row.fraction for row in synthetic_rows) == pytest.approx(
        np.linspace(0, 1, 720), abs=0.07
    )

    class_counts_df = (
        spark.read.parquet(str(tmp_path / "balanced"))
        .groupBy("is_fraud", "is_synthetic")
        .count()
    )
    assert_same_rows(
        class_counts_df, [(0, False, 880), (1, False, 120), (1, True, 720)]
    )


@pytest.mark.parametrize(
    "rows",
    [[], PAYMENTS[119:], PAYMENTS[:359]],
    ids=["no rows", "one fraud", "few others"],
)
def test_smote_generates_no_rows_when_either_class_is_too_small(spark, rows):
    payments_df = create_df(spark, rows, "labelled_payments")
    assert (
        synthetic_positives(
            payments_df, PAYMENT_FEATURES, "is_fraud", "transaction_id"
        ).collect()
        == []
    )


def test_every_balancing_strategy_improves_recall(spark, data_dir, tmp_path):
    payments = NumericTable(table_path(data_dir, "labelled_payments"))
    results = compare_strategies(spark, payments, str(tmp_path)).collect()
    unbalanced, weighted, undersampled, oversampled = results
    assert [row.strategy for row in results] == list(STRATEGIES)
    positives = unbalanced.frauds_fit
    negatives = unbalanced.rows_fit - unbalanced.frauds_fit
    assert weighted[1:3] == unbalanced[1:3] and undersampled[1:3] == (
        2 * positives,
        positives,
    )
    assert oversampled[1:3] == (
        negatives + negatives // positives * positives,
        negatives // positives * positives,
    )
    assert all(
        row.auc >= 0.7 and row.recall == row.tp / unbalanced.frauds_test
        for row in results
    )
    assert unbalanced.recall < 0.5 <= min(row.recall for row in results[1:])

    (best,) = (row for row in results if row.is_best)
    assert best == min(results, key=lambda row: (-row.recall, row.fp))
    registry = ModelRegistry(spark, str(tmp_path))
    assert (
        registry.resolve(BASELINE_MODEL, version=1).params["strategy"] == best.strategy
    )
    assert registry.run_log.read().select("run_id").distinct().count() == 4


def test_compare_strategies_requires_both_classes(spark, tmp_path):
    non_fraud_table = NumericTable(
        write_table(tmp_path, "labelled_payments", PAYMENTS[120:])
    )
    with pytest.raises(TrainingDataError, match="both classes"):
        compare_strategies(spark, non_fraud_table, str(tmp_path / "registry"))
