"""Model fits that each saturate the cluster must not cache data concurrently or cache more than they need."""

import pytest

from fraudlens.jobs import training, tuning
from fraudlens.operators import models
from fraudlens.operators.models import ForestSize
from tests.support import as_tuples, create_df, transaction, write_table

FOREST_SIZES = [ForestSize(2, 2), ForestSize(3, 3)]


def payments() -> list[tuple]:
    """Return one synthetic payment per step, with every third labelled as fraud."""
    return [
        transaction(step=step, oldbalancedest=step % 6 / 2, isfraud=int(step % 3 == 0))
        for step in range(1, 401)
    ]


@pytest.fixture
def fits_at_once(monkeypatch):
    """Treat every fit as large and record the number of concurrent tree fits each time one starts."""
    active_fits = []
    concurrency_counts = []
    original_fit_trees = models._fit_trees

    def fit_and_record_concurrency(*args):
        active_fits.append(args)
        concurrency_counts.append(len(active_fits))
        model = original_fit_trees(*args)
        active_fits.pop()
        return model

    monkeypatch.setattr(models, "BUSY_ROWS_PER_CORE", 0, raising=False)
    monkeypatch.setattr(models, "_fit_trees", fit_and_record_concurrency)
    return concurrency_counts


def test_size_search_fits_large_forests_sequentially(
    spark, cleaned, tmp_path, fits_at_once
):
    trials = training.search_forest_sizes(
        spark, cleaned, str(tmp_path), FOREST_SIZES
    ).collect()
    assert [trial[:2] for trial in trials] == [(2, 2), (3, 3)]
    assert fits_at_once == [1, 1]


def test_low_memory_disables_node_id_cache_without_changing_scores(spark, monkeypatch):
    df = create_df(spark, payments(), "transactions")
    baseline_model = models.fit_forest(df, FOREST_SIZES[1])
    monkeypatch.setattr(models, "cache_memory", lambda session: 10_000, raising=False)
    low_memory_model = models.fit_forest(df, FOREST_SIZES[1])
    assert [
        model.stages[-1].getCacheNodeIds()
        for model in (baseline_model, low_memory_model)
    ] == [True, False]
    assert sorted(as_tuples(models.score(low_memory_model, df))) == sorted(
        as_tuples(models.score(baseline_model, df))
    )


def test_model_families_are_fitted_sequentially_when_memory_is_low(
    spark, tmp_path, monkeypatch, fits_at_once
):
    source_path = write_table(tmp_path, "transactions", payments())
    baseline_results = tuning.compare_families(
        spark, source_path, str(tmp_path / "roomy")
    ).collect()
    fits_at_once.clear()
    # Enough cache memory for any one model family, but not for all three.
    monkeypatch.setattr(models, "cache_memory", lambda session: 250_000)
    assert (
        tuning.compare_families(spark, source_path, str(tmp_path / "tight")).collect()
        == baseline_results
    )
    assert fits_at_once == [1, 1]


def test_backtest_folds_are_fitted_sequentially_when_memory_is_low(
    spark, tmp_path, monkeypatch, fits_at_once
):
    source_path = write_table(tmp_path, "transactions", payments())
    baseline_results = training.backtest(
        spark, source_path, [300, 200], FOREST_SIZES[1]
    ).collect()
    assert [fold[:4] for fold in baseline_results] == [
        (200, 200, 100, 34),
        (300, 300, 100, 33),
    ]
    fits_at_once.clear()
    # Enough cache memory for either forest, but not for both.
    monkeypatch.setattr(models, "cache_memory", lambda session: 60_000)
    assert (
        training.backtest(spark, source_path, [300, 200], FOREST_SIZES[1]).collect()
        == baseline_results
    )
    assert fits_at_once == [1, 1]


def test_backtest_keeps_duplicate_cutoffs_and_accepts_empty_list(spark, tmp_path):
    source_path = write_table(
        tmp_path, "transactions", [*payments(), transaction(step=None)]
    )
    folds = training.backtest(spark, source_path, [9, 0, 9]).collect()
    assert [fold[:4] for fold in folds] == [
        (0, 0, 9, 3),
        (9, 9, 0, 0),
        (9, 9, 391, 130),
    ]
    assert training.backtest(spark, source_path, []).collect() == []
