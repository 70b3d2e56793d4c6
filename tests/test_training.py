import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from fraudlens.jobs import validation
from fraudlens.jobs.training import (
    backtest,
    read_examples,
    search_forest_sizes,
    train_forest,
)
from fraudlens.operators.models import (
    ForestSize,
    TrainingDataError,
    fit_forest,
    repartition_for_training,
    score,
    num_training_partitions,
)
from fraudlens.operators.splits import in_holdout
from fraudlens.plans import forests
from fraudlens.plans.cleaning import CLEAN_TRANSACTIONS_SQL
from fraudlens.schemas import TRANSACTION_COLUMNS
from fraudlens.stores.registry import DEFAULT_MODEL, ModelRegistry, await_validation
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
    pairwise_auc,
    get_physical_plan,
    transaction,
    write_table,
)

SMALL_FOREST = ForestSize(num_trees=3, max_depth=3)
FINITE_MONEY_SQL = "isfinite(COLUMNS('amount|balance'))"


@pytest.fixture(scope="module")
def examples(data_dir):
    sql = f"FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE isfraud IN (0, 1) AND {FINITE_MONEY_SQL}"
    return connect_duckdb(data_dir).sql(sql).df()


@pytest.fixture(scope="module")
def holdout(spark, cleaned, forest):
    """Return the holdout set scored by the reloaded Production model."""
    return score(forest, read_examples(spark, cleaned).where(in_holdout())).toPandas()


def compute_confusion_counts(scored) -> tuple[int, ...]:
    cells = ((1, 1), (0, 1), (1, 0), (0, 0))
    return tuple(
        ((scored.isfraud == label) & (scored.prediction == prediction)).sum()
        for label, prediction in cells
    )


def stop(*arguments, **options):
    raise KeyboardInterrupt


def test_training_report_matches_saved_model_holdout_metrics(
    spark, data_dir, examples, holdout
):
    report = forests.train_and_register_forest(spark, data_dir).first()
    assert report[:5] == (
        1,
        "Production",
        len(examples),
        len(examples) - len(holdout),
        len(holdout),
    )
    assert (report.tp, report.fp, report.fn, report.tn) == compute_confusion_counts(
        holdout
    )
    assert (
        report.accuracy
        == report.weighted_recall
        == pytest.approx((holdout.isfraud == holdout.prediction).mean())
    )
    assert report.auc == pytest.approx(
        pairwise_auc(holdout.isfraud, holdout.probability)
    )
    assert report.auc >= 0.85


def test_fit_forest_is_independent_of_input_partitioning(spark, cleaned):
    df = read_examples(spark, cleaned)
    first, second = (
        fit_forest(input_df, SMALL_FOREST)
        for input_df in (df.coalesce(1), df.repartition(7, "namedest"))
    )
    assert_same_rows(score(first, df), score(second, df))


def test_training_repartition_shuffles_once_and_scales_with_row_count(spark, cleaned):
    plan = get_physical_plan(
        repartition_for_training(
            read_examples(spark, cleaned), "isfraud", row_count=10_000_000
        )
    )
    assert plan.count("Exchange") == 1 and ", 100), REPARTITION_BY_NUM" in plan
    assert [num_training_partitions(10**power) for power in (3, 9, 10, 12)] == [
        8,
        10_000,
        20_000,
        200_000,
    ]


def test_forest_trained_without_fraud_scores_unseen_types(spark):
    model = fit_forest(
        create_df(spark, [transaction(step=step) for step in range(9)], "transactions"),
        SMALL_FOREST,
    )
    unseen_df = create_df(
        spark, [transaction(type="WIRE"), transaction(type=None)], "transactions"
    )
    assert_same_rows(
        score(model, unseen_df).select("probability", "prediction"), [(0.0, 0)] * 2
    )


def test_training_rejects_too_few_rows(spark, cleaned, tmp_path):
    with pytest.raises(TrainingDataError, match="at least 100 usable rows, but has 99"):
        train_forest(spark, cleaned, str(tmp_path), row_cap=99)


def test_retrain_interrupted_twice_registers_one_version(
    spark, cleaned, tmp_path, monkeypatch
):
    registry = ModelRegistry(spark, str(tmp_path))
    for target, attr, expected_versions in (
        (ModelRegistry, "register", []),
        (validation, "validate", [(1, "None")]),
    ):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(target, attr, stop)
            validation.retrain(
                spark, cleaned, registry.path, "monday", size=SMALL_FOREST
            )
        assert_same_rows(
            registry.versions().select("version", "stage"), expected_versions
        )

    validation.retrain(spark, cleaned, registry.path, "monday", size=SMALL_FOREST)
    assert_same_rows(
        registry.versions().select("version", "stage"), [(1, "Production")]
    )
    assert (
        registry.run_log.read()
        .where("name IN ('auc', 'accuracy', 'precision', 'recall', 'f1')")
        .count()
        == 5
    )


def test_validation_evaluates_challenger_on_training_holdout(spark, data_dir, holdout):
    report = forests.validate_challenger(spark, data_dir).first()
    tp, fp, fn, tn = compute_confusion_counts(holdout)
    wins = report.only_challenger_right
    losses = report.only_champion_right
    assert (report.rows_test, report.both_right + wins, report.both_wrong + losses) == (
        len(holdout),
        tp + tn,
        fp + fn,
    )
    assert report.challenger_recall == tp / (tp + fn) >= 0.5
    assert report.statistic == pytest.approx(
        (abs(wins - losses) - 1) ** 2 / (wins + losses)
    )
    assert report.p_value == pytest.approx(math.erfc(math.sqrt(report.statistic / 2)))
    assert (
        0
        < report.ci_low
        < report.challenger_recall - report.champion_recall
        < report.ci_high
    )
    assert (report.decision, report.production_version) == ("promote", 2)


def test_challenger_no_better_than_champion_is_archived(
    spark, cleaned, tmp_path, holdout
):
    registry = ModelRegistry(spark, str(tmp_path))
    champion = train_forest(spark, cleaned, registry.path, SMALL_FOREST)
    registry.register(
        replace(champion, run_id=0, version=2), champion.artifact, await_validation
    )
    result = validation.validate(spark, cleaned, registry.path)
    assert (
        result.decision,
        result.measures["p_value"],
        result.measures["diff_recall"],
    ) == ("archive", 1.0, 0.0)
    assert_same_rows(
        registry.versions().select("version", "stage"),
        [(1, "Production"), (2, "Archived")],
    )

    pairs_df = spark.read.csv(
        registry.run_log.read().where("name = 'pairs'").first().text_value, header=True
    )
    assert (pairs_df.columns, pairs_df.count()) == (
        ["y_true", "champion_class", "challenger_class"],
        len(holdout),
    )


def test_registry_persists_across_retraining_cycles(spark, tmp_path):
    # Synthetic data: cycle 1 has too few rows, cycle 2 has no fraud, and only cycle 3 trains on the fraud pattern.
    rows = [transaction(step=step) for step in range(200, 900)]
    rows += [
        transaction(step=step, amount=100.0, newbalanceorig=0.0, isfraud=1)
        for step in range(500, 700)
    ]
    write_table(tmp_path, "transactions", rows)
    skipped, first, second = forests.retrain_and_validate(
        spark, str(tmp_path)
    ).collect()
    assert skipped == (1, 41, None, None, None, None, "skip", None)
    assert first == (2, 281, None, 0.0, None, None, "promote", 2)
    assert second == (3, 900, 0.0, 1.0, pytest.approx(0, abs=1e-6), 1.0, "promote", 3)


def test_backtest_evaluates_each_model_on_period_after_cutoff(
    spark, data_dir, examples
):
    weeks = forests.rolling_retrain_backtest(spark, data_dir).collect()
    for week, (cutoff, end_step) in zip(
        weeks, [(168, 336), (336, 504), (504, math.inf)], strict=True
    ):
        test_set = examples[(examples.step > cutoff) & (examples.step <= end_step)]
        assert week[:4] == (
            cutoff,
            (examples.step <= cutoff).sum(),
            len(test_set),
            test_set.isfraud.sum(),
        )
        assert (week.tp + week.fn, week.fp + week.tn) == (
            week.frauds_test,
            week.rows_test - week.frauds_test,
        )
        assert week.recall == week.tp / week.frauds_test and week.auc >= 0.85


def test_backtest_cutoff_with_too_few_rows_has_null_metrics(spark, tmp_path):
    source = write_table(
        tmp_path, "transactions", [transaction(step=1), transaction(step=2, isfraud=1)]
    )
    assert_same_rows(backtest(spark, source, cuts=[1]), [(1, 1, 1, 1, *[None] * 6)])


def test_grid_search_flags_trial_with_best_recall(spark, data_dir, holdout):
    trials = forests.forest_size_search(spark, data_dir).collect()
    assert [trial[:2] for trial in trials] == [(30, 4), (30, 8), (50, 4), (50, 8)]
    assert (trials[-1].tp, trials[-1].fp) == compute_confusion_counts(holdout)[:2]
    ranked = sorted(
        trials,
        key=lambda trial: (-trial.recall, trial.fp, trial.num_trees, trial.max_depth),
    )
    assert [trial.is_best for trial in ranked] == [True, False, False, False]
    assert all(
        trial.auc >= 0.85 and trial.rows_test == len(holdout) for trial in trials
    )


def test_grid_search_logs_every_trial_and_saves_best_model(spark, cleaned, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    best = (
        search_forest_sizes(
            spark, cleaned, registry.path, [ForestSize(1, 1), SMALL_FOREST]
        )
        .where("is_best")
        .first()
    )
    assert registry.run_log.read().where("name = 'fraud_recall'").count() == 2
    assert (
        registry.load(registry.resolve(DEFAULT_MODEL, "None")).stages[-1].getNumTrees
        == best.num_trees
    )


def test_batch_scoring_covers_every_raw_row_with_finite_values(spark, data_dir):
    scored_df = forests.batch_score_transactions(spark, data_dir)
    scorable_sql = f"FROM transactions WHERE step IS NOT NULL AND {FINITE_MONEY_SQL}"
    assert_matches_sql(
        scored_df.select(*TRANSACTION_COLUMNS), connect_duckdb(data_dir), scorable_sql
    )
    labelled = scored_df.where(col("isfraud").isin(0, 1)).toPandas()
    assert list(labelled.prediction) == list(labelled.probability > 0.5) and set(
        labelled.model_version
    ) == {1}
    assert pairwise_auc(labelled.isfraud, labelled.probability) >= 0.9
