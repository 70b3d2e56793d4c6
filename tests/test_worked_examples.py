"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from fraudlens.operators.splits import in_holdout
from fraudlens.plans import (
    features,
    heuristics,
    monitoring,
    profiling,
    registry,
    serving,
)
from fraudlens.schemas import MONEY_COLUMNS, TRANSACTION_COLUMNS
from tests.support import (
    INF,
    NAN,
    as_tuples,
    assert_same_rows,
    create_df,
    transaction,
    write_table,
)
from tests.test_alerts import make_full_utilisation_samples, tick

NOON = datetime(2024, 3, 30, 12)
# Run 1 has two batches, the first polled twice. Run 2 has no backlog, and run 3 processes nothing.
PROGRESS_ROWS = [
    (1, 100, NOON, 0, 0.0, 0.0, 1.0, 0),
    (1, 100, NOON + timedelta(seconds=5), 0, 100.0, 80.0, 1.0, 500),
    (1, 100, NOON + timedelta(seconds=10), 1, 20.0, NAN, 1.0, None),
    (2, 100, NOON, 0, 100.0, 200.0, 1.0, 7),
    (3, 400, NOON, 0, 400.0, None, 1.0, 9),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, table, rows):
        write_table(tmp_path, table, rows)
        return as_tuples(query(spark, str(tmp_path)))

    return run_query


def test_cumulative_fraud_losses_reset_each_month(run):
    legitimate = [
        transaction(step=step, nameorig=f"C{n}")
        for step in (24, 25, 721)
        for n in range(49)
    ]
    fraudulent = [
        transaction(step=step, amount=300_000.0, isfraud=1)
        for step in (1, 1, 48, 744, 745)
    ]
    assert_same_rows(
        run(profiling.daily_fraud_losses, "transactions", legitimate + fraudulent),
        [
            (1, 50, 1, 0.02, 300_000.0, 300_000.0, True),
            (2, 50, 1, 0.02, 300_000.0, 600_000.0, False),
            (31, 50, 1, 0.02, 300_000.0, 300_000.0, True),
            (32, 1, 1, 1.0, 300_000.0, 600_000.0, False),
        ],
    )


def test_feature_correlations_use_only_training_rows(spark, run):
    numeric_cols = ["step", *MONEY_COLUMNS, "isfraud"]
    values = np.random.default_rng(1).integers(0, [99] * 6 + [2], size=(60, 7)).tolist()
    df = create_df(
        spark,
        [transaction(nameorig="M1", **dict(zip(numeric_cols, row))) for row in values],
        "transactions",
    )
    train = as_tuples(df.filter(~in_holdout()))
    holdout = as_tuples(df.filter(in_holdout()))
    matrix = np.corrcoef(
        [
            [row[TRANSACTION_COLUMNS.index(name)] for row in train]
            for name in numeric_cols
        ]
    )
    expected = [
        (numeric_cols[i], numeric_cols[j], float(matrix[i, j]))
        for i, j in zip(*np.triu_indices(7, 1))
    ]
    assert len(holdout) > 5
    for test_rows in (holdout, holdout[:1]):
        invalid = [
            transaction(isfraud=None),
            transaction(oldbalancedest=INF),
            transaction(amount=-1.0),
        ]
        assert_same_rows(
            run(
                profiling.feature_correlations,
                "transactions",
                train + test_rows + invalid,
            ),
            expected,
        )
    assert run(profiling.feature_correlations, "transactions", []) == []


def test_promotion_requires_strictly_higher_recall(run):
    recalls = [[0.5], [0.5], [0.9, 0.4], [0.75], [NAN]]
    rows = [
        (
            n,
            "m",
            n,
            "None",
            NOON,
            None,
            [{"name": "recall", "value": value} for value in logged_values],
        )
        for n, logged_values in enumerate(recalls, start=1)
    ]
    assert_same_rows(
        run(registry.promotion_history, "model_versions", rows),
        [
            ("m", 1, 0.5, None, None, True, "Archived"),
            ("m", 2, 0.5, 1, 0.5, False, "Archived"),
            ("m", 3, 0.4, 1, 0.5, False, "Archived"),
            ("m", 4, 0.75, 1, 0.5, True, "Production"),
            ("m", 5, 0.0, 4, 0.75, False, "Archived"),
        ],
    )


def test_closing_balances_clamp_to_zero_and_round_half_even(run):
    rows = [
        transaction(step=1, amount=0.125, oldbalanceorg=1.0, oldbalancedest=2.0),
        transaction(
            step=2, type="CASH_IN", amount=0.125, oldbalanceorg=1.0, oldbalancedest=0.0
        ),
        transaction(
            step=3, type=None, amount=5.0, oldbalanceorg=1.0, oldbalancedest=NAN
        ),
    ]
    balances = [
        (row[0], *row[-2:])
        for row in run(heuristics.derive_closing_balances, "transactions", rows)
    ]
    assert_same_rows(balances, [(1, 0.88, 2.12), (2, 1.125, 0.0), (3, 0.0, None)])


def test_risk_scores_have_zero_minimum_and_two_percent_mean(run):
    rows = [
        (1, 100.0, 6, 1.0, 1),
        (2, 40.0, 7, 0.5, None),
        (3, 0.0, 23, 0.5, 0),
        (4, 1000.0, 1, NAN, 0),
    ]
    expected = [(1, 1.0, 0.048), (2, 0.4, 0.012), (3, 0.2, 0.0)]
    assert_same_rows(
        run(heuristics.payment_risk_score, "labelled_payments", rows), expected
    )


def test_throughput_summary_uses_latest_poll_per_batch(run):
    assert_same_rows(
        run(monitoring.throughput_summary, "stream_progress", PROGRESS_ROWS * 2),
        [
            (1, 2, 60.0, 40.0, 100.0, 80.0, 500, True, 50.0),
            (2, 1, 100.0, 200.0, 100.0, 200.0, 7, False, None),
            (3, 1, 400.0, 0.0, 400.0, 0.0, 9, True, None),
        ],
    )


def test_max_sustainable_load_is_based_on_average_throughput(run):
    expected = [(100, 2, 1, 80.0, 120.0, True), (400, 1, 1, 400.0, 0.0, False)]
    assert_same_rows(
        run(monitoring.backlog_by_offered_load, "stream_progress", PROGRESS_ROWS),
        expected,
    )


def test_load_test_duration_spans_first_to_last_interval(run):
    calls = [(1, "ok"), (4.9, "ok"), (5, "ok"), (6, None), (19, "dropped")]
    rows = [
        (n, 7, NOON + timedelta(seconds=sec), "features", None, outcome)
        for n, (sec, outcome) in enumerate(calls)
    ]
    assert_same_rows(
        run(serving.load_test_summary, "scoring_requests", rows * 2),
        [(7, 3, 1, 1, 20, 0.2, 0.4)],
    )


def test_alert_digest_groups_by_firing_period(run):
    west = [(row[0], "west", *row[2:]) for row in make_full_utilisation_samples(5, 20)]
    samples = (
        make_full_utilisation_samples(0, 10)
        + make_full_utilisation_samples(6, 16, "fraud-api-2")
        + make_full_utilisation_samples(0, 9, "fraud-api-3")
        + west
    )
    assert_same_rows(
        run(monitoring.alert_digest, "metric_samples", samples),
        [
            (tick(6), "pod_high_cpu", "warning", 2, tick(10), ["east", "west"]),
            (tick(16), "pod_high_cpu", "warning", 1, tick(16), ["east"]),
        ],
    )


def test_receiver_point_in_time_features_use_latest_prior_hour_within_two_days(run):
    rows = [transaction(step=step) for step in (1, 49, 98)] + [
        transaction(step=1, nameorig="M2", amount=5.0)
    ]
    rows.append(transaction(step=2, namedest="M9"))
    actual = [
        (row[0], *row[-3:])
        for row in run(features.receiver_point_in_time_features, "transactions", rows)
    ]
    assert_same_rows(
        actual,
        [(49, 1, 2, 15.0), *((step, None, None, None) for step in (1, 1, 2, 98))],
    )


def test_quartiles_are_discrete_and_values_on_iqr_bounds_are_not_outliers(run):
    amounts = [13.0, 20.0, 20.0, 21.0, 22.0, 23.0, 24.0, 30.0, 31.0, INF]
    rows = [
        transaction(step=n, nameorig="M1", amount=amount, isfraud=int(n > 6))
        for n, amount in enumerate(amounts)
    ]
    (report,) = (
        row
        for row in run(profiling.outlier_report, "transactions", rows * 2)
        if row[1] == "amount"
    )
    assert report == ("PAYMENT", "amount", 9, 2, 20.0, 22.0, 24.0, 14.0, 30.0, 1, 1, 1)
