"""Compare the approximate reports with exact results on the sample tables and edge-case rows."""

import numpy as np
import pytest

from fraudlens.plans.cleaning import KNOWN_TYPES_SQL
from fraudlens.plans.evaluation import USABLE_PREDICTIONS_SQL, approx_roc_auc
from fraudlens.plans.messages import DECODED_MESSAGES_SQL, approx_message_lag
from fraudlens.plans.profiling import approx_transaction_profile
from tests.support import connect_duckdb, pairwise_auc


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate: float, values: list, quantile: float) -> None:
    assert estimate in values
    assert np.mean(np.array(values) <= estimate) >= quantile - 0.001
    assert np.mean(np.array(values) < estimate) <= quantile + 0.001


def test_transaction_profile(spark, tables):
    exact_stats = connect_duckdb(tables).sql(f"""
        SELECT if(type IN {KNOWN_TYPES_SQL}, type, 'OTHER'), count(*), count(DISTINCT nameorig),
            count(DISTINCT namedest), list(amount) FILTER (isfinite(amount))
        FROM transactions GROUP BY 1 ORDER BY 1""")
    profile = sorted(approx_transaction_profile(spark, tables).collect())
    for row, (group, row_count, sender_count, receiver_count, amounts) in zip(
        profile, exact_stats.fetchall(), strict=True
    ):
        assert (row.type_group, row.row_count, row.amount_count) == (
            group,
            row_count,
            len(amounts),
        )
        assert (row.sender_count, row.receiver_count) == pytest.approx(
            (sender_count, receiver_count), rel=0.05, abs=2
        )
        for percentile in (50, 90, 99):
            assert_is_quantile(row[f"amount_p{percentile}"], amounts, percentile / 100)


def test_message_lag(spark, tables):
    exact_lags = connect_duckdb(tables).sql(
        f"""
        SELECT topic_partition, arrived_at::DATE, list(round(epoch_us(arrived_at) / 1000 - event_ts * 1000)::BIGINT)
        FROM {DECODED_MESSAGES_SQL} WHERE event_ts >= 0 AND event_ts < 4102444800 GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    report = sorted(approx_message_lag(spark, tables).collect())
    for row, (partition, date, lags) in zip(report, exact_lags.fetchall(), strict=True):
        assert (*row[:3], row.max_lag_ms) == (partition, date, len(lags), max(lags))
        for percentile in (50, 95, 99):
            assert_is_quantile(row[f"p{percentile}_lag_ms"], lags, percentile / 100)


def test_binned_auc_error_is_bounded_by_near_ties(spark, tables):
    predictions_by_run = connect_duckdb(tables).sql(
        f"SELECT run_id, list(is_fraud), list(probability) FROM {USABLE_PREDICTIONS_SQL} GROUP BY 1 ORDER BY 1"
    )
    report = sorted(approx_roc_auc(spark, tables).collect())
    for row, (run_id, *columns) in zip(
        report, predictions_by_run.fetchall(), strict=True
    ):
        labels, scores = map(np.array, columns)
        assert row[:3] == (run_id, (labels == 1).sum(), (labels == 0).sum())
        score_diffs = np.abs(scores[labels == 1, None] - scores[None, labels == 0])
        if score_diffs.size:
            near_tie_fraction = np.mean((score_diffs > 0) & (score_diffs <= 0.001))
            assert row.auc == pytest.approx(
                pairwise_auc(labels, scores), abs=near_tie_fraction / 2 + 1e-12
            )
        else:
            assert row.auc is None
