import json
from datetime import datetime

import numpy as np
import pytest

from fraudlens.jobs.baseline import NumericTable, evaluate_baseline, train_baseline
from fraudlens.operators.models import TrainingDataError
from fraudlens.plans import baseline
from fraudlens.sources.tables import table_path
from tests.support import INF, NAN, pairwise_auc, write_table

# Sample request bodies mapped to their expected feature vectors; None means the request is rejected.
BODIES = {
    json.dumps({"features": [400.0, 3, 0.9]}): [400.0, 3, 0.9],
    json.dumps({"features": ["12.5", "-1", 1e-2], "extra": 1}): [12.5, -1, 0.01],
    **{
        json.dumps({"features": [1, 2, invalid]}): None
        for invalid in (None, True, NAN, INF, "x", "NaN", " 1", [3], {})
    },
    **{
        json.dumps({"features": invalid}): None
        for invalid in (None, [], [1, 2], [1, 2, 3, 4], "[1, 2, 3]", 7)
    },
    **dict.fromkeys(
        [None, "", "[1, 2, 3]", '{"features": [1, 2', '{"features": [1, 2, 1e999]}']
    ),
}


@pytest.fixture(scope="module")
def payments():
    """Generate payment features and labels. The row index is the transaction ID."""
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [rng.gamma(2, 50, 400), rng.integers(24, size=400), rng.random(400)]
    )
    return features, (rng.logistic(size=400) < features @ [0.01, -0.05, 3] - 4).astype(
        int
    )


@pytest.fixture(scope="module")
def tables(spark, payments, tmp_path_factory):
    folder = tmp_path_factory.mktemp("payments")
    rows = [
        (key, amount, int(hour), risk, label)
        for key, ((amount, hour, risk), label) in enumerate(zip(*payments))
    ]
    invalid_rows = [
        (-1, NAN, 1, 0.5, 1),
        (-2, 1.0, None, 0.5, 1),
        (-3, 1.0, 1, INF, 0),
        (-4, 1.0, 1, 0.5, 2),
    ]
    write_table(folder, "labelled_payments", rows + invalid_rows)
    requests = [
        (request_id, 1, datetime(2024, 3, 30), "features", body, None)
        for request_id, body in enumerate(BODIES)
    ]
    write_table(folder, "scoring_requests", requests * 2)
    return str(folder)


@pytest.fixture(scope="module")
def scored(spark, tables):
    return (
        baseline.train_logistic_baseline(spark, tables)
        .orderBy("transaction_id")
        .toPandas()
    )


def fit_reference_model(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the baseline's objective with Newton's method; return scales and coefficients, intercept last."""
    scales = np.append(features.std(axis=0), 1)
    x = np.column_stack([features, np.ones(len(labels))]) / scales
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0, 1.0, 1.0, 0.0])
    coefficients = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (p - labels)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + penalty, gradient
        )
    return scales, coefficients


def predict_probabilities(
    features, scales: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    return 1 / (
        1
        + np.exp(
            -(np.array(features) @ (coefficients / scales)[:-1] + coefficients[-1])
        )
    )


def test_coefficients_match_reference_model(spark, tables, payments):
    terms_pdf = baseline.logistic_coefficients(spark, tables).toPandas()
    scales, coefficients = fit_reference_model(*payments)
    assert list(terms_pdf.term) == ["amount", "hour", "country_risk", "intercept"]
    assert list(terms_pdf.feature_scale) == pytest.approx(scales, rel=1e-12)
    assert list(terms_pdf.coefficient) == pytest.approx(coefficients, abs=1e-6)


def test_model_is_fitted_on_train_split_only(scored, payments):
    features, labels = payments
    is_train = (scored.split == "train").to_numpy()
    assert list(np.bincount(labels[~is_train])) == list(
        np.floor(np.bincount(labels) / 4 + 0.5)
    )
    expected = predict_probabilities(
        features, *fit_reference_model(features[is_train], labels[is_train])
    )
    assert list(scored.probability) == pytest.approx(expected, abs=1e-5)
    assert list(scored.prediction) == list(scored.probability > 0.5)


def test_saved_model_metrics_match_fitted_model(spark, tables, scored):
    report = baseline.evaluate_saved_baseline(spark, tables).first()
    counts = scored.groupby(["is_fraud", "prediction"]).size()
    assert report[:6] == (
        400,
        scored.is_fraud.sum(),
        counts[1, 1],
        counts[0, 1],
        counts[1, 0],
        counts[0, 0],
    )
    assert report.auc == pytest.approx(
        pairwise_auc(scored.is_fraud, scored.probability)
    )


def test_only_lists_of_three_finite_numbers_are_scored(spark, tables, payments):
    responses = sorted(baseline.score_feature_lists(spark, tables).collect())
    for response, (body, features) in zip(responses, BODIES.items(), strict=True):
        if features is None:
            assert response[1:] == ("rejected", None, None), body
        else:
            expected = predict_probabilities(features, *fit_reference_model(*payments))
            assert response[1:] == (
                "scored",
                pytest.approx(expected, abs=1e-5),
                expected >= 0.5,
            ), body


def test_csv_columns_except_key_and_label_are_features(spark, tmp_path, job_log):
    lines = [f"{i},{i % 10},1,{int(i % 10 > 6)}" for i in range(80)]
    (tmp_path / "train.csv").write_text("\n".join(["id,signal,constant,bad", *lines]))
    table = NumericTable(str(tmp_path / "train.csv"), label="bad", key="id")
    assert table.read(spark)[1] == ["signal", "constant"]
    train_baseline(spark, table, str(tmp_path / "registry"))
    assert "class_1" in job_log.text and "ROC AUC on the test rows: 1.0" in job_log.text


def test_training_requires_both_classes(spark, tmp_path):
    input_path = write_table(
        tmp_path, "labelled_payments", [(key, 1.0, key, 0.5, 0) for key in range(9)]
    )
    assert baseline.logistic_coefficients(spark, str(tmp_path)).isEmpty()
    with pytest.raises(TrainingDataError, match="both classes"):
        train_baseline(spark, NumericTable(input_path), str(tmp_path / "registry"))


def test_missing_table_or_model_raises_descriptive_error(spark, tables, tmp_path):
    with pytest.raises(FileNotFoundError, match="prepared table"):
        train_baseline(spark, NumericTable(str(tmp_path / "absent.csv")), str(tmp_path))
    with pytest.raises(LookupError, match="no model logistic_baseline"):
        evaluate_baseline(
            spark, NumericTable(table_path(tables, "labelled_payments")), str(tmp_path)
        )
