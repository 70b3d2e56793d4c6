import math

import pytest

from fraudlens.jobs.scoring import score_table
from fraudlens.jobs.training import read_examples
from fraudlens.jobs.tuning import compare_families, train_with_tuned_threshold
from fraudlens.operators.models import ForestSize
from fraudlens.operators.splits import in_holdout
from fraudlens.plans.forests import score_at_tuned_cut
from fraudlens.stores.registry import DEFAULT_MODEL, ModelRegistry, promote_always
from tests.support import pairwise_auc, transaction, write_table

SMALL_FOREST = ForestSize(num_trees=3, max_depth=3)


def test_selects_highest_threshold_with_90_percent_validation_recall(
    spark, data_dir, cleaned, job_log
):
    scored = score_at_tuned_cut(spark, data_dir).toPandas()
    validation_set = scored[scored.split == "validation"]
    test_set = scored[scored.split == "test"]
    assert len(test_set) == read_examples(spark, cleaned).where(in_holdout()).count()
    assert len(validation_set) / (len(scored) - len(test_set)) == pytest.approx(
        0.25, abs=0.02
    )

    fraud_scores = sorted(
        validation_set[validation_set.isfraud == 1].probability, reverse=True
    )
    assert set(scored.threshold) == {
        fraud_scores[math.ceil(len(fraud_scores) * 9 / 10) - 1]
    }
    assert list(scored.prediction) == list(scored.probability >= scored.threshold)
    assert set(scored.test_recall) == {
        test_set[test_set.isfraud == 1].prediction.mean()
    }
    assert set(scored.test_false_positive_rate) == {
        test_set[test_set.isfraud == 0].prediction.mean()
    }
    assert pairwise_auc(test_set.isfraud, test_set.probability) >= 0.85
    assert "the business targets are" in job_log.text


def test_threshold_is_independent_of_holdout_and_applied_by_scoring_job(
    spark, cleaned, tmp_path
):
    read_examples(spark, cleaned).where(~in_holdout()).write.parquet(
        str(tmp_path / "without test rows")
    )
    with_holdout, without_holdout = (
        train_with_tuned_threshold(
            spark, source, str(tmp_path / "registry"), 0.7, SMALL_FOREST, promote_always
        )
        for source in (cleaned, str(tmp_path / "without test rows"))
    )
    assert with_holdout.params["cut"] == without_holdout.params["cut"] < 0.5
    scored = score_table(
        spark, cleaned, str(tmp_path / "scored"), str(tmp_path / "registry")
    ).toPandas()
    assert list(scored.prediction) == list(
        scored.probability >= with_holdout.params["cut"]
    )


def test_threshold_defaults_to_half_without_validation_fraud(spark, tmp_path):
    source = write_table(
        tmp_path, "transactions", [transaction(step=step) for step in range(100)]
    )
    assert (
        train_with_tuned_threshold(
            spark, source, str(tmp_path / "registry"), size=SMALL_FOREST
        ).params["cut"]
        == 0.5
    )


def test_best_model_family_is_registered_for_scoring(spark, cleaned, trained, tmp_path):
    results = compare_families(spark, cleaned, str(tmp_path)).collect()
    assert [row.model_family for row in results] == ["logistic", "forest", "boosted"]
    assert all(
        row.auc >= 0.8 and row.precision == row.tp / (row.tp + row.fp)
        for row in results
    )
    assert (
        results[1].auc
        == ModelRegistry(spark, trained).resolve(DEFAULT_MODEL).metrics["auc"]
    )

    (best,) = (row for row in results if row.is_best)
    registry = ModelRegistry(spark, str(tmp_path))
    test_df = read_examples(spark, cleaned).where(in_holdout())
    scored = registry.scorer(registry.resolve(DEFAULT_MODEL, version=1))(
        test_df
    ).toPandas()
    assert best.auc == max(row.auc for row in results)
    assert best.auc == pytest.approx(pairwise_auc(scored.isfraud, scored.probability))
    assert best.tp == (scored.isfraud * scored.prediction).sum()
    assert registry.run_log.read().select("run_id").distinct().count() == 3
