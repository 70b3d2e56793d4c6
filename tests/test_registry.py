import pytest

from fraudlens.jobs.validation import validate
from fraudlens.stores.registry import DEFAULT_MODEL, ModelRegistry, promote_if_better
from fraudlens.stores.run_log import Run
from tests.support import assert_same_rows


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path))


def make_run(run_id: int, recall: float = 0.5, model_name: str = DEFAULT_MODEL) -> Run:
    return Run(run_id, model_name, None, {"trees": 3}, {"recall": recall})


def test_replacing_production_model_requires_strictly_higher_recall(registry):
    stages = [
        registry.register(make_run(*trial), "", promote_if_better).stage
        for trial in enumerate([0.5, 0.5, 0.6])
    ]
    assert stages == ["Production", "Archived", "Production"]
    versions_df = registry.versions().select("version", "stage")
    assert_same_rows(versions_df, [(1, "Archived"), (2, "Archived"), (3, "Production")])
    assert registry.resolve(DEFAULT_MODEL).metrics == {"recall": 0.6}
    assert registry.resolve(DEFAULT_MODEL, version=2).run_id == 1


def test_versions_increment_per_model(registry):
    assert [
        registry.register(make_run(run_id, model_name=name), "").version
        for run_id, name in enumerate("aba")
    ] == [1, 1, 2]
    with pytest.raises(LookupError, match="no model a"):
        registry.resolve("a")
    with pytest.raises(ValueError, match="at version 2 already"):
        registry.register(Run(9, "a", 2, {}, {}), "")


def test_challenger_without_champion_is_promoted_and_rerun_is_skipped(spark, registry):
    registry.register(make_run(1), "")
    outcomes = [validate(spark, "never read", registry.path) for _ in range(2)]
    assert [(outcome.decision, outcome.production_version) for outcome in outcomes] == [
        ("promote", 1),
        ("skip", 1),
    ]
    assert_same_rows(
        registry.versions().select("version", "stage"), [(1, "Production")]
    )


def test_run_log_ignores_duplicate_run_ids(registry):
    registry.run_log.record([make_run(1)])
    registry.run_log.record([make_run(1, recall=0.9), make_run(2, recall=None)])
    assert_same_rows(
        registry.run_log.read().select("run_id", "name", "text_value", "number_value"),
        [
            (1, "trees", "3", None),
            (1, "recall", None, 0.5),
            (2, "trees", "3", None),
            (2, "recall", None, None),
        ],
    )
