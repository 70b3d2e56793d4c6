"""End-to-end tests of the CLI commands, chained as a scheduler would run them."""

import shlex
from datetime import datetime

import pytest

from fraudlens import cli
from fraudlens.jobs.mirror import read_mirror
from fraudlens.sources.tables import load_table
from fraudlens.sources.topics import FolderTopic
from fraudlens.stores.registry import ModelRegistry
from tests.support import CSV_HEADER, assert_same_rows, transaction, write_table


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``{odd}`` to a test data folder and ``{tmp}`` to an empty temporary folder."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(
        [arg.format(odd=odd_dir, tmp=tmp_path) for arg in shlex.split(command)]
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_failure_is_logged_and_returns_exit_code_one(run, tmp_path, job_log):
    write_table(tmp_path, "transactions", [transaction()])
    assert run("clean --input {tmp}/absent --output {tmp}/cleaned") == 1
    assert (
        run("train --input {tmp}/transactions.parquet --registry {tmp}/registry") == 1
    )
    assert (
        "input not found" in job_log.text and "at least 100 usable rows" in job_log.text
    )


def test_file_commands(run, read, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "2024-03-05.txt").write_text(
        f"{CSV_HEADER}\n1,PAYMENT,10,C1,100,90,M1,0,0,0,0\n2\n"
    )
    assert run("land --input {tmp}/raw --output {tmp}/landed") == 0
    assert (
        run(
            "follow-files --input {tmp}/raw --output {tmp}/followed --checkpoint {tmp}/state --duration 0"
        )
        == 0
    )
    assert (
        run("clean --input {tmp}/landed --format parquet --output {tmp}/cleaned") == 0
    )
    assert run("quarantine --input {tmp}/raw --output {tmp}/rejected") == 0
    assert (
        run("append-delivery --input {tmp}/raw --output {tmp}/deliveries --delivery 4")
        == 0
    )
    assert_same_rows(read("followed").drop("batch"), read("landed"))
    assert_same_rows(read("cleaned"), [transaction()])
    assert_same_rows(read("rejected").select("step", "reason"), [(2, "missing_key")])
    assert_same_rows(read("deliveries"), [(*transaction(), 4)])


def test_mirror_command(spark, run, tmp_path):
    write_table(
        tmp_path,
        "raw_files",
        [(path, datetime(2024, 3, 1), "x") for path in ("source/a", "other/b")],
    )
    assert (
        run(
            "mirror --input {tmp}/raw_files.parquet --prefix source/ --output {tmp}/mirror"
        )
        == 0
    )
    assert_same_rows(
        read_mirror(spark, str(tmp_path / "mirror")), [("a", datetime(2024, 3, 1), "x")]
    )


def test_ingest_pipeline_from_raw_files_to_pseudonymised_table(run, read, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "2024-03-05.txt").write_text(
        f"{CSV_HEADER}\n1,PAYMENT,10,C1,100,90,M1,0,0,0,0\n2\n"
    )
    (tmp_path / "key").write_text("a key made up for the test\n")
    assert (
        run("ingest --input {tmp}/raw --mirror {tmp}/mirror --output {tmp}/landed") == 0
    )
    assert run("land-mirror --mirror {tmp}/mirror --output {tmp}/again") == 0
    assert run("quarantine-lines --input {tmp}/raw --output {tmp}/corrupt") == 0
    assert (
        run(
            "pseudonymise --input {tmp}/landed --format parquet --key-file {tmp}/key --output {tmp}/tokens"
        )
        == 0
    )
    assert_same_rows(read("again"), read("landed"))
    assert_same_rows(read("corrupt"), [("2024-03-05.txt", "2", "too_few_fields", "")])
    assert [len(row.nameorig) for row in read("tokens").collect()] == [65]


def test_feature_commands(run, read, tmp_path):
    write_table(tmp_path, "driver_lookups", [(1, datetime(2024, 3, 15))])
    feature_args = "--data {odd} --input {tmp}/driver_lookups.parquet --features driver_efficiency:revenue_per_trip"
    assert (
        run("load-features --data {odd} --store {tmp}/store --end 2024-03-15 --rebuild")
        == 0
    )
    assert (
        run(
            f"lookup-features {feature_args} --store {{tmp}}/store --output {{tmp}}/current"
        )
        == 0
    )
    assert run(f"training-set {feature_args} --output {{tmp}}/past") == 0
    assert read("past").columns == ["driver_id", "event_timestamp", "revenue_per_trip"]
    assert_same_rows(read("current"), read("past"))


def test_forest_commands(spark, run, read, tmp_path):
    input_args = "--input {odd}/transactions.parquet"
    registry_args = "--registry {tmp}/registry"
    assert (
        run(f"train {input_args} {registry_args} --trees 2 --depth 2 --as-challenger")
        == 0
    )
    assert run(f"score {input_args} {registry_args} --output {{tmp}}/scored") == 1
    assert run(f"validate {input_args} {registry_args}") == 0
    assert run(f"score {input_args} {registry_args} --output {{tmp}}/scored") == 0
    assert (
        run(
            f"tune-cut {input_args} {registry_args} --trees 2 --depth 2 --target-recall 0.8"
        )
        == 0
    )
    assert run(f"publish {input_args} --sink {{tmp}}/in") == 0
    stream_args = "--source {tmp}/in --start earliest --duration 0"
    assert (
        run(
            f"score-stream {stream_args} {registry_args} --sink {{tmp}}/out --checkpoint {{tmp}}/scorer"
        )
        == 0
    )
    assert (
        run(
            f"follow-topic {stream_args} --job decode --output {{tmp}}/decoded --checkpoint {{tmp}}/decoder"
        )
        == 0
    )
    predictions_df = FolderTopic(str(tmp_path / "out")).read(spark)
    assert (
        0 < read("scored").count() == predictions_df.count() < read("decoded").count()
    )


def test_baseline_commands(spark, run, read, tmp_path, capsys):
    common_args = "--input {odd}/labelled_payments.parquet --registry {tmp}/registry"
    assert run(f"train-baseline {common_args}") == 0
    assert run(f"evaluate-baseline {common_args}") == 0
    assert "fraud_count" in capsys.readouterr().out
    scoring_args = "--input {odd}/scoring_requests.parquet --output {tmp}/answers"
    assert run(f"score-feature-lists {scoring_args} --registry {{tmp}}/registry") == 0
    assert (
        run("undersample --input {odd}/labelled_payments.parquet --output {tmp}/fewer")
        == 0
    )
    assert (
        run("oversample --input {odd}/labelled_payments.parquet --output {tmp}/more")
        == 0
    )
    assert 0 < read("fewer").count() < read("more").count()
    assert {row.status for row in read("answers").collect()} == {"scored", "rejected"}
    assert ModelRegistry(spark, str(tmp_path / "registry")).versions().count() == 1


def test_gate_and_log_runs_commands(spark, run, odd_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    registry.import_versions(load_table(spark, odd_dir, "model_versions"))
    unstaged_count = registry.versions().filter("stage = 'None'").count()
    assert (
        run(
            "gate --input {odd}/model_predictions.parquet --registry {tmp}/registry --gate-run 1"
        )
        == 0
    )
    assert (
        run(
            "log-runs --input {odd}/model_versions.parquet --output {tmp}/registry/runs"
        )
        == 0
    )
    assert registry.versions().filter("stage = 'None'").count() < unstaged_count
    assert not registry.run_log.read().isEmpty()


def test_query_command_saves_result(run, read):
    assert run("query --name data_quality_report --data {odd} --save {tmp}/report") == 0
    assert read("report").count() == 18
