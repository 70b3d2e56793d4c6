import pytest
from pyspark.errors import AnalysisException

from fraudlens.jobs.cleaning import append_delivery, clean_table, read_deliveries
from fraudlens.operators import cleaning
from tests.support import (
    CSV_HEADER,
    NAN,
    as_tuples,
    assert_same_rows,
    create_df,
    get_physical_plan,
    transaction,
    write_table,
)

# Pairs of an already trimmed row and its expected cleaning outcome.
OUTCOMES = [
    (transaction(), "kept"),
    (transaction(), "duplicate"),
    (transaction(step=None), "missing_key"),
    (transaction(step=None), "missing_key"),
    (transaction(amount=NAN), "missing_key"),
    (transaction(namedest=""), "kept"),
    (transaction(isfraud=None), "kept"),
    (transaction(newbalancedest=NAN), "kept"),
    (transaction(newbalancedest=NAN), "duplicate"),
    (transaction(oldbalancedest=None), "invalid_value"),
    (transaction(oldbalancedest=-1.0), "invalid_value"),
    (transaction(type="payment"), "invalid_value"),
    (transaction(type="\tPAYMENT"), "invalid_value"),
    (transaction(type="CASH_IN"), "balance_mismatch"),
    (transaction(type="CASH_IN", newbalanceorig=110.0), "kept"),
    (transaction(nameorig="M2", newbalanceorig=0.0), "kept"),
    # A one-cent difference can fall on either side of the tolerance because of floating-point rounding.
    (transaction(newbalanceorig=89.99), "balance_mismatch"),
    (transaction(oldbalanceorg=20.0, newbalanceorig=10.0, amount=9.99), "kept"),
]
VALID_ROWS = [row for row, outcome in OUTCOMES if outcome == "kept"]


@pytest.fixture
def raw(spark):
    return create_df(spark, [row for row, _ in OUTCOMES], "transactions")


@pytest.fixture
def source(spark, tmp_path):
    return write_table(tmp_path, "transactions", [row for row, _ in OUTCOMES])


def test_rows_are_kept_or_rejected_by_first_failing_rule(raw):
    assert_same_rows(cleaning.clean(raw), VALID_ROWS)
    assert_same_rows(
        cleaning.rejected_rows(raw),
        [(*row, outcome) for row, outcome in OUTCOMES if outcome != "kept"],
    )
    assert_same_rows(cleaning.summarise_funnel(raw), [(18, 3, 2, 4, 2, 7, 700 / 18)])


def test_trims_spaces_before_deduplicating(spark):
    padded_df = create_df(
        spark,
        [transaction(), transaction(type=" PAYMENT  ", nameorig=" C1")],
        "transactions",
    )
    assert as_tuples(cleaning.clean(padded_df)) == [transaction()]


def test_cleaning_is_idempotent(raw):
    assert_same_rows(cleaning.clean(cleaning.clean(raw)), VALID_ROWS)


def test_cleaning_shuffles_once(spark, source):
    assert (
        get_physical_plan(cleaning.clean(spark.read.parquet(source))).count("Exchange")
        == 1
    )


def test_clean_table_overwrites_output_and_logs_rejected_counts(
    spark, source, tmp_path, job_log
):
    for _ in range(2):
        assert_same_rows(clean_table(spark, source, str(tmp_path / "out")), VALID_ROWS)
    assert (
        "read 18 rows; lost 3 to missing keys, 2 as duplicates, 4 as invalid and 2 as unbalanced"
        in job_log.text
    )


def test_clean_table_supports_errorifexists_and_append_modes(spark, source, tmp_path):
    output_path = str(tmp_path / "out")
    clean_table(spark, source, output_path)
    with pytest.raises(AnalysisException, match="already exists"):
        clean_table(spark, source, output_path, mode="errorifexists")
    assert_same_rows(
        clean_table(spark, source, output_path, mode="append"), VALID_ROWS * 2
    )


def test_clean_table_rejects_overlapping_input_and_output_paths(
    spark, source, tmp_path
):
    with pytest.raises(ValueError, match="overlaps"):
        clean_table(spark, source, str(tmp_path))


def test_input_format_defaults_to_csv(spark, tmp_path):
    (tmp_path / "day.txt").write_text(
        f"{CSV_HEADER}\n1,PAYMENT,10,C1,100,90,M1,0,0,0,0\nnonsense\n"
    )
    assert as_tuples(
        clean_table(spark, str(tmp_path / "day.txt"), str(tmp_path / "out"))
    ) == [transaction()]


def test_append_delivery_is_idempotent_after_interrupted_run(spark, source, tmp_path):
    table_dir = tmp_path / "table"
    empty_dir = tmp_path / "nothing"
    empty_dir.mkdir()
    write_table(table_dir / "_pending-of-a-stopped-run", "transactions", VALID_ROWS)
    for input_path, delivery_id in (
        (source, 1),
        (str(empty_dir), 2),
        (source, 3),
        (source, 1),
    ):
        append_delivery(spark, input_path, str(table_dir), delivery_id)
    assert_same_rows(
        read_deliveries(spark, str(table_dir)),
        [(delivery_id, *row) for delivery_id in (1, 3) for row in VALID_ROWS],
    )
