import json

from fraudlens.jobs.scoring import score_transaction_requests
from fraudlens.operators.requests import parse_transaction_requests
from fraudlens.plans import serving
from fraudlens.plans.heuristics import APPLY_FRAUD_RULES_SQL
from fraudlens.sources.tables import table_path
from tests.support import (
    NAN,
    as_json,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
    pairwise_auc,
    transaction,
)


def body(**overrides) -> str:
    """Build a synthetic JSON request body, valid by default, with the given field overrides."""
    return as_json(transaction()[:9], **overrides)


def test_reports_first_validation_error_per_field(spark):
    expected_errors = {
        body(): "",
        body(type="WIRE", nameOrig="", step=7.0, amount="1e3", extra=[1]): "",
        body(amount=-100): "amount:negative",
        body(amount="-1", step=-1.5): "step:wrong_type,amount:negative",
        body(type=7, nameDest=None): "type:wrong_type,nameDest:missing",
        **{
            body(amount=invalid_amount): "amount:wrong_type"
            for invalid_amount in (True, NAN, "NaN", "1e999", " 1", "", [1], {"a": 1})
        },
        **dict.fromkeys(
            [None, "", "null", "7", f"[{body()}]", body()[:-1]], "body:malformed"
        ),
    }
    requests_df = create_df(
        spark, list(enumerate(expected_errors)), "id int, body string"
    )
    assert_same_rows(
        parse_transaction_requests(requests_df).select("id", "errors"),
        enumerate(expected_errors.values()),
    )


def test_score_depends_only_on_features(spark, odd_dir, tmp_path):
    large_amounts = {
        "amount": 250_000.5,
        "oldbalanceOrg": 300_000.0,
        "newbalanceOrig": 49_999.5,
    }
    bodies = {
        "transfer": body(**large_amounts, type="TRANSFER"),
        "as text": body(
            **{name: str(value) for name, value in large_amounts.items()},
            type="TRANSFER",
            nameOrig="C9",
        ),
        "payment": body(**large_amounts),
        "unknown type": body(**large_amounts, type="transfer"),
        "negative": body(amount=-100),
    }
    requests_df = create_df(spark, list(bodies.items()), "name string, body string")
    scored_df = score_transaction_requests(
        requests_df, str(tmp_path), table_path(odd_dir, "transactions")
    )
    responses = {row.name: row for row in scored_df.collect()}
    assert responses["as text"][1:] == responses["transfer"][1:]
    assert responses["unknown type"][1:] == responses["payment"][1:]
    assert responses["transfer"].probability > responses["payment"].probability
    assert responses["negative"][1:] == (
        "rejected",
        "amount:negative",
        None,
        None,
        None,
    )
    assert_same_rows(
        score_transaction_requests(requests_df, str(tmp_path), "not needed again"),
        scored_df,
    )


def test_serving_forest_learns_large_transfer_rule(spark, data_dir):
    scored_df = serving.train_serving_forest(spark, data_dir)
    examples_sql = f"""
        SELECT step, coalesce(list_position(['TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'], type), 0) AS type_idx,
            COLUMNS('^amount|balance'), rule_label
        FROM ({APPLY_FRAUD_RULES_SQL}) WHERE step IS NOT NULL AND isfinite(COLUMNS('^amount|balance'))"""
    assert_matches_sql(
        scored_df.drop("probability", "prediction"),
        connect_duckdb(data_dir),
        examples_sql,
    )
    assert (
        pairwise_auc(*zip(*scored_df.select("rule_label", "probability").collect()))
        >= 0.97
    )


def test_scores_exactly_the_valid_requests_and_follows_fraud_rule(spark, data_dir):
    responses_df = serving.score_requests(spark, data_dir)
    connection = connect_duckdb(data_dir)
    statuses_sql = f"SELECT request_id, if(is_valid, 'scored', 'rejected') AS status FROM ({serving.VALIDATE_REQUESTS_SQL})"
    assert_matches_sql(
        responses_df.select("request_id", "status"), connection, statuses_sql
    )

    def meets_rule(request: dict) -> bool:
        is_large = float(request["amount"]) > 200_000
        has_low_dest_balance = float(request["newbalanceDest"]) < 1_000
        return (
            is_large
            and has_low_dest_balance
            and request["type"] in ("TRANSFER", "CASH_OUT")
        )

    bodies = dict(
        connection.sql("SELECT request_id, body FROM scoring_requests").fetchall()
    )
    scored_pdf = responses_df.where("status = 'scored'").toPandas()
    assert (
        pairwise_auc(
            (
                meets_rule(json.loads(bodies[request_id]))
                for request_id in scored_pdf.request_id
            ),
            scored_pdf.probability,
        )
        >= 0.95
    )
