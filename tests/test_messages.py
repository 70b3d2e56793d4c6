"""All messages and request bodies in these tests are synthetic, and most are intentionally malformed."""

from fraudlens.operators.messages import decode_transactions, encode_transactions
from fraudlens.operators.requests import parse_feature_lists, parse_transaction_requests
from tests.support import (
    INF,
    NAN,
    as_json,
    as_tuples,
    assert_same_rows,
    create_df,
    get_physical_plan,
    transaction,
)


def append_trailing_content(valid_json: str) -> list[str]:
    suffixes = [
        " junk",
        valid_json,
        "}",
        "]",
        "]}",
        ",",
        f",{valid_json}",
        ',"end":1',
        ',{"end":true}]}',
        '],"items":[' + valid_json,
    ]
    return [valid_json + suffix for suffix in suffixes]


def decoded(spark, payloads, *columns):
    messages_df = create_df(
        spark, list(enumerate(payloads)), "message_id bigint, value string"
    )
    return decode_transactions(messages_df).select("message_id", *columns)


def test_messages_with_trailing_content_are_dropped(spark):
    valid_json = as_json(transaction())
    assert as_tuples(
        decoded(
            spark,
            [f" {valid_json}\r\n", *append_trailing_content(valid_json)],
            "amount",
        )
    ) == [(0, 10.0)]


def test_quoted_numbers_are_rejected_except_nan(spark):
    balances = {
        '"Infinity"': None,
        '"+INF"': None,
        '"-Infinity"': None,
        '"5"': None,
        '"NaN"': NAN,
        "NaN": NAN,
    }
    balances |= {"1e999": INF, "-1e999": -INF, '{"a":1,"a":2}': None}
    payloads = [
        f'{{"oldbalanceOrg": {balance}, "amount": 1}}' for balance in balances
    ] + ['{"amount": "Infinity"}']
    assert_same_rows(
        decoded(spark, payloads, "oldbalanceorg"), enumerate(balances.values())
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = '{"step": 7.0, "type": {"a":1,"a":2}, "isFraud": [1], "amount": 2, "nameOrig": "Infinity"}'
    columns = ["step", "type", "isfraud", "amount", "nameorig"]
    assert as_tuples(decoded(spark, [payload], *columns)) == [
        (0, None, '{"a":1,"a":2}', None, 2.0, "Infinity")
    ]


def test_round_trip_preserves_infinite_values_and_infinity_strings(spark):
    row = transaction(
        amount=INF, oldbalanceorg=-INF, type='"amount":"Infinity"', nameorig="Infinity"
    )
    messages_df = encode_transactions(create_df(spark, [row], "transactions"))
    assert_same_rows(decode_transactions(messages_df, kept=()).drop("event_ts"), [row])


def test_both_request_parsers_reject_trailing_content(spark):
    parsers_by_body = {
        as_json(transaction()[:9]): parse_transaction_requests,
        '{"features": [1]}': lambda requests_df: parse_feature_lists(
            requests_df, ["x"]
        ),
    }
    for valid_json, parse in parsers_by_body.items():
        bodies = [valid_json, *append_trailing_content(valid_json)]
        parsed_df = parse(
            create_df(spark, list(enumerate(bodies)), "id int, body string")
        )
        assert_same_rows(
            parsed_df.select("id", "errors"),
            enumerate(["", *["body:malformed"] * (len(bodies) - 1)]),
        )


def test_string_fields_are_validated_by_json_type_not_content(spark):
    non_string_values = ['{"a":1,"a":2}', "[]", "7", "-1.5", "true"]
    expected_errors = dict.fromkeys(
        non_string_values, "type:wrong_type"
    ) | dict.fromkeys(['"{}"', '"[]"', '"7"', '"true"', '"null"'], "")
    bodies = [
        as_json(transaction()[:9]).replace('"PAYMENT"', value)
        for value in expected_errors
    ]
    parsed_df = parse_transaction_requests(
        create_df(spark, list(enumerate(bodies)), "id int, body string")
    )
    assert_same_rows(
        parsed_df.select("id", "errors"), enumerate(expected_errors.values())
    )


def test_decoding_uses_no_python_udfs(spark):
    assert "Python" not in get_physical_plan(decoded(spark, ["{}"], "amount"))
