"""All keys and account names in these tests are synthetic."""

import hmac

import pytest

from fraudlens.operators.cleaning import clean
from fraudlens.operators.pseudonyms import with_account_tokens
from fraudlens.plans.cleaning import (
    EXAMPLE_KEY,
    clean_transactions,
    pseudonymise_accounts,
)
from tests.support import as_tuples, assert_same_rows, create_df, get_physical_plan


def compute_expected_token(name: str, key: bytes) -> str:
    return ("M" if name.startswith("M") else "C") + hmac.new(
        key, name.encode(), "sha256"
    ).hexdigest()


@pytest.mark.parametrize("key", [b"made-up key", b"k" * 64, bytes(range(200))])
def test_token_is_hmac_of_full_account_name(spark, key):
    names = ["M1", "m1", "", "\tM1", "Мир", "C" * 10_000]
    df = create_df(
        spark,
        [(name, name) for name in [*names, None]],
        "nameorig string, namedest string",
    )
    assert_same_rows(
        with_account_tokens(df, key),
        [(None, None), *((compute_expected_token(name, key),) * 2 for name in names)],
    )


def test_key_is_not_exposed_in_physical_plan(spark):
    df = with_account_tokens(
        create_df(spark, [("C1", "M1")], "nameorig string, namedest string"),
        EXAMPLE_KEY,
    )
    df.collect()
    key_encodings = [
        EXAMPLE_KEY.decode(),
        *(bytes(byte ^ pad for byte in EXAMPLE_KEY).hex() for pad in (0, 0x36, 0x5C)),
    ]
    assert not [
        encoding
        for encoding in key_encodings
        if encoding in get_physical_plan(df).lower()
    ]


def test_pseudonymised_table_matches_cleaned_table_with_account_tokens(
    spark, odd_dir, job_log
):
    pseudonymised_df = pseudonymise_accounts(spark, odd_dir)
    expected = [
        tuple(
            compute_expected_token(value, EXAMPLE_KEY) if index in (3, 6) else value
            for index, value in enumerate(row)
        )
        for row in as_tuples(clean_transactions(spark, odd_dir))
    ]
    assert_same_rows(pseudonymised_df, expected)
    assert_same_rows(clean(pseudonymised_df), expected)
    assert EXAMPLE_KEY.decode() not in job_log.text
