"""Queries that clean the ``transactions`` table and report on rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.jobs.cleaning import clean_table, pseudonymise_table, quarantine
from fraudlens.operators import cleaning
from fraudlens.sources.tables import load_table, table_path
from fraudlens.sources.workspace import create_workspace

# For demo use only. Real keys are read from a file; see the ``pseudonymise`` command.
EXAMPLE_KEY = b"example-key"

TRANSACTION_COLUMNS_SQL = """step, type, amount, nameorig, oldbalanceorg, newbalanceorig,
    namedest, oldbalancedest, newbalancedest, isfraud, isflaggedfraud"""
KNOWN_TYPES_SQL = "('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')"
BALANCE_GAP_SQL = "abs(if(type = 'CASH_IN', newbalanceorig - oldbalanceorg, oldbalanceorg - newbalanceorig) - amount)"

# Selects every row of a relation named ``raw``, with strings trimmed and the cleaning outcome added.
ROW_OUTCOMES_SQL = f"""
SELECT *, CASE
    WHEN step IS NULL OR type IS NULL OR amount IS NULL OR isnan(amount) OR nameorig IS NULL OR namedest IS NULL
        THEN 'missing_key'
    WHEN row_number() OVER (PARTITION BY trimmed) > 1 THEN 'duplicate'
    WHEN (type IN {KNOWN_TYPES_SQL} AND amount >= 0 AND oldbalanceorg >= 0 AND newbalanceorig >= 0
        AND oldbalancedest >= 0 AND newbalancedest >= 0) IS NOT TRUE THEN 'invalid_value'
    WHEN NOT (starts_with(nameorig, 'M') OR {BALANCE_GAP_SQL} <= 0.01) THEN 'balance_mismatch'
    ELSE 'kept' END AS outcome
FROM (
    SELECT * REPLACE (trim(type, ' ') AS type, trim(nameorig, ' ') AS nameorig, trim(namedest, ' ') AS namedest)
    FROM raw
) AS trimmed
"""
KEPT_ROWS_SQL = (
    f"SELECT * EXCLUDE (outcome) FROM ({ROW_OUTCOMES_SQL}) WHERE outcome = 'kept'"
)
TRANSACTION_OUTCOMES_SQL = f"WITH raw AS (FROM transactions) {ROW_OUTCOMES_SQL}"


def write_cleaned_table(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned transactions table to the workspace and return its path."""
    output_path = f"{create_workspace(spark, 'cleaning')}/cleaned"
    clean_table(spark, table_path(data_dir, "transactions"), output_path)
    return output_path


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned transactions table used for training and validation, and read it back."""
    return clean_table(
        spark,
        table_path(data_dir, "transactions"),
        f"{create_workspace(spark, 'cleaning')}/cleaned",
    )


CLEAN_TRANSACTIONS_SQL = f"WITH raw AS (FROM transactions) {KEPT_ROWS_SQL}"


def pseudonymise_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned transactions with account names replaced by keyed tokens, and read them back."""
    output_path = f"{create_workspace(spark, 'cleaning')}/pseudonymised"
    return pseudonymise_table(
        spark, table_path(data_dir, "transactions"), output_path, EXAMPLE_KEY
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw transactions rejected by each cleaning rule and those retained."""
    return cleaning.summarise_funnel(load_table(spark, data_dir, "transactions"))


CLEANING_FUNNEL_SQL = f"""
SELECT count(*) AS raw_rows,
    count(*) FILTER (outcome = 'missing_key') AS lost_nulls,
    count(*) FILTER (outcome = 'duplicate') AS lost_duplicates,
    count(*) FILTER (outcome = 'invalid_value') AS lost_invalid,
    count(*) FILTER (outcome = 'balance_mismatch') AS lost_balance,
    count(*) FILTER (outcome = 'kept') AS kept_rows,
    100 * kept_rows / greatest(raw_rows, 1) AS kept_percent
FROM ({TRANSACTION_OUTCOMES_SQL})
"""


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: every row rejected during cleaning, with its rejection reason."""
    return quarantine(
        spark,
        table_path(data_dir, "transactions"),
        f"{create_workspace(spark, 'cleaning')}/quarantine",
    )


REJECTED_TRANSACTIONS_SQL = f"""
SELECT * RENAME (outcome AS reason) FROM ({TRANSACTION_OUTCOMES_SQL}) WHERE outcome <> 'kept'
"""


def fraud_lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of labelled frauds that each cleaning rule excludes from training."""
    return cleaning.frauds_by_outcome(load_table(spark, data_dir, "transactions"))


FRAUD_LOST_IN_CLEANING_SQL = f"""
SELECT name AS outcome, count(judged.outcome) AS row_count, count(*) FILTER (isfraud = 1) AS fraud_count,
    coalesce(sum(amount) FILTER (isfraud = 1 AND isfinite(amount) AND amount > 0), 0) AS fraud_amount,
    fraud_count / nullif(sum(fraud_count) OVER (), 0) AS share_of_frauds
FROM unnest(['missing_key', 'duplicate', 'invalid_value', 'balance_mismatch', 'kept']) AS outcomes(name)
LEFT JOIN ({TRANSACTION_OUTCOMES_SQL}) AS judged ON judged.outcome = name
GROUP BY name
"""
