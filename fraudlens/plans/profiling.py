"""Data profiling queries on the ``transactions`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudlens.functions.transactions import is_labelled, is_scorable
from fraudlens.operators import profiling
from fraudlens.operators.cleaning import clean
from fraudlens.operators.outliers import outlier_counts
from fraudlens.operators.splits import in_holdout
from fraudlens.plans.cleaning import (
    BALANCE_GAP_SQL,
    CLEAN_TRANSACTIONS_SQL,
    KNOWN_TYPES_SQL,
    TRANSACTION_OUTCOMES_SQL,
)
from fraudlens.schemas import MONEY_COLUMNS
from fraudlens.sources.tables import load_table

LABEL_COUNTS_SQL = """count(*) FILTER (isfraud IN (0, 1)) AS labelled_count,
    count(*) FILTER (isfraud = 1) AS fraud_count, fraud_count / nullif(labelled_count, 0) AS fraud_rate"""


def balance_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw transactions whose sender balance change does not match the amount."""
    return profiling.find_balance_violations(
        load_table(spark, data_dir, "transactions")
    )


BALANCE_VIOLATIONS_SQL = """
FROM transactions WHERE (
    (type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT') AND abs(oldbalanceorg - newbalanceorig - amount) <= 0.01)
    OR (type = 'CASH_IN' AND abs(newbalanceorig - oldbalanceorg - amount) <= 0.01)
    OR starts_with(nameorig, 'M')
) IS FALSE
"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column, duplicates, invalid values and balance violations in the raw transactions."""
    return profiling.quality_report(load_table(spark, data_dir, "transactions"))


DATA_QUALITY_REPORT_SQL = rf"""
WITH counts AS (
    SELECT count(*) AS total, count(*) - count(COLUMNS('(.*)')) AS "null_\1",
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS duplicates,
        count(*) FILTER (amount < 0) AS negative_amount,
        count(*) FILTER (oldbalanceorg < 0 OR newbalanceorig < 0) AS negative_sender_balance,
        count(*) FILTER (oldbalancedest < 0 OR newbalancedest < 0) AS negative_receiver_balance,
        count(*) FILTER (type NOT IN {KNOWN_TYPES_SQL}) AS unknown_type,
        (SELECT count(*) FROM ({BALANCE_VIOLATIONS_SQL})) AS balance_mismatch
    FROM transactions
)
SELECT check_name, row_count, 100 * row_count / (SELECT nullif(total, 0) FROM counts) AS percent_of_rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE row_count)
"""


def largest_balance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five transactions with the largest gap between expected and actual sender balance."""
    return profiling.top_balance_gaps(load_table(spark, data_dir, "transactions"))


LARGEST_BALANCE_GAPS_SQL = f"""
SELECT row_number() OVER (
    ORDER BY gap DESC, step NULLS FIRST, type, nameorig, amount, oldbalanceorg, newbalanceorig
)::INTEGER AS gap_rank, *
FROM (SELECT step, type, nameorig, amount, oldbalanceorg, newbalanceorig, {BALANCE_GAP_SQL} AS gap FROM transactions)
WHERE type IN {KNOWN_TYPES_SQL} AND NOT starts_with(nameorig, 'M') AND isfinite(gap) AND gap > 0.01
QUALIFY gap_rank <= 5
"""


def type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and fraud rate of each raw transaction type."""
    return profiling.value_frequencies(
        load_table(spark, data_dir, "transactions"), "type"
    )


TYPE_FREQUENCIES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, type NULLS FIRST) AS frequency_rank, type,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share, {LABEL_COUNTS_SQL}
FROM transactions GROUP BY type
"""


def receiver_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned transactions into payment, sender and fraud statistics per receiving account."""
    return profiling.receiver_profile(
        clean(load_table(spark, data_dir, "transactions"))
    )


RECEIVER_FRAUD_RATES_SQL = f"""
SELECT namedest, count(*) AS row_count, count(DISTINCT nameorig) AS sender_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount, {LABEL_COUNTS_SQL}
FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY namedest
"""


def daily_fraud_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraud rate and month-to-date losses, and check them against the business limits."""
    return profiling.losses_by_day(load_table(spark, data_dir, "transactions"))


DAILY_FRAUD_LOSSES_SQL = f"""
SELECT *, sum(fraud_amount) OVER (PARTITION BY ceil(day / 30) ORDER BY day) AS month_to_date_amount,
    coalesce(fraud_rate, 0) <= 0.02 AND month_to_date_amount <= 500000 AS within_limits
FROM (
    SELECT ceil(step / 24)::BIGINT AS day, {LABEL_COUNTS_SQL},
        coalesce(sum(amount) FILTER (isfraud = 1 AND isfinite(amount) AND amount > 0), 0) AS fraud_amount
    FROM ({TRANSACTION_OUTCOMES_SQL}) WHERE outcome NOT IN ('missing_key', 'duplicate') GROUP BY day
)
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the random forest's numeric features and label on the training set."""
    train_df = clean(load_table(spark, data_dir, "transactions")).filter(
        is_labelled() & is_scorable() & ~in_holdout()
    )
    return profiling.correlations(train_df, ["step", *MONEY_COLUMNS, "isfraud"])


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quartiles, outliers and fraudulent outliers per monetary column and type of cleaned transaction."""
    cleaned_df = clean(load_table(spark, data_dir, "transactions"))
    return outlier_counts(cleaned_df, "type", MONEY_COLUMNS, col("isfraud") == 1)


OUTLIER_REPORT_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT type, feature, value, isfraud
    FROM (UNPIVOT ({CLEAN_TRANSACTIONS_SQL}) ON COLUMNS('amount|balance') INTO NAME feature VALUE value)
    WHERE isfinite(value)
), fences AS (
    SELECT type, feature, sorted[(len(sorted) + 3) // 4] AS lower_quartile,
        sorted[(len(sorted) + 1) // 2] AS median_value,
        sorted[(3 * len(sorted) + 3) // 4] AS upper_quartile,
        lower_quartile - 1.5 * (upper_quartile - lower_quartile) AS lower_fence,
        upper_quartile + 1.5 * (upper_quartile - lower_quartile) AS upper_fence
    FROM (SELECT type, feature, list(value ORDER BY value) AS sorted FROM cells GROUP BY ALL)
)
SELECT type, feature, count(*) AS value_count, count(*) FILTER (isfraud = 1) AS fraud_count,
    lower_quartile, median_value, upper_quartile, lower_fence, upper_fence,
    count(*) FILTER (value < lower_fence) AS low_count, count(*) FILTER (value > upper_fence) AS high_count,
    count(*) FILTER (isfraud = 1 AND value NOT BETWEEN lower_fence AND upper_fence) AS outlier_fraud_count
FROM cells JOIN fences USING (type, feature) GROUP BY ALL
"""


def approx_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account counts and amount quantiles per type in one pass over the raw transactions."""
    return profiling.approx_profile(load_table(spark, data_dir, "transactions"))
