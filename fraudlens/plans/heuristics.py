"""Rule-based heuristics for ``transactions`` and ``labelled_payments``."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import heuristics
from fraudlens.operators.cleaning import clean
from fraudlens.plans.cleaning import CLEAN_TRANSACTIONS_SQL
from fraudlens.sources.tables import load_table

RULE_MARKS_SQL = """coalesce(amount > 200000 AND NOT isnan(amount), false)::INTEGER AS large_amount,
    coalesce(large_amount = 1 AND type IN ('TRANSFER', 'CASH_OUT') AND newbalancedest < 1000, false)::INTEGER
        AS rule_label"""


def derive_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute sender and receiver closing balances from each transaction's opening balances, amount and type."""
    columns = ["step", "type", "amount", "nameorig", "oldbalanceorg", "oldbalancedest"]
    return heuristics.with_closing_balances(
        load_table(spark, data_dir, "transactions").select(columns)
    )


DERIVE_CLOSING_BALANCES_SQL = """
SELECT step, type, amount, nameorig, oldbalanceorg, oldbalancedest,
    CASE WHEN isfinite(amount) AND isfinite(oldbalanceorg) THEN
        if(type = 'CASH_IN', oldbalanceorg + amount, round_even(greatest(oldbalanceorg - amount, 0), 2))
    END AS closing_sender,
    CASE WHEN isfinite(amount) AND isfinite(oldbalancedest) THEN
        if(type = 'CASH_IN', greatest(oldbalancedest - amount, 0), round_even(oldbalancedest + amount, 2))
    END AS closing_receiver
FROM transactions
"""


def apply_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions with large amounts, and large transfers to nearly empty accounts."""
    return heuristics.with_rule_flags(load_table(spark, data_dir, "transactions"))


APPLY_FRAUD_RULES_SQL = f"SELECT *, {RULE_MARKS_SQL} FROM transactions"


def rule_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the heuristic rules against the labels of the cleaned transactions."""
    return heuristics.rule_metrics(clean(load_table(spark, data_dir, "transactions")))


RULE_BASELINE_METRICS_SQL = f"""
WITH marked AS (SELECT *, {RULE_MARKS_SQL} FROM ({CLEAN_TRANSACTIONS_SQL})),
verdicts AS (
    SELECT 'source_flag' AS rule_name, isfraud, coalesce(isflaggedfraud = 1, false) AS says FROM marked
    UNION ALL SELECT 'large_amount', isfraud, large_amount = 1 FROM marked
    UNION ALL SELECT 'large_transfer', isfraud, rule_label = 1 FROM marked
)
SELECT rule_name, count(*) FILTER (isfraud = 1 AND says) AS tp, count(*) FILTER (isfraud = 0 AND says) AS fp,
    count(*) FILTER (isfraud = 1 AND NOT says) AS fn, count(*) FILTER (isfraud = 0 AND NOT says) AS tn,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM unnest(['source_flag', 'large_amount', 'large_transfer']) AS rules(rule_name)
LEFT JOIN verdicts USING (rule_name) GROUP BY rule_name
"""


def payment_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's risk score from its amount, country risk and hour, calibrated to a 2% base rate."""
    scored = heuristics.with_risk_score(
        load_table(spark, data_dir, "labelled_payments")
    )
    return scored.select("transaction_id", "raw_score", "risk_score")


PAYMENT_RISK_SCORE_SQL = """
WITH scored AS (
    SELECT transaction_id,
        0.5 * amount / nullif(max(amount) OVER (), 0) + 0.4 * country_risk + if(hour BETWEEN 0 AND 6, 0.1, 0)
            AS raw_score
    FROM labelled_payments WHERE isfinite(amount) AND hour IS NOT NULL AND isfinite(country_risk)
), normalised AS (
    SELECT *, (raw_score - min(raw_score) OVER ()) / nullif(max(raw_score) OVER () - min(raw_score) OVER (), 0) AS unit
    FROM scored
)
SELECT transaction_id, raw_score, unit * 0.02 / nullif(avg(unit) OVER (), 0) AS risk_score FROM normalised
"""
