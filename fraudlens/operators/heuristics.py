"""Rule-based heuristics that need no model: closing balances, fraud flags and a risk score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fraudlens.functions import transactions as rules
from fraudlens.functions.classification import COUNT_COLUMNS, Confusion, count_confusion
from fraudlens.functions.numeric import flag, is_finite

# Risk score parameters: weights for relative amount, country risk and night time, the inclusive range of
# night hours, and the target mean score.
AMOUNT_WEIGHT = 0.5
COUNTRY_WEIGHT = 0.4
NIGHT_WEIGHT = 0.1
NIGHT_HOURS = (0, 6)
BASE_RATE = 0.02


def with_closing_balances(transactions: DataFrame) -> DataFrame:
    """Add ``closing_sender`` and ``closing_receiver``, derived from the opening balances, amount and type.

    The payer's balance is floored at 0. For outflows, balances are rounded half-even to cents. A balance
    is null unless both the opening balance and the amount are finite.
    """
    amount = col("amount")
    is_inflow = col("type") == rules.INFLOW_TYPE

    def compute_closing_balance(opening_col: str, pays_on_inflow: bool) -> Column:
        debited = greatest(col(opening_col) - amount, lit(0.0))
        credited = col(opening_col) + amount
        on_inflow, on_outflow = (
            (debited, credited) if pays_on_inflow else (credited, debited)
        )
        return when(
            is_finite(opening_col, amount),
            when(is_inflow, on_inflow).otherwise(bround(on_outflow, 2)),
        )

    return transactions.withColumns(
        {
            "closing_sender": compute_closing_balance(
                "oldbalanceorg", pays_on_inflow=False
            ),
            "closing_receiver": compute_closing_balance(
                "oldbalancedest", pays_on_inflow=True
            ),
        }
    )


def with_rule_flags(
    transactions: DataFrame, threshold: float = rules.LARGE_AMOUNT
) -> DataFrame:
    """Add the 0/1 flags ``large_amount`` and ``rule_label`` (a large transfer to a nearly empty account)."""
    return transactions.withColumns(
        {
            "large_amount": flag(rules.is_large_amount(threshold)),
            "rule_label": flag(rules.is_large_transfer(threshold)),
        }
    )


def rule_metrics(transactions: DataFrame) -> DataFrame:
    """Compute each rule's precision, recall and F1 on the labelled rows, as a baseline for the models."""
    predictions = {
        "source_flag": col("isflaggedfraud") == 1,
        "large_amount": rules.is_large_amount(),
        "large_transfer": rules.is_large_transfer(),
    }
    rule_aggs = [
        struct(
            lit(name).alias("rule_name"), *count_confusion("isfraud", flag(prediction))
        )
        for name, prediction in predictions.items()
    ]
    counts = (
        transactions.filter(rules.is_labelled())
        .agg(array(*rule_aggs).alias("lines"))
        .select(inline("lines"))
    )
    return counts.select(
        "rule_name",
        *COUNT_COLUMNS,
        *Confusion.from_columns().columns("precision", "recall", "f1")
    )


def with_risk_score(payments: DataFrame, base_rate: float = BASE_RATE) -> DataFrame:
    """Score the payments that have a finite ``amount``, ``hour`` and ``country_risk``.

    ``raw_score`` is the weighted sum of the three signals. ``risk_score`` rescales it to a minimum of 0
    and a mean of ``base_rate``; it is null if all raw scores are equal. The scaling constants come from
    two aggregations, and the rows are never shuffled.
    """
    valid_df = payments.filter(is_finite("amount", "hour", "country_risk"))
    max_amount = valid_df.agg(F.max("amount")).first()[0]
    raw_score = (
        try_divide(AMOUNT_WEIGHT * col("amount"), lit(max_amount).cast("double"))
        + COUNTRY_WEIGHT * col("country_risk")
        + NIGHT_WEIGHT * flag(col("hour").between(*NIGHT_HOURS))
    )
    scored_df = valid_df.withColumn("raw_score", raw_score)
    minimum, mean, maximum = scored_df.agg(
        F.min("raw_score"), avg("raw_score"), F.max("raw_score")
    ).first()
    if minimum == maximum:
        return scored_df.withColumn("risk_score", lit(None).cast("double"))
    return scored_df.withColumn(
        "risk_score",
        try_divide((col("raw_score") - minimum) * base_rate, lit(mean - minimum)),
    )
