"""Clean raw transactions and track the reason for every rejected row.

The rules apply in this order, and a rejected row is attributed to the first rule it fails:

1. Leading and trailing spaces are trimmed from the text columns.
2. ``missing_key``: a required column is null, or the amount is NaN.
3. ``duplicate``: the row equals an earlier one in all columns.
4. ``invalid_value``: the type is unknown, or a monetary column is negative or null.
5. ``balance_mismatch``: a customer's balance change does not match the amount.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from fraudlens.functions import transactions as rules
from fraudlens.functions.numeric import finite_or_zero, holds, sum_where
from fraudlens.operators.partitioning import repeat_rows
from fraudlens.schemas import TEXT_COLUMNS, TRANSACTION_COLUMNS

# Maps each cleaning outcome to its count column in the funnel.
OUTCOMES = {
    "missing_key": "lost_nulls",
    "duplicate": "lost_duplicates",
    "invalid_value": "lost_invalid",
    "balance_mismatch": "lost_balance",
    "kept": "kept_rows",
}


def trim_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim leading and trailing spaces (not tabs or other whitespace). All-space values become empty strings."""
    return df.withColumns({name: trim(name) for name in columns})


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column, regardless of schema."""
    return df.dropna(how="any")


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the trimmed rows that pass all row-level rules, without deduplicating."""
    is_valid = (
        rules.has_required_fields() & rules.has_valid_values() & rules.is_balanced()
    )
    return trim_text(raw.select(*TRANSACTION_COLUMNS)).filter(is_valid)


def clean(raw: DataFrame) -> DataFrame:
    """Apply all five rules. Duplicates validate identically, so invalid rows are dropped before the shuffle."""
    return filter_valid_rows(raw).distinct()


def assign_cleaning_outcomes(raw: DataFrame) -> DataFrame:
    """Return each distinct trimmed row with its count (``copies``) and the ``outcome`` of its first occurrence.

    The cleaned table, the quarantine and all counts derive from this single aggregation with map-side combine.
    """
    outcome = (
        when(~rules.has_required_fields(), "missing_key")
        .when(~holds(rules.has_valid_values()), "invalid_value")
        .when(~holds(rules.is_balanced()), "balance_mismatch")
        .otherwise("kept")
    )
    return (
        trim_text(raw)
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("outcome", outcome)
    )


def kept_rows(outcomes: DataFrame) -> DataFrame:
    """Return the cleaned table from the output of ``assign_cleaning_outcomes``."""
    return outcomes.filter(col("outcome") == "kept").select(*TRANSACTION_COLUMNS)


def funnel_counts() -> list[Column]:
    """Build aggregates over ``assign_cleaning_outcomes``: rows read, rejected per rule, kept, and percent kept."""
    raw_rows = _total(col("copies"))
    counts = {
        name: _total(_outcome_row_count(outcome)) for outcome, name in OUTCOMES.items()
    }
    kept_percent = 100.0 * counts["kept_rows"] / greatest(raw_rows, lit(1))
    aggregates = {"raw_rows": raw_rows, **counts, "kept_percent": kept_percent}
    return [value.alias(name) for name, value in aggregates.items()]


def summarise_funnel(raw: DataFrame) -> DataFrame:
    """Return a single-row summary of how many transactions each rule rejects and how many are kept."""
    return assign_cleaning_outcomes(raw).agg(*funnel_counts())


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every trimmed row that cleaning rejects, including duplicates, with the ``reason``."""
    reasons = [
        struct(lit(outcome).alias("reason"), _outcome_row_count(outcome).alias("times"))
        for outcome in OUTCOMES
        if outcome != "kept"
    ]
    rejected = assign_cleaning_outcomes(raw).filter(
        (col("outcome") != "kept") | (col("copies") > 1)
    )
    return repeat_rows(
        rejected.select(*TRANSACTION_COLUMNS, inline(array(*reasons))), "times"
    )


def frauds_by_outcome(raw: DataFrame) -> DataFrame:
    """Return the row count, labelled fraud count, fraud amount and share of all frauds per cleaning outcome."""
    is_fraud = col("isfraud") == 1
    amount = greatest(finite_or_zero("amount"), lit(0.0))

    def summarise_outcome(outcome: str) -> Column:
        row_count = _outcome_row_count(outcome)
        return struct(
            lit(outcome).alias("outcome"),
            _total(row_count).alias("row_count"),
            sum_where(is_fraud, row_count).alias("fraud_count"),
            sum_where(is_fraud, row_count * amount).alias("fraud_amount"),
            try_divide(
                sum_where(is_fraud, row_count), sum_where(is_fraud, "copies")
            ).alias("share_of_frauds"),
        )

    return (
        assign_cleaning_outcomes(raw)
        .agg(array(*map(summarise_outcome, OUTCOMES)).alias("lines"))
        .select(inline("lines"))
    )


def _outcome_row_count(outcome: str) -> Column:
    """Count the occurrences of an ``assign_cleaning_outcomes`` row that are attributed to ``outcome``."""
    first_outcome = col("outcome")
    copies = col("copies")
    if outcome == "missing_key":
        return when(first_outcome == outcome, copies).otherwise(0)
    if outcome == "duplicate":
        return when(first_outcome != "missing_key", copies - 1).otherwise(0)
    return (first_outcome == outcome).cast("bigint")


def _total(count: Column) -> Column:
    return coalesce(F.sum(count), lit(0))
