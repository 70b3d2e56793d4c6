"""Data quality and profiling reports for a transaction table."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    count_if,
    covar_pop,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fraudlens.functions import transactions as rules
from fraudlens.functions.numeric import (
    any_of,
    finite_or_null,
    finite_or_zero,
    holds,
    is_finite,
    sum_where,
)
from fraudlens.operators.cleaning import assign_cleaning_outcomes
from fraudlens.operators.ordering import top_rows, with_rank
from fraudlens.schemas import TRANSACTION_COLUMNS
from fraudlens.sources.workspace import materialise

# Sketch sizes: the relative rank error of quantiles is at most 1 / 10,000, and distinct count error is about 0.6%.
QUANTILE_ACCURACY = 10_000
DISTINCT_SKETCH_BITS = 15

# Business thresholds: the fraction of payments that are fraudulent, and monthly fraud losses in currency units.
MAX_FRAUD_RATE = 0.02
MAX_MONTHLY_LOSS = 500_000.0
STEPS_PER_DAY = 24
DAYS_PER_MONTH = 30


def quality_report(raw_df: DataFrame) -> DataFrame:
    """Return the count and percentage of rows flagged by each data quality check. Checks may overlap.

    Identical rows are grouped once to count duplicates, and all other checks are weighted sums over
    those groups, so the whole report takes one scan and one shuffle.
    """

    def count_where(condition: Column) -> Column:
        return sum_where(condition, "copies")

    def count_negative(*columns: str) -> Column:
        return count_where(any_of(col(name) < 0 for name in columns))

    total = count_where(lit(True))
    checks = {
        "total": total,
        **{
            f"null_{name}": count_where(col(name).isNull())
            for name in TRANSACTION_COLUMNS
        },
        "duplicates": total - F.count("*"),
        "negative_amount": count_negative("amount"),
        "negative_sender_balance": count_negative("oldbalanceorg", "newbalanceorig"),
        "negative_receiver_balance": count_negative("oldbalancedest", "newbalancedest"),
        "unknown_type": count_where(~rules.has_known_type()),
        "balance_mismatch": count_where(~rules.is_balanced()),
    }
    distinct_rows = raw_df.groupBy(*TRANSACTION_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    counts = distinct_rows.agg(
        total.alias("all_rows"), *(count.alias(name) for name, count in checks.items())
    )
    percent = try_divide(100.0 * col("row_count"), col("all_rows"))
    report = counts.unpivot("all_rows", list(checks), "check_name", "row_count")
    return report.select("check_name", "row_count", percent.alias("percent_of_rows"))


def find_balance_violations(
    raw_df: DataFrame, tolerance: float = rules.BALANCE_TOLERANCE
) -> DataFrame:
    """Return the rows that fail the balance check, excluding those for which it evaluates to null."""
    return raw_df.filter(~rules.is_balanced(tolerance))


def top_balance_gaps(raw_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` customer payments with the largest sender balance discrepancies."""
    output_cols = [
        "step",
        "type",
        "nameorig",
        "amount",
        "oldbalanceorg",
        "newbalanceorig",
    ]
    customer_payments = raw_df.filter(
        rules.has_known_type() & ~rules.has_merchant_sender()
    )
    gaps = customer_payments.select(
        *output_cols, rules.balance_discrepancy().alias("gap")
    )
    violations = gaps.filter(is_finite("gap") & (col("gap") > rules.BALANCE_TOLERANCE))
    return top_rows(violations, count, "gap_rank", [-col("gap"), *output_cols])


def label_counts(label_col: str = "isfraud") -> list[Column]:
    """Return the aggregates ``labelled_count``, ``fraud_count`` and ``fraud_rate`` (null if no rows are labelled)."""
    labelled_count = count_if(rules.is_labelled(label_col))
    fraud_count = count_if(col(label_col) == 1)
    fraud_rate = try_divide(fraud_count, labelled_count)
    return [
        labelled_count.alias("labelled_count"),
        fraud_count.alias("fraud_count"),
        fraud_rate.alias("fraud_rate"),
    ]


def value_frequencies(
    df: DataFrame, column: str, label_col: str = "isfraud"
) -> DataFrame:
    """Rank a column's values (including null) by frequency, with each value's share of rows and fraud rate."""
    counts = materialise(
        df.groupBy(column).agg(
            F.count("*").alias("row_count"), *label_counts(label_col)
        )
    )
    share = col("row_count") / counts.agg(F.sum("row_count")).scalar()
    return with_rank(counts, "frequency_rank", [-col("row_count"), column]).select(
        "frequency_rank",
        column,
        "row_count",
        share.alias("row_share"),
        "labelled_count",
        "fraud_count",
        "fraud_rate",
    )


def receiver_profile(transactions: DataFrame) -> DataFrame:
    """Aggregate payment count, distinct senders, total amount and fraud statistics per receiving account.

    Spark counts distinct senders by first grouping on receiver and sender, which mitigates skew from hot receivers.
    """
    return transactions.groupBy("namedest").agg(
        F.count("*").alias("row_count"),
        count_distinct("nameorig").alias("sender_count"),
        F.sum(finite_or_zero("amount")).alias("total_amount"),
        *label_counts(),
    )


def losses_by_day(
    raw_df: DataFrame,
    max_fraud_rate: float = MAX_FRAUD_RATE,
    max_monthly_loss: float = MAX_MONTHLY_LOSS,
) -> DataFrame:
    """Return each day's fraud rate, losses and month-to-date losses, and whether they are within the limits.

    All distinct payments count, even those rejected by cleaning, because fraud often leaves inconsistent balances.
    """
    payments = assign_cleaning_outcomes(raw_df).filter(col("outcome") != "missing_key")
    is_loss = (col("isfraud") == 1) & is_finite("amount") & (col("amount") > 0)
    daily = payments.groupBy(ceil(col("step") / STEPS_PER_DAY).alias("day")).agg(
        *label_counts(), sum_where(is_loss, "amount").alias("fraud_amount")
    )
    mtd_loss = F.sum("fraud_amount").over(
        Window.partitionBy(ceil(col("day") / DAYS_PER_MONTH)).orderBy("day")
    )
    exceeds_max_rate = holds(col("fraud_rate") > max_fraud_rate)
    within_limits = ~exceeds_max_rate & (
        col("month_to_date_amount") <= max_monthly_loss
    )
    return daily.withColumn("month_to_date_amount", mtd_loss).withColumn(
        "within_limits", within_limits
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of finite columns in one aggregation. Null if either column is constant."""
    pairs = [
        struct(
            lit(first).alias("first_column"),
            lit(second).alias("second_column"),
            try_divide(
                covar_pop(first, second), stddev_pop(first) * stddev_pop(second)
            ).alias("correlation"),
        )
        for first, second in combinations(columns, 2)
    ]
    return df.agg(when(F.count("*") > 0, array(*pairs)).alias("lines")).select(
        inline("lines")
    )


def approx_profile(raw_df: DataFrame) -> DataFrame:
    """Return exact row counts, approximate distinct accounts and amount quantiles per type, shuffling only sketches."""

    def approx_distinct(name: str) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        account_hash = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_estimate(hll_sketch_agg(account_hash, DISTINCT_SKETCH_BITS))

    probabilities = {"amount_p50": 0.5, "amount_p90": 0.9, "amount_p99": 0.99}
    quantiles = percentile_approx(
        finite_or_null("amount"), list(probabilities.values()), QUANTILE_ACCURACY
    )
    return raw_df.groupBy(rules.type_group().alias("type_group")).agg(
        F.count("*").alias("row_count"),
        count_if(is_finite("amount")).alias("amount_count"),
        approx_distinct("nameorig").alias("sender_count"),
        approx_distinct("namedest").alias("receiver_count"),
        *(quantiles[n].alias(name) for n, name in enumerate(probabilities)),
    )
