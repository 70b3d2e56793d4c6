"""Row-level transaction rules shared by cleaning, profiling, training and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when

from fraudlens.functions.numeric import all_of, is_finite, nan_to_null
from fraudlens.schemas import MONEY_COLUMNS

# Known transaction types. Order matters: the serving model encodes each type by its index.
TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN")
# The only type that increases the sender's balance, and the two that transfer or withdraw funds.
INFLOW_TYPE = "CASH_IN"
TRANSFER_TYPES = ("TRANSFER", "CASH_OUT")
# Columns that must be non-null in a valid transaction.
REQUIRED_COLUMNS = ("step", "type", "amount", "nameorig", "namedest")
# Name prefix of merchant accounts, whose balances are not tracked.
MERCHANT_PREFIX = "M"
# Thresholds in currency units: allowed balance discrepancy, large transaction amount, low account balance.
BALANCE_TOLERANCE = 0.01
LARGE_AMOUNT = 200_000.0
LOW_BALANCE_THRESHOLD = 1_000.0


def has_required_fields() -> Column:
    """Check that all required columns are non-null and the amount is not NaN. Never null."""
    return all_of(col(name).isNotNull() for name in REQUIRED_COLUMNS) & ~isnan("amount")


def has_known_type() -> Column:
    """Check whether the type exactly matches one of ``TYPES``. Null if the type is null."""
    return col("type").isin(*TYPES)


def has_valid_values() -> Column:
    """Check that the type is known and no monetary column is negative. NaN passes; nulls follow three-valued logic."""
    return has_known_type() & all_of(col(name) >= 0 for name in MONEY_COLUMNS)


def has_merchant_sender() -> Column:
    """Check whether the sender is a merchant account."""
    return col("nameorig").startswith(MERCHANT_PREFIX)


def balance_discrepancy() -> Column:
    """Return the absolute difference between the amount and the sender's balance change, in double precision."""
    return when(
        col("type") == INFLOW_TYPE, _directional_discrepancy(inflow=True)
    ).otherwise(_directional_discrepancy(inflow=False))


def is_balanced(tolerance: float = BALANCE_TOLERANCE) -> Column:
    """Check whether the sender's balance change reconciles with the type and amount. Merchant senders always pass.

    Nulls follow three-valued logic: a null type yields null rather than false if either direction reconciles.
    """
    is_inflow = col("type") == INFLOW_TYPE
    is_outflow = has_known_type() & ~is_inflow
    matches_inflow = _directional_discrepancy(inflow=True) <= tolerance
    matches_outflow = _directional_discrepancy(inflow=False) <= tolerance
    return (
        has_merchant_sender()
        | (is_inflow & matches_inflow)
        | (is_outflow & matches_outflow)
    )


def type_group() -> Column:
    """Return the transaction type, mapping unknown and null types to ``OTHER``."""
    return when(has_known_type(), col("type")).otherwise("OTHER")


def is_labelled(label_col: str = "isfraud") -> Column:
    """Check whether the label is 0 or 1."""
    return col(label_col).isin(0, 1)


def is_scorable() -> Column:
    """Check that all numeric inputs to the random forest models are non-null and finite."""
    return col("step").isNotNull() & is_finite(*MONEY_COLUMNS)


def is_large_amount(threshold: float = LARGE_AMOUNT) -> Column:
    """Check whether the amount is strictly above the threshold."""
    return nan_to_null("amount") > threshold


def is_large_transfer(
    threshold: float = LARGE_AMOUNT, balance_threshold: float = LOW_BALANCE_THRESHOLD
) -> Column:
    """Check for a large transfer or withdrawal that leaves the receiver's balance below ``balance_threshold``."""
    return (
        is_large_amount(threshold)
        & col("type").isin(*TRANSFER_TYPES)
        & (col("newbalancedest") < balance_threshold)
    )


def _directional_discrepancy(inflow: bool) -> Column:
    old_balance = col("oldbalanceorg")
    new_balance = col("newbalanceorig")
    return F.abs(
        (new_balance - old_balance if inflow else old_balance - new_balance)
        - col("amount")
    )
