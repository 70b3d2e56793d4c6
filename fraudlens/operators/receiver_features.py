"""Point-in-time payment features based on the receiving account's prior activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from fraudlens.functions.numeric import finite_or_zero
from fraudlens.operators.joins import as_of_join

TTL_STEPS = 48


def hourly_activity(transactions: DataFrame) -> DataFrame:
    """Return the payment count and the sum of finite amounts per receiving account and step."""
    return transactions.groupBy("namedest", "step").agg(
        count("*").alias("count"), F.sum(finite_or_zero("amount")).alias("amount")
    )


def with_prior_activity(
    transactions: DataFrame, ttl_steps: int = TTL_STEPS
) -> DataFrame:
    """Add ``prior_step``, ``prior_count`` and ``prior_amount`` from the receiver's most recent prior active hour.

    An hour's activity is valid for ``ttl_steps`` steps from the next step, so a payment never leaks into its own
    features. The input is scanned several times and should be materialised.
    """
    step = col("step").cast("bigint")
    payments = transactions.withColumn("_at", step)
    activity = struct("step", "count", "amount").alias("_prior")
    history = hourly_activity(transactions).select(
        "namedest", (step + 1).alias("_at"), activity
    )
    joined = as_of_join(
        payments, {"_prior": history}, ["namedest"], "_at", spread_like=payments
    )
    prior = when(col("_prior.step") >= step - ttl_steps, col("_prior"))
    features = [
        prior[name].alias(f"prior_{name}") for name in ("step", "count", "amount")
    ]
    return joined.select(*transactions.columns, *features)
