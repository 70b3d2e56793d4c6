"""Train/test splits and feature preparation for ``transactions`` and ``labelled_payments``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fraudlens.operators import encoding, splits
from fraudlens.operators.cleaning import clean
from fraudlens.plans.cleaning import CLEAN_TRANSACTIONS_SQL
from fraudlens.schemas import MONEY_COLUMNS, PAYMENT_FEATURES
from fraudlens.sources.tables import load_table


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transactions 80/20 deterministically, so a later validation job can reproduce the split."""
    return splits.with_holdout_split(load_table(spark, data_dir, "transactions"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled payments 75/25, preserving exact class proportions in both splits."""
    payments = load_table(spark, data_dir, "labelled_payments").select(
        "transaction_id", "is_fraud"
    )
    return splits.with_stratified_split(payments, "is_fraud", "transaction_id")


def index_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every raw transaction type with a frequency-ordered index fitted on the cleaned rows."""
    transactions = load_table(spark, data_dir, "transactions")
    index = encoding.CategoryIndex.learn(clean(transactions), "type")
    encoded = index.encode(
        transactions.groupBy("type").agg(count("*").alias("row_count")), "type_idx"
    )
    return encoded.select(
        "type",
        "type_idx",
        (col("type_idx") < index.size).alias("is_known"),
        "row_count",
    )


INDEX_TRANSACTION_TYPES_SQL = f"""
WITH learned AS (
    SELECT type, row_number() OVER (ORDER BY count(*) DESC, type) - 1 AS code
    FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY type
)
SELECT type, coalesce(code, (SELECT count(*) FROM learned))::INTEGER AS type_idx,
    code IS NOT NULL AS is_known, row_count
FROM (SELECT type, count(*) AS row_count FROM transactions GROUP BY type) LEFT JOIN learned USING (type)
"""


def assemble_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the seven random forest features for each raw transaction, dropping rows with missing features."""
    transactions = load_table(spark, data_dir, "transactions")
    indexed = encoding.CategoryIndex.learn(transactions, "type").encode(
        transactions, "type_idx"
    )
    assembled = encoding.with_feature_list(
        indexed, ["step", *MONEY_COLUMNS, "type_idx"]
    )
    return assembled.select("nameorig", "namedest", "features", "isfraud")


ASSEMBLE_TRAINING_FEATURES_SQL = """
WITH learned AS (
    SELECT type, row_number() OVER (ORDER BY count(*) DESC, type) - 1 AS code
    FROM transactions WHERE type IS NOT NULL GROUP BY type
), assembled AS (
    SELECT nameorig, namedest,
        [step, amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest,
            coalesce(code, (SELECT count(*) FROM learned))]::DOUBLE[] AS features,
        isfraud
    FROM transactions LEFT JOIN learned USING (type)
)
FROM assembled WHERE len([number FOR number IN features IF NOT isnan(number)]) = 7
"""


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric payment features to unit standard deviation, without centring."""
    scaled = encoding.with_scaled_features(
        load_table(spark, data_dir, "labelled_payments"), PAYMENT_FEATURES
    )
    return scaled.select(
        "transaction_id", *(f"{name}_scaled" for name in PAYMENT_FEATURES)
    )


SCALE_FEATURES_SQL = """
SELECT transaction_id,
    amount / if(count(DISTINCT amount) OVER () > 1, stddev_pop(amount) OVER (), 1) AS amount_scaled,
    hour / if(count(DISTINCT hour) OVER () > 1, stddev_pop(hour) OVER (), 1) AS hour_scaled,
    country_risk / if(count(DISTINCT country_risk) OVER () > 1, stddev_pop(country_risk) OVER (), 1)
        AS country_risk_scaled
FROM labelled_payments WHERE isfinite(amount) AND hour IS NOT NULL AND isfinite(country_risk)
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled payment by inverse class frequency, so both classes have equal total weight."""
    payments = load_table(spark, data_dir, "labelled_payments").select(
        "transaction_id", "is_fraud"
    )
    return encoding.with_class_weights(payments, "is_fraud")


BALANCED_CLASS_WEIGHTS_SQL = """
SELECT transaction_id, is_fraud,
    count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud)) AS weight
FROM labelled_payments WHERE is_fraud IS NOT NULL
"""
