"""Scheduled data cleaning jobs."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from fraudlens.operators.cleaning import (
    funnel_counts,
    assign_cleaning_outcomes,
    kept_rows,
    rejected_rows,
)
from fraudlens.operators.pseudonyms import with_account_tokens
from fraudlens.schemas import TRANSACTION, TRANSACTION_COLUMNS
from fraudlens.sources.raw_csv import small_file_scan_settings
from fraudlens.sources.tables import (
    add_partition,
    check_locations,
    read_transactions,
    write_parquet,
)

log = logging.getLogger(__name__)

_FUNNEL_MESSAGE = (
    "read %(raw_rows)d rows; lost %(lost_nulls)d to missing keys, %(lost_duplicates)d as duplicates, "
    "%(lost_invalid)d as invalid and %(lost_balance)d as unbalanced; kept %(kept_rows)d (%(kept_percent).2f%%)"
)


def clean_table(
    spark: SparkSession,
    source: str,
    target: str,
    input_format: str = "auto",
    mode: str = "overwrite",
) -> DataFrame:
    """Clean raw CSV or Parquet transactions, write them to a Parquet table and return that table.

    The logged counts of dropped rows are observed during the write, so the input is read only once.
    """
    check_locations(spark, source, target)
    with small_file_scan_settings(spark):
        cleaned_df, observation = _clean_and_count(
            read_transactions(spark, source, input_format)
        )
        output_df = write_parquet(cleaned_df, target, mode)
    log.info(_FUNNEL_MESSAGE, observation.get)
    return output_df


def pseudonymise_table(
    spark: SparkSession,
    source: str,
    target: str,
    secret_key: bytes,
    input_format: str = "auto",
) -> DataFrame:
    """Clean transactions as in ``clean_table`` and tokenise account names with ``secret_key``. Overwrites the target."""
    check_locations(spark, source, target)
    with small_file_scan_settings(spark):
        cleaned_df, observation = _clean_and_count(
            read_transactions(spark, source, input_format)
        )
        output_df = write_parquet(with_account_tokens(cleaned_df, secret_key), target)
    log.info(_FUNNEL_MESSAGE, observation.get)
    return output_df


def quarantine(
    spark: SparkSession, source: str, target: str, input_format: str = "auto"
) -> DataFrame:
    """Write every row rejected by cleaning, with its rejection reason, to a Parquet table and return that table."""
    check_locations(spark, source, target)
    with small_file_scan_settings(spark):
        return write_parquet(
            rejected_rows(read_transactions(spark, source, input_format)), target
        )


def append_delivery(
    spark: SparkSession,
    source: str,
    target: str,
    delivery_id: int,
    input_format: str = "auto",
) -> None:
    """Clean one delivery independently and append it as a partition. Skips the delivery if it already exists."""
    check_locations(spark, source, target)
    with small_file_scan_settings(spark):
        cleaned_df, observation = _clean_and_count(
            read_transactions(spark, source, input_format)
        )
        is_new = add_partition(cleaned_df, target, "delivery", delivery_id)
    if is_new:
        log.info(
            "delivery %(delivery)d: " + _FUNNEL_MESSAGE,
            {"delivery": delivery_id, **observation.get},
        )
    else:
        log.info("delivery %d is in %s already", delivery_id, target)


def read_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by ``append_delivery``, including the ``delivery`` partition column."""
    df = spark.read.schema(f"{TRANSACTION.toDDL()}, delivery int").parquet(target)
    return df.select("delivery", *TRANSACTION_COLUMNS)


def _clean_and_count(raw_df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        kept_rows(
            assign_cleaning_outcomes(raw_df).observe(observation, *funnel_counts())
        ),
        observation,
    )
