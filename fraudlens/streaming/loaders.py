"""Streaming table loaders. Each writes rows exactly once across restarts and returns the current table."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.cleaning import filter_valid_rows
from fraudlens.operators.features import FeatureView, get_latest_records
from fraudlens.operators.messages import decode_transactions
from fraudlens.schemas import LANDED_TRANSACTION, TRANSACTION, TRANSACTION_COLUMNS
from fraudlens.sources.filesystem import Folder
from fraudlens.sources.folders import TextFolder, list_hidden_files, read_folder_stream
from fraudlens.sources.incremental import IncrementalTable
from fraudlens.sources.raw_csv import (
    read_folder_lines,
    small_file_scan_settings,
    parse_lines,
)
from fraudlens.sources.tables import add_partition
from fraudlens.stores.feature_store import create_snapshot_table
from fraudlens.streaming.running import (
    Schedule,
    deduplicate_stream,
    run_stream,
    store_updates,
)

FILES_PER_BATCH = 10_000
_FILE_STATUS_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def load_new_files(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new CSV files anywhere under ``source`` to a table with the layout of ``jobs.ingest.land_files``.

    The stream only discovers new files, regardless of their age. Each micro-batch reads them the same way as
    that job and writes one partition. File streams ignore names starting with ``_`` or ``.``, so if data files
    have such names, the run loads the other files and then raises an error listing the hidden ones.
    """

    def load_batch(new_files_df: DataFrame, batch_id: int) -> None:
        if file_sizes := dict(new_files_df.collect()):
            files = TextFolder(new_files_df.sparkSession, source, only=list(file_sizes))
            add_partition(
                parse_lines(
                    read_folder_lines(files, max(file_sizes.values())), TRANSACTION
                ),
                target,
                "batch",
                batch_id,
            )

    Folder(spark, target).create()
    # File listing uses the session that defined the stream, not the query's clone, so keep the settings for the whole run.
    with small_file_scan_settings(spark):
        file_stream = read_folder_stream(
            spark,
            source,
            "binaryFile",
            _FILE_STATUS_SCHEMA,
            files_per_batch or FILES_PER_BATCH,
        )
        run_stream(
            file_stream.select("path", "length").writeStream.foreachBatch(load_batch),
            checkpoint,
            schedule,
        )
    if hidden_files := list_hidden_files(Folder(spark, source)):
        raise ValueError(
            f"rename these files in {source} to have them loaded: {', '.join(hidden_files)}"
        )
    return spark.read.schema(LANDED_TRANSACTION).parquet(target).drop("batch")


def load_decoded_messages(
    messages: DataFrame, target: str, checkpoint: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Decode messages that have an amount into typed columns and append them to a table."""
    decoded_df = decode_transactions(messages)
    run_stream(
        decoded_df.writeStream.format("parquet").option("path", target),
        checkpoint,
        schedule,
    )
    return decoded_df.sparkSession.read.schema(decoded_df.schema).parquet(target)


def load_cleaned_messages(
    messages: DataFrame, target: str, checkpoint: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Append transactions that pass the cleaning rules to a table, dropping duplicates however late they arrive.

    The target is an ``IncrementalTable`` with the ``TRANSACTION`` schema, so small batches are compacted as it grows.
    """
    table = IncrementalTable(messages.sparkSession, target, TRANSACTION)
    cleaned_df = deduplicate_stream(
        filter_valid_rows(decode_transactions(messages, kept=())),
        TRANSACTION_COLUMNS,
        schedule,
    )
    store_updates(
        cleaned_df,
        lambda batch_df, batch_id: table.append(batch_df, str(batch_id)),
        checkpoint,
        schedule,
    )
    return table.read()


def load_current_features(
    updates: DataFrame,
    target: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
    *,
    view: FeatureView,
) -> DataFrame:
    """Upsert a feature view's latest record per key. Corrections overwrite it; late-arriving older rows do not."""
    table = create_snapshot_table(updates.sparkSession, target, view, updates.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return table.append(get_latest_records(batch_df, view), str(batch_id))

    store_updates(updates, upsert_batch, checkpoint, schedule)
    return table.read()
