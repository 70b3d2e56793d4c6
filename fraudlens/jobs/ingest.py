"""Raw file ingestion jobs."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from fraudlens.jobs.mirror import day_of_file, list_mirror, read_mirror, sync_mirror
from fraudlens.operators.cleaning import drop_incomplete_rows
from fraudlens.operators.joins import table_diff
from fraudlens.schemas import LANDED_TRANSACTION, TRANSACTION
from fraudlens.sources.folders import TextFolder
from fraudlens.sources.incremental import DELETED, IncrementalTable, upsert_by_key
from fraudlens.sources.raw_csv import (
    read_archive_lines,
    find_corrupt_lines,
    read_folder_lines,
    small_file_scan_settings,
    parse_lines,
)
from fraudlens.sources.tables import (
    check_locations,
    read_inferred_csv,
    write_csv,
    write_parquet,
)
from fraudlens.sources.workspace import materialise

log = logging.getLogger(__name__)


def land_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load every CSV file under ``source`` into one Parquet table, overwriting it, and return that table.

    Each row includes its file's date and path relative to ``source``.
    """
    check_locations(spark, source, target)
    observation = Observation()
    with small_file_scan_settings(spark):
        parsed_df = parse_lines(
            read_folder_lines(TextFolder(spark, source)), TRANSACTION
        )
        output_df = write_parquet(
            parsed_df.observe(observation, count("*").alias("rows")), target
        )
    log.info("landed %d rows from %s in %s", observation.get["rows"], source, target)
    return output_df


def land_mirror(spark: SparkSession, mirror: str, target: str) -> DataFrame:
    """Incrementally load a mirror into a ``land_files``-style table partitioned by ``day``, and return that table.

    Only partitions with an added, changed or deleted file are parsed and overwritten. Those files are marked as
    pending before the write and as loaded after it, so a rerun after an interruption reprocesses the same days.
    """
    check_locations(spark, mirror, target)
    manifest = IncrementalTable(
        spark,
        f"{target}/_loaded",
        f"path string, digest string, {DELETED} boolean",
        upsert_by_key(["path"]),
    )
    diff_df = table_diff(
        manifest.read(), list_mirror(spark, mirror), ["path"], ["digest"]
    ).filter("change != 'keep'")
    changes_df = materialise(
        diff_df.select("path", "new.digest", col("new").isNull().alias(DELETED))
    )
    changed_days = [
        day for (day,) in changes_df.select(day_of_file()).distinct().collect()
    ]
    manifest.append(
        changes_df.withColumns({"digest": lit("being loaded"), DELETED: lit(False)})
    )

    if changed_days:
        observation = Observation()
        parsed_df = parse_lines(
            read_archive_lines(read_mirror(spark, mirror, changed_days)), TRANSACTION
        )
        dated_df = parsed_df.withColumn("day", day_of_file()).observe(
            observation, collect_set("day").alias("days")
        )
        dated_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            target, "overwrite", partitionBy="day"
        )
        for empty_day in set(changed_days).difference(observation.get["days"]):
            write_parquet(parsed_df.limit(0), f"{target}/day={empty_day}")
        manifest.append(changes_df)
    log.info(
        "loaded %d changed days from %s into %s", len(changed_days), mirror, target
    )
    return read_landed(spark, target)


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """Read a landing table, which may still be empty."""
    return (
        spark.read.schema(LANDED_TRANSACTION)
        .parquet(table)
        .select(LANDED_TRANSACTION.fieldNames())
    )


def mirror_and_land(
    spark: SparkSession,
    source: str,
    mirror: str,
    target: str,
    prefix: str = "",
    input_format: str = "auto",
) -> DataFrame:
    """Sync the mirror and, only if that succeeds, update the landing table from it. Returns the sync report."""
    report_df = sync_mirror(spark, source, mirror, prefix, input_format)
    land_mirror(spark, mirror, target)
    return report_df


def quarantine_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the raw text of each CSV line that does not match the schema to a table, and return that table."""
    check_locations(spark, source, target)
    observation = Observation()
    with small_file_scan_settings(spark):
        corrupt_df = find_corrupt_lines(
            read_folder_lines(TextFolder(spark, source)), TRANSACTION
        )
        output_df = write_parquet(
            corrupt_df.observe(observation, count("*").alias("lines")), target
        )
    log.info(
        "quarantined %d corrupt lines of %s in %s",
        observation.get["lines"],
        source,
        target,
    )
    return output_df


def prepare_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy CSV with a header and any schema to ``target``, dropping incomplete rows, and return the copy."""
    check_locations(spark, source, target)
    observation = Observation()
    valid_df = drop_incomplete_rows(read_inferred_csv(spark, source)).observe(
        observation, count("*").alias("rows")
    )
    output_df = write_csv(valid_df, target)
    log.info(
        "wrote %d rows of %d columns to %s",
        observation.get["rows"],
        len(output_df.columns),
        target,
    )
    return output_df
