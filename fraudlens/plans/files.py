"""File ingestion jobs for the ``raw_files`` archive and CSV tables. Archived source files are unpacked first."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from fraudlens.functions.timestamps import timestamp
from fraudlens.functions.transactions import has_required_fields
from fraudlens.jobs.cleaning import append_delivery, clean_table, read_deliveries
from fraudlens.jobs.ingest import (
    land_files,
    land_mirror,
    mirror_and_land,
    prepare_table,
    quarantine_lines,
    read_landed,
)
from fraudlens.jobs.mirror import copy_to_mirror, sync_mirror
from fraudlens.plans.cleaning import KEPT_ROWS_SQL, TRANSACTION_COLUMNS_SQL
from fraudlens.sources.archive import (
    files_under,
    subfolder,
    unpack,
    with_archived_paths,
)
from fraudlens.sources.filesystem import Folder
from fraudlens.sources.raw_csv import file_date
from fraudlens.sources.tables import load_table, table_path, write_csv
from fraudlens.sources.workspace import materialise, create_workspace
from fraudlens.streaming.loaders import load_new_files
from fraudlens.streaming.replay import replay_files

SOURCE_BUCKET = "source/"
MIRROR_BUCKET = "mirror/"
# Files uploaded at or after each cutoff belong to the next delivery.
DELIVERY_STARTS = (datetime(2024, 3, 11), datetime(2024, 3, 21))
# Delivery numbers in submission order; the last is a retry.
SUBMISSIONS = (1, 2, 3, 2)


def unpack_source_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the source bucket into the workspace and return the directory path."""
    source_dir = f"{create_workspace(spark, 'files')}/source"
    unpack(_source_files(spark, data_dir), source_dir)
    return source_dir


def mirror_raw_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the mirror bucket with the source bucket and return each file's sync action."""
    mirror_dir = f"{create_workspace(spark, 'files')}/mirror"
    copy_to_mirror(
        subfolder(load_table(spark, data_dir, "raw_files"), MIRROR_BUCKET), mirror_dir
    )
    return sync_mirror(
        spark, table_path(data_dir, "raw_files"), mirror_dir, SOURCE_BUCKET
    )


MIRROR_RAW_BUCKET_SQL = """
SELECT relative_path,
    CASE WHEN old IS NULL THEN 'add' WHEN new IS NULL THEN 'delete' WHEN old = new THEN 'keep' ELSE 'update' END
        AS sync_action,
    strlen(new) AS source_bytes, strlen(old) AS mirror_bytes
FROM (SELECT path[8:] AS relative_path, content AS new FROM raw_files WHERE starts_with(path, 'source/'))
FULL JOIN (SELECT path[8:] AS relative_path, content AS old FROM raw_files WHERE starts_with(path, 'mirror/'))
USING (relative_path)
"""


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source bucket's CSV files as typed rows, each with its file path and file date."""
    target = f"{create_workspace(spark, 'files')}/landed"
    landed = land_files(spark, unpack_source_files(spark, data_dir), target)
    return with_archived_paths(landed, _source_files(spark, data_dir)).withColumn(
        "file_date", file_date(col("path"))
    )


# Split each file's data lines into string fields, with integer and double casts where they parse.
SPLIT_LINES_SQL = r"""
SELECT path, line,
    [nullif(if(regexp_full_match(field, '"([^"]|"")*"?'),
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1)] AS texts,
    [try_cast(regexp_extract(t, '^[+-]?\d+$') AS INTEGER) FOR t IN texts] AS ints,
    [try_cast(regexp_extract(t, '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$') AS DOUBLE) FOR t IN texts] AS reals
FROM (
    SELECT path, unnest([line FOR line IN regexp_split_to_array(content, '\r?\n') IF trim(line, ' ') <> ''][2:]) AS line
    FROM raw_files
)
"""
LAND_RAW_FILES_SQL = rf"""
SELECT path, try_cast(regexp_extract(path, '/(\d\d\d\d-\d\d-\d\d)\.txt$', 1) AS DATE) AS file_date,
    ints[1] AS step, texts[2] AS type, reals[3] AS amount,
    texts[4] AS nameorig, reals[5] AS oldbalanceorg, reals[6] AS newbalanceorig,
    texts[7] AS namedest, reals[8] AS oldbalancedest, reals[9] AS newbalancedest,
    ints[10] AS isfraud, ints[11] AS isflaggedfraud
FROM ({SPLIT_LINES_SQL}) WHERE starts_with(path, 'source/')
"""


def mirror_and_land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stale mirror, then sync and re-ingest it, and count each file's rows after both loads."""
    workspace = create_workspace(spark, "files")
    mirror_dir = f"{workspace}/mirror"
    target = f"{workspace}/landed"

    def count_by_file(suffix: str) -> DataFrame:
        by_file = read_landed(spark, target).groupBy(col("path").alias("relative_path"))
        fraud_count = count_if(col("isfraud") == 1)
        return by_file.agg(
            count("*").alias(f"rows_{suffix}"), fraud_count.alias(f"frauds_{suffix}")
        )

    copy_to_mirror(
        subfolder(load_table(spark, data_dir, "raw_files"), MIRROR_BUCKET), mirror_dir
    )
    land_mirror(spark, mirror_dir, target)
    before = materialise(count_by_file("before"))
    report = mirror_and_land(
        spark, table_path(data_dir, "raw_files"), mirror_dir, target, SOURCE_BUCKET
    )
    files = (
        report.join(before, "relative_path", "left")
        .join(count_by_file("after"), "relative_path", "left")
        .fillna(0)
    )
    return files.select(
        "relative_path",
        "sync_action",
        "rows_before",
        "rows_after",
        "frauds_before",
        "frauds_after",
    )


MIRROR_AND_LAND_FILES_SQL = f"""
SELECT relative_path, sync_action,
    count(*) FILTER (side = 'mirror/') AS rows_before, count(*) FILTER (side = 'source/') AS rows_after,
    count(*) FILTER (side = 'mirror/' AND isfraud = 1) AS frauds_before,
    count(*) FILTER (side = 'source/' AND isfraud = 1) AS frauds_after
FROM ({MIRROR_RAW_BUCKET_SQL})
LEFT JOIN (SELECT path[:7] AS side, path[8:] AS relative_path, ints[10] AS isfraud FROM ({SPLIT_LINES_SQL}))
USING (relative_path)
GROUP BY ALL
"""


def quarantine_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine source CSV lines that violate the schema, keeping the raw line, file path and error details."""
    target = f"{create_workspace(spark, 'files')}/corrupt"
    corrupt_lines = quarantine_lines(
        spark, unpack_source_files(spark, data_dir), target
    )
    return with_archived_paths(corrupt_lines, _source_files(spark, data_dir))


QUARANTINE_CORRUPT_LINES_SQL = f"""
SELECT path, line AS raw_line,
    CASE WHEN len(texts) < 11 THEN 'too_few_fields' WHEN len(texts) > 11 THEN 'too_many_fields'
        WHEN bad_columns <> '' THEN 'unparsable_field' END AS reason,
    bad_columns
FROM (
    SELECT *, concat_ws(',',
        if(ints[1] IS NULL AND texts[1] <> '', 'step', NULL), if(reals[3] IS NULL AND texts[3] <> '', 'amount', NULL),
        if(reals[5] IS NULL AND texts[5] <> '', 'oldbalanceorg', NULL),
        if(reals[6] IS NULL AND texts[6] <> '', 'newbalanceorig', NULL),
        if(reals[8] IS NULL AND texts[8] <> '', 'oldbalancedest', NULL),
        if(reals[9] IS NULL AND texts[9] <> '', 'newbalancedest', NULL),
        if(ints[10] IS NULL AND texts[10] <> '', 'isfraud', NULL),
        if(ints[11] IS NULL AND texts[11] <> '', 'isflaggedfraud', NULL)) AS bad_columns
    FROM ({SPLIT_LINES_SQL}) WHERE starts_with(path, 'source/')
)
WHERE reason IS NOT NULL
"""


def clean_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled cleaning job end to end on the raw CSV files and return the cleaned table."""
    target = f"{create_workspace(spark, 'files')}/cleaned"
    return clean_table(
        spark, unpack_source_files(spark, data_dir), target, input_format="csv"
    )


CLEAN_RAW_FILES_SQL = f"WITH raw AS (SELECT {TRANSACTION_COLUMNS_SQL} FROM ({LAND_RAW_FILES_SQL})) {KEPT_ROWS_SQL}"


def append_cleaned_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean three file deliveries and append each to a table. Appends are idempotent: retrying the second is a no-op."""
    workspace = Folder(spark, create_workspace(spark, "deliveries"))
    delivery = 1 + sum(
        (col("modified_at") >= timestamp(start)).cast("int")
        for start in DELIVERY_STARTS
    )
    unpack(
        _source_files(spark, data_dir).withColumn("delivery", delivery),
        (workspace / "inbox").path,
        ["delivery"],
    )
    for delivery_number in SUBMISSIONS:
        delivery_dir = (workspace / "inbox" / f"delivery={delivery_number}").create()
        append_delivery(
            spark,
            delivery_dir.path,
            (workspace / "cleaned").path,
            delivery_number,
            input_format="csv",
        )
    return read_deliveries(spark, (workspace / "cleaned").path)


APPEND_CLEANED_DELIVERIES_SQL = f"""
WITH raw AS (
    SELECT CASE WHEN modified_at < '2024-03-11' THEN 1 WHEN modified_at < '2024-03-21' THEN 2 ELSE 3 END AS delivery,
        {TRANSACTION_COLUMNS_SQL}
    FROM ({LAND_RAW_FILES_SQL}) JOIN raw_files USING (path)
)
{KEPT_ROWS_SQL}
"""


def stream_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest source files incrementally, restarting the stream between batches, and count each file's rows."""
    workspace = create_workspace(spark, "ingest")
    for input_dir in replay_files(_source_files(spark, data_dir)):
        landed = load_new_files(
            spark, input_dir, f"{workspace}/landed", f"{workspace}/checkpoint"
        )
    counts = landed.groupBy("path").agg(
        count("*").alias("row_count"),
        count_if(~has_required_fields()).alias("missing_key_count"),
        count_if(col("isfraud") == 1).alias("fraud_count"),
    )
    return with_archived_paths(counts, _source_files(spark, data_dir))


STREAM_INGEST_NEW_FILES_SQL = f"""
SELECT path, count(*) AS row_count,
    count(*) FILTER (step IS NULL OR type IS NULL OR amount IS NULL OR isnan(amount)
        OR nameorig IS NULL OR namedest IS NULL) AS missing_key_count,
    count(*) FILTER (isfraud = 1) AS fraud_count
FROM ({LAND_RAW_FILES_SQL}) GROUP BY path
"""


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``labelled_payments`` as CSV and prepare the baseline model's training file from the export."""
    workspace = create_workspace(spark, "baseline")
    payments = load_table(spark, data_dir, "labelled_payments")
    write_csv(payments, f"{workspace}/export")
    prepared = prepare_table(spark, f"{workspace}/export", f"{workspace}/prepared")
    return prepared.select(
        *(col(field.name).cast(field.dataType) for field in payments.schema)
    )


PREPARE_TRAINING_TABLE_SQL = """
FROM labelled_payments WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(amount) AND NOT isnan(country_risk)
"""


def _source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files_under(load_table(spark, data_dir, "raw_files"), SOURCE_BUCKET)
