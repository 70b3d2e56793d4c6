"""Readers and writers for plain Parquet and CSV tables."""

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fraudlens.schemas import TABLES, TRANSACTION, TRANSACTION_COLUMNS
from fraudlens.sources.filesystem import Folder
from fraudlens.sources.folders import TextFolder
from fraudlens.sources.raw_csv import read_folder_lines, parse_lines

INPUT_FORMATS = ("auto", "csv", "parquet")
WRITE_MODES = ("overwrite", "append", "errorifexists")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a platform table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a platform table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if the input path does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"{description} not found at {path}")


def check_locations(spark: SparkSession, source: str, target: str) -> None:
    """Validate that a job's input path exists and does not overlap its output path."""
    require_input(spark, source, "input")
    source_uri, target_uri = (
        Folder(spark, path).uri() + "/" for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"the output {target} overlaps the input {source}")


def resolve_format(path: str, input_format: str = "auto") -> str:
    """Return ``csv`` or ``parquet``. ``auto`` resolves to Parquet if ``parquet`` appears anywhere in the path."""
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(INPUT_FORMATS)}, not {input_format!r}"
        )
    if input_format != "auto":
        return input_format
    return "parquet" if "parquet" in path else "csv"


def read_transactions(
    spark: SparkSession, path: str, input_format: str = "parquet"
) -> DataFrame:
    """Read transactions, matching columns by position (CSV with a header) or case-insensitive name (Parquet)."""
    if resolve_format(path, input_format) == "csv":
        return parse_lines(
            read_folder_lines(TextFolder(spark, path)), TRANSACTION
        ).select(*TRANSACTION_COLUMNS)
    try:
        return spark.read.parquet(path).to(TRANSACTION)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise FileNotFoundError(f"there is no Parquet file in {path}") from error
        raise


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and infer its schema, which costs an extra pass over the files."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Snappy-compressed Parquet and return a DataFrame that reads the table back."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}")
    df.write.parquet(
        path, mode=mode, partitionBy=list(partition_by) or None, compression="snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write CSV with a header, preserving whitespace, and read it back with the same schema."""
    csv_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(path, mode=mode, **csv_options)
    has_string_columns = any(dtype == "string" for _, dtype in df.dtypes)
    # Strings may contain line breaks, and a null marker that is never written distinguishes "" from null.
    string_options = (
        {"multiLine": True, "nullValue": "\u0000"} if has_string_columns else {}
    )
    return df.sparkSession.read.schema(df.schema).csv(
        path, **csv_options, **string_options
    )


def add_partition(df: DataFrame, path: str, column: str, value: int) -> bool:
    """Write ``df`` to a Parquet table as partition ``column=value``, unless that partition already exists.

    The data is staged in a folder that readers ignore and then renamed, so the write is atomic and
    idempotent. Like streaming checkpoints, this requires a file system with atomic renames.
    Returns whether the partition was written.
    """
    root = Folder(df.sparkSession, path)
    partition = root / f"{column}={value:d}"
    if partition.exists():
        return False
    staging_folder = root / f"_pending-{uuid.uuid4().hex}"
    df.write.parquet(staging_folder.path, compression="snappy")
    staging_folder.rename_to(partition)
    return True
