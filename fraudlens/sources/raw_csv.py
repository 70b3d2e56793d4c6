"""Permissive parsing of CSV files with a header row against a fixed schema.

Lines end with LF or CRLF. Lines containing only spaces are skipped, and each file's first remaining line is
dropped as the header, regardless of its content. Fields map to columns by position. Missing, empty and unparsable
fields become null, extra fields are ignored, and the row is kept, so a malformed line never fails a job. Strings
are not trimmed. An unclosed quote extends to the end of its line.

Spark's CSV reader treats a lone CR as a line ending, skips tab-only lines and fails on very wide lines, so this
module splits lines and fields with Spark's string functions instead.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from fraudlens.functions.numeric import DECIMAL_NUMBER
from fraudlens.session import default_settings
from fraudlens.sources.folders import TextFolder

WHOLE_FILE_BYTES = 16 << 20

_QUOTED = r'(?:[^"]++|"")*+'
# Spark infers the compression codec from the file extension, and has none for these.
_UNCOMPRESSED = r"(?i)(?:\.csv|\.txt|(?:^|/)[^./]*+)\z"


def small_file_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for scanning a bucket of small daily exports.

    By default Spark lists each folder in a separate task and assigns at most 32 files to a scan task, which
    would also produce a tiny output file for every 32 input files.
    """
    num_partitions = str(2 * spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_partitions,
    }
    return default_settings(spark, settings)


def read_archive_lines(files_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``line`` of every data line in an archive of CSV files."""
    lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
    return (
        files_df.select(
            "path", posexplode(F.filter(lines, _is_non_blank)).alias("n", "line")
        )
        .filter("n > 0")
        .drop("n")
    )


def read_folder_lines(
    folder: TextFolder, max_file_bytes: int | None = None
) -> DataFrame:
    """Return the ``path`` and ``line`` of every data line in a folder of CSV files.

    Small files are read whole. Large files are split across tasks, and only the lines of the first block are
    shuffled to find the header. Both scans list the files, so pass the largest file's size as ``max_file_bytes``
    if known: the large-file scan is skipped when it has nothing to read. Without it, a single scan is used if
    the listing shows only small, uncompressed files.
    """
    is_small = col("size") <= WHOLE_FILE_BYTES
    if max_file_bytes is None:
        raw_df = folder.scan_as_stored()
        if raw_df.filter(~(is_small & col("path").rlike(_UNCOMPRESSED))).isEmpty():
            return read_archive_lines(raw_df.withColumnRenamed("value", "content"))
    small_df = read_archive_lines(
        folder.scan(wholetext=True)
        .filter(is_small)
        .withColumnRenamed("value", "content")
    )
    if max_file_bytes is not None and max_file_bytes <= WHOLE_FILE_BYTES:
        return small_df
    large_df = (
        folder.scan(lineSep="\n")
        .filter(~is_small)
        .withColumn("line", regexp_replace("value", r"\r\z", ""))
    )
    large_df = large_df.filter(_is_non_blank(col("line")))
    head_df = large_df.filter("block_start = 0").withColumn(
        "n", monotonically_increasing_id()
    )
    head_df = head_df.withColumn(
        "n", row_number().over(Window.partitionBy("path").orderBy("n"))
    ).filter("n > 1")
    return small_df.union(head_df.select(small_df.columns)).union(
        large_df.filter("block_start > 0").select(small_df.columns)
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into the schema's columns, alongside its source ``path`` and ``file_date``."""
    parsed_columns = (
        _parse_field(index, field).alias(field.name)
        for index, field in enumerate(schema)
    )
    return _with_fields(lines_df).select(
        "path", file_date(col("path")).alias("file_date"), *parsed_columns
    )


def find_corrupt_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``path``, ``raw_line``, ``reason`` and ``bad_columns`` for each line that does not match the schema.

    ``reason`` is the first of ``too_few_fields``, ``too_many_fields`` and ``unparsable_field`` that applies.
    ``bad_columns`` lists the columns with a non-empty, unparsable value, regardless of the reason.
    """
    unparsable = (
        when(
            _get_field_text(index).isNotNull() & _parse_field(index, field).isNull(),
            field.name,
        )
        for index, field in enumerate(schema)
    )
    reason = (
        when(size("fields") < len(schema), "too_few_fields")
        .when(size("fields") > len(schema), "too_many_fields")
        .when(col("bad_columns") != "", "unparsable_field")
    )
    checked_df = (
        _with_fields(lines_df)
        .withColumn("bad_columns", concat_ws(",", *unparsable))
        .withColumn("reason", reason)
    )
    return checked_df.dropna(subset="reason").select(
        "path", col("line").alias("raw_line"), "reason", "bad_columns"
    )


def file_date(path: Column) -> Column:
    """Extract the date from a file named exactly ``YYYY-MM-DD.txt``; null for other names and invalid dates."""
    return regexp_extract(
        substring_index(path, "/", -1), r"^(\d{4}-\d\d-\d\d)\.txt\z", 1
    ).try_cast("date")


def _with_fields(lines_df: DataFrame) -> DataFrame:
    def unquote(field: Column) -> Column:
        content = replace(
            regexp_extract(field, f'^"({_QUOTED})', 1), lit('""'), lit('"')
        )
        return when(field.rlike(rf'^"{_QUOTED}"?\z'), content).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), "line"), lit(f',("{_QUOTED}[^,]*+|[^,]*+)'), 1
    )
    fields = when(col("line").contains('"'), transform(raw_fields, unquote)).otherwise(
        split("line", ",")
    )
    # The generator blocks predicate pushdown. With a plain projection, each filter would split the line again.
    return lines_df.withColumn("fields", explode(array(fields)))


def _get_field_text(index: int) -> Column:
    return nullif(get("fields", index), lit(""))


def _parse_field(index: int, field: StructField) -> Column:
    """Cast a field to its declared type, returning null if it is invalid.

    Numbers are validated first because the JVM would also accept ``12d``, ``0x1p4`` and ``Infinity``.
    """
    text = _get_field_text(index)
    if isinstance(field.dataType, IntegralType):
        text = when(text.rlike(r"^[+-]?\d+\z"), text)
    elif isinstance(field.dataType, FractionalType):
        text = when(text.rlike(rf"^(?:{DECIMAL_NUMBER}|NaN)\z"), text)
    return text.try_cast(field.dataType)


def _is_non_blank(line: Column) -> Column:
    return trim(line) != ""
