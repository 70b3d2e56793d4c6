"""Recursively read all data files in a directory, including those that Spark's file listing skips."""

import re
from collections.abc import Sequence
from itertools import count, islice

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    unix_micros,
    url_decode,
)
from pyspark.sql.types import StructType

from fraudlens.functions.timestamps import from_epoch_micros
from fraudlens.schemas import FILE_ARCHIVE
from fraudlens.sources.filesystem import Folder, escape_glob
from fraudlens.sources.workspace import create_literal_df, create_workspace

MAX_HIDDEN_FILES = 10_000
_ANY_AGE = "3650000d"
# Metadata and temporary files created by Hadoop, Spark, this library and desktop tools.
_BOOKKEEPING = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_pending-.*|\..*\.crc|\.DS_Store|\.git.*"
)


class TextFolder:
    """Reader for the text files under a directory, optionally restricted to the paths in ``only``.

    Spark readers skip names that start with ``_`` or ``.``, so these files are first staged in the shared workspace
    under visible names. Exceeding ``MAX_HIDDEN_FILES`` raises an error rather than silently dropping files.
    """

    def __init__(
        self, spark: SparkSession, path: str, only: Sequence[str] | None = None
    ):
        self._folder = Folder(spark, path)
        self._locations = [
            escape_glob(location) for location in ([path] if only is None else only)
        ]
        self._hidden = list_hidden_files(self._folder) if only is None else []
        self._copies = (
            Folder(spark, create_workspace(spark, "hidden")) if self._hidden else None
        )
        for index, name in enumerate(self._hidden):
            (self._folder / name).copy_to(self._copies / str(index))

    def scan(self, **options: str | bool) -> DataFrame:
        """Read with Spark's text source, returning each ``value`` with its file's ``path``, ``modified_at`` and ``size``.

        ``block_start`` is the byte offset of the file split that the value was read from.
        """
        return self._scan(
            self._folder.spark.read.format("text").options(**options), col("value")
        )

    def scan_as_stored(self) -> DataFrame:
        """Read like ``scan(wholetext=True)``, but without decompression and with much lower per-file overhead."""
        return self._scan(
            self._folder.spark.read.format("binaryFile"), col("content").cast("string")
        )

    def _scan(self, reader: DataFrameReader, value: Column) -> DataFrame:
        spark = self._folder.spark
        reader = reader.option("recursiveFileLookup", True)
        columns = [
            from_epoch_micros(unix_micros("_metadata.file_modification_time")).alias(
                "modified_at"
            ),
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_block_start").alias("block_start"),
            value.alias("value"),
        ]
        visible_df = reader.load(self._locations).select(
            self._below("_metadata.file_path"), *columns
        )
        if not self._hidden:
            return visible_df
        path_lookup = [
            {"copy": str(index), "path": name}
            for index, name in enumerate(self._hidden)
        ]
        staged_df = reader.load(self._copies.path).select(
            col("_metadata.file_name").alias("copy"), *columns
        )
        hidden_df = staged_df.join(
            broadcast(
                create_literal_df(spark, path_lookup, "copy string, path string")
            ),
            "copy",
        )
        return visible_df.unionByName(hidden_df.drop("copy"))

    def as_archive(self) -> DataFrame:
        """Return one row per file. Scans skip empty files, so those are added from the file listing."""
        spark = self._folder.spark
        contents_df = self.scan(wholetext=True)
        files_df = spark.read.load(
            self._locations, "binaryFile", recursiveFileLookup=True
        )
        listing_df = create_literal_df(
            spark, [{"uri": uri} for uri in files_df.inputFiles()], "uri string"
        )
        skipped_df = listing_df.select(self._below("uri")).subtract(
            files_df.select(self._below("_metadata.file_path"))
        )
        empty_files = [name for (name,) in skipped_df.collect()]
        empty_files += [
            name for name in self._hidden if not (self._folder / name).size()
        ]
        empty_rows = [
            {
                "path": name,
                "modified_at": (self._folder / name).modified_at().replace(tzinfo=None),
                "content": "",
            }
            for name in empty_files
        ]
        return create_literal_df(spark, empty_rows, FILE_ARCHIVE).union(
            contents_df.select("path", "modified_at", "value")
        )

    def _below(self, uri: str) -> Column:
        encoded_path = regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
        # Escape "+" first: it is literal in a file URI, but URL decoding would turn it into a space.
        absolute_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return substr(
            absolute_path, lit(len(self._folder.absolute_path().rstrip("/")) + 2)
        ).alias("path")


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a directory and its subdirectories, regardless of modification time.

    With the default ``maxFileAge``, Spark silently skips files over a week older than the newest it has seen.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=_ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder, file_format, schema)


def list_hidden_files(folder: Folder) -> list[str]:
    """Return the relative paths of data files under ``folder`` with a path component starting with ``_`` or ``.``."""
    hidden_paths: set[str] = set()
    for depth in count():
        for name in filter(_is_data_file, folder.matching("*/" * depth + "[_.]*")):
            hidden_paths.update(
                islice(
                    filter(_is_data_file, folder.files_at(name)), MAX_HIDDEN_FILES + 1
                )
            )
            if len(hidden_paths) > MAX_HIDDEN_FILES:
                raise ValueError(
                    f"{folder.path} has over {MAX_HIDDEN_FILES} hidden files, such as {min(hidden_paths)}"
                )
        if not folder.has_match("*/" * (depth + 1) + "*"):
            return sorted(hidden_paths)


def _is_data_file(path: str) -> bool:
    return not any(map(_BOOKKEEPING.fullmatch, path.split("/")))
