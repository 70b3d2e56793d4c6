"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="fraudlens-")


def create_workspace(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder under the shared folder. It is deleted when the application ends."""
    folder = (
        Folder(spark, get_shared_folder(spark))
        / f"fraudlens-{purpose}-{uuid.uuid4().hex}"
    )
    return folder.create_temporary().path


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back, truncating its lineage."""
    spark = rows.sparkSession
    path = f"{create_workspace(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python records, with size statistics available to the optimiser."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
