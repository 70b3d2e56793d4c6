"""Helpers shared by the tests."""

import json
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.schemas import TABLES, WIRE_TRANSACTION

NAN = math.nan
INF = math.inf
CSV_HEADER = ",".join(WIRE_TRANSACTION.fieldNames())


def get_data_folder(name: str) -> str:
    """Return the path of the named data folder under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def transaction(**overrides) -> tuple:
    """Build a sample transaction that passes every cleaning rule, then apply any column overrides."""
    defaults = {
        "step": 1,
        "type": "PAYMENT",
        "amount": 10.0,
        "nameorig": "C1",
        "oldbalanceorg": 100.0,
        "newbalanceorig": 90.0,
        "namedest": "M1",
        "oldbalancedest": 0.0,
        "newbalancedest": 0.0,
        "isfraud": 0,
        "isflaggedfraud": 0,
    }
    return tuple((defaults | overrides).values())


def as_json(row: tuple, **overrides) -> str:
    """Serialise a transaction as a JSON message or request body, adding or overriding the given fields."""
    return json.dumps(dict(zip(WIRE_TRANSACTION.fieldNames(), row)) | overrides)


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows. ``schema`` is a DDL string or a table name in ``TABLES``."""
    spark_schema = TABLES.get(schema, schema)
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.fieldNames(), row)) for row in rows],
        to_arrow_schema(spark_schema),
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), TABLES.get(schema, schema)
    )


def write_table(folder: Path, name: str, rows: Sequence[tuple]) -> str:
    """Write rows to a Parquet file in ``folder`` using the named table's schema, and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder / f"{name}.parquet")


def pairwise_auc(labels: Iterable, scores: Iterable[float]) -> float:
    """Compute ROC AUC by brute force, comparing every positive with every negative."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1) / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def as_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. NaN equals NaN, and doubles use a tolerance."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}; {mismatches[:2]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.9e}"))
    return (0, 0) if value is None else (2, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-14) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
