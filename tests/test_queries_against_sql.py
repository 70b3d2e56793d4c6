"""Check that every query with a ``*_SQL`` constant matches DuckDB's result for that SQL."""

import inspect

import pytest

from fraudlens.plans.catalogue import ready_made_queries
from fraudlens.schemas import TABLES
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    write_table,
)

QUERIES = [
    pytest.param(query, sql, id=name)
    for name, query in ready_made_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]

pytestmark = pytest.mark.parametrize(("query", "sql"), QUERIES)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(folder, name, [])
    return str(folder)


def test_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, connect_duckdb(data_dir), sql)
    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


def test_matches_sql_on_edge_cases(spark, odd_dir, many_ranges, query, sql):
    assert_matches_sql(query(spark, odd_dir), connect_duckdb(odd_dir), sql)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), connect_duckdb(empty_dir), sql)
