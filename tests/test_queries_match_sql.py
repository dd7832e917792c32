"""Tests that each query with a reference SQL file matches the result of that SQL in DuckDB."""

from __future__ import annotations

from importlib import import_module
from pathlib import Path

import pytest

import lmfeed.queries
from lmfeed.queries.statements import load_sql
from tests.helpers import assert_matches_sql, data_dir, physical_plan

SQL_FILES = sorted(
    path
    for path in Path(lmfeed.queries.__file__).parent.glob("*/*.sql")
    if path.parent.name != "shared"
)
pytestmark = pytest.mark.parametrize("path", SQL_FILES, ids=lambda path: path.stem)


def assert_query_matches_sql(spark, sql_path: Path, tables_dir: str):
    query = getattr(
        import_module(f"lmfeed.queries.{sql_path.parent.name}"), sql_path.stem
    )
    result = query(spark, tables_dir)
    assert_matches_sql(result, load_sql(sql_path), tables_dir)
    return result


def test_matches_sql_on_sample_tables(spark, path):
    assert_query_matches_sql(spark, path, data_dir("sf0.001"))


def test_matches_sql_on_edge_cases_with_scalable_plan(
    spark, path, awkward_dir, as_if_large
):
    plan = physical_plan(assert_query_matches_sql(spark, path, awkward_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Exchange SinglePartition" not in plan


def test_matches_sql_on_empty_tables(spark, path, empty_dir):
    assert_query_matches_sql(spark, path, empty_dir)
