"""Tests that every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

from importlib import resources

import pytest

from reelmart.named_queries import PACKAGES, discover_queries, get_reference_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
ORDERED_QUERIES = {
    "top_content",
    "language_share",
    "order_top_content",
    "order_languages",
}
QUERIES_REQUIRING_PAGES = {
    "silver_movies",
    "silver_series",
    "silver_load",
    "daily_refresh",
    "daily_refresh_restart",
    "run_lineage",
}
FIXED_ROW_COUNTS = {
    "column_profile": 23,
    "create_silver_tables": 23,
    "data_dictionary": 59,
    "model_lineage": 10,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_same_rows(
        query(spark, data_dir),
        run_sql(data_dir, get_reference_sql(query)),
        name in ORDERED_QUERIES,
    )


def test_every_sql_file_belongs_to_a_query():
    sql_dirs = [resources.files(f"reelmart.{package}") / "sql" for package in PACKAGES]
    files = {
        file.name
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
    assert files == {f"{name}.sql" for name in QUERIES_WITH_SQL} | {"shared_steps.sql"}
