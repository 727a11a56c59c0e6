"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.named_queries import with_shared_ctes

TABLES = (
    "feeds",
    "genres",
    "feed_responses",
    "bronze_pages",
    "movie_records",
    "series_records",
    "warehouse_movies",
    "warehouse_series",
)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a capture's tables."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> list:
    """Build a sort key with floats last, so that rounding errors do not affect row order."""
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{cell + 0.0:.9g}" if isinstance(cell, float) else str(cell)
        for cell in floats_last
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).replace("Etc/", "")) for field in table.schema]


def assert_same_rows(
    actual: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, including duplicate counts."""
    result = actual.toArrow()
    assert _column_types(result) == _column_types(expected)
    rows = to_tuples(result)
    expected_rows = to_tuples(expected)
    assert len(rows) == len(expected_rows)
    if not ordered:
        rows = sorted(rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, expected_row in zip(rows, expected_rows, strict=True):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def run_sql_with_ctes(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query that uses the shared CTEs."""
    return run_sql(data_dir, with_shared_ctes(query)).to_pandas()
