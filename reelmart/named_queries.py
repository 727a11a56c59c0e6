"""Look up queries and their reference SQL by name.

A query is a public function of ``(spark, data_dir)`` in a package's ``queries`` module. If it can
be expressed in SQL, ``sql/NAME.sql`` next to that module holds a reference implementation in
DuckDB's dialect, not tuned for scale. The tests compare each query with its reference SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "models",
    "quality",
    "history",
    "analytics",
    "learning",
    "streaming",
)


def discover_queries(packages: Sequence[str] = PACKAGES) -> dict[str, Query]:
    """Return all queries defined in ``packages``, keyed by name."""
    modules = [import_module(f"reelmart.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL over a capture's tables, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """A statement behind the common table expressions of ``models/sql/shared_steps.sql``."""
    cte_file = resources.files("reelmart.models") / "sql" / "shared_steps.sql"
    return f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{statement})"
