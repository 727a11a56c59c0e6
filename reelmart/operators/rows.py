"""Helpers to union, deduplicate, filter and truncate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unused_column_name(rows: DataFrame, prefix: str = "_work") -> str:
    """Return a temporary column name or prefix that no column of ``rows`` starts with."""
    names = (f"{prefix}{suffix}" for suffix in count())
    return next(
        name
        for name in names
        if not any(c.lower().startswith(name) for c in rows.columns)
    )


def spread(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition rows evenly before work that costs far more per row than a shuffle.

    A scan is split by compressed bytes and row groups, which poorly predicts how much text a task
    gets. Adaptive query execution picks the number of partitions.
    """
    return rows.repartition(unique_key)


def top_k_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based rank in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle: a task emits at most
    ``k`` rows per key, so a hot key never overloads one task. This holds for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``; above that, use ``ordering.number_rows``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, deduplicating before the shuffle; see :func:`top_k_per_key`."""
    rank_col = unused_column_name(rows, "_place")
    return top_k_per_key(rows, keys, order, 1, rank_col).drop(rank_col)


def first_by(order: Sequence[Column | str], *columns: Column | str) -> Column:
    """Aggregate a group to a struct of ``columns`` from its first row in ascending ``order``."""
    return F.min_by(F.struct(*columns), F.struct(*order))


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys that occur more than once, ignoring keys that contain a null."""
    key_not_null = reduce(and_, (F.col(column).isNotNull() for column in keys))
    key_counts = (
        rows.filter(key_not_null).groupBy(*keys).agg(F.count("*").alias("_n_rows"))
    )
    return key_counts.filter(F.col("_n_rows") > 1).drop("_n_rows")


def truncate_string_columns(rows: DataFrame, max_chars: int) -> DataFrame:
    """Truncate every string column to ``max_chars`` code points."""
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns(
        {name: F.substring(name, 1, max_chars) for name in string_cols}
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in ``schema`` order and cast them to its types."""
    return rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))
