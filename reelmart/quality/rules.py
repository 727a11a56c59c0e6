"""Evaluate declared not-null and unique rules, and find the rows that violate them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.rows import find_duplicate_keys, union_all
from reelmart.operators.skew import lookup_join
from reelmart.sources.declared import NOT_NULL, SILVER, UNIQUE


class Rule(NamedTuple):
    """A ``not_null`` or ``unique`` constraint on ``column`` of ``table``."""

    table: str
    column: str
    kind: str


SILVER_RULES = tuple(
    Rule(table, column, kind)
    for table in SILVER.tables
    for column, column_spec in SILVER.columns(table).items()
    for kind in column_spec.rules
)


def evaluate_rules(
    rules: Sequence[Rule], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per rule with its number of ``failures`` and whether it ``passed``.

    Not-null rules count one failure per null row and share one scan per table. Unique rules count
    one failure per duplicated value and ignore nulls.
    """
    rules = [Rule(*rule) for rule in rules]
    if unknown := {rule.kind for rule in rules} - {NOT_NULL, UNIQUE}:
        raise ValueError(f"unknown kinds of rule: {sorted(unknown)}")

    null_counts: dict[str, list[Column]] = {}
    results = []
    for rule in rules:
        if rule.kind == NOT_NULL:
            n_null = F.count_if(F.col(rule.column).isNull())
            null_counts.setdefault(rule.table, []).append(_result_struct(rule, n_null))
        else:
            duplicate_keys = find_duplicate_keys(read_table(rule.table), [rule.column])
            results.append(
                _aggregate_results(duplicate_keys, [_result_struct(rule, F.count("*"))])
            )
    results += [
        _aggregate_results(read_table(table), counts)
        for table, counts in null_counts.items()
    ]
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def _result_struct(rule: Rule, failures: Column) -> Column:
    return F.struct(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.kind).alias("rule"),
        failures.alias("failures"),
    )


def _aggregate_results(df: DataFrame, results: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def find_null_violations(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column named in ``column_name``."""
    null_cols = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in columns))
    )
    any_null = " OR ".join(f"{name} IS NULL" for name in columns)
    return table.filter(any_null).withColumn("column_name", F.explode(null_cols))


def find_duplicate_ids(df: DataFrame, key_cols: Sequence[str] = ("id",)) -> DataFrame:
    """Find duplicate keys in silver rows. A single variant means the rows are exact duplicates.

    Duplicates are detected from the key columns alone. Only their rows are then compared in full.
    """
    duplicate_rows = lookup_join(
        df, find_duplicate_keys(df, key_cols), key_cols, "semi"
    )
    return (
        duplicate_rows.groupBy(*df.columns)
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("n_records"),
            F.count("*").alias("n_variants"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
