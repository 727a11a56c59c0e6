"""Build the warehouse's data dictionary from catalog metadata."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from reelmart.plans.modelling import MARTS, VIEWS
from reelmart.plans.tables import SILVER_TABLES
from reelmart.session import run_concurrently, create_local_df
from reelmart.sources.warehouse import Namespace, Warehouse

_SCHEMA = (
    "layer string, relation string, column_name string, position int, n_rows bigint, "
    "rules string, relation_description string, column_description string"
)


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of every silver table, staging view and mart, with descriptions."""
    layers = (
        ("silver", warehouse.silver, SILVER_TABLES),
        ("staging", warehouse.staging, VIEWS),
        ("mart", warehouse.mart, MARTS),
    )
    relations = [
        (layer, namespace, name) for layer, namespace, names in layers for name in names
    ]
    entries = run_concurrently(
        warehouse.spark, lambda relation: list(_entries(*relation)), relations
    )
    return create_local_df(
        warehouse.spark, [row for rows in entries for row in rows], _SCHEMA
    )


def _entries(layer: str, namespace: Namespace, name: str) -> Iterator[tuple]:
    df = namespace.read(name)
    declared_cols = namespace.declared.columns(name)
    n_rows = df.count()
    description = namespace.description(name)
    for position, field in enumerate(df.schema, start=1):
        rules = (
            ",".join(declared_cols[field.name].rules)
            if field.name in declared_cols
            else ""
        )
        comment = field.metadata.get("comment")
        yield layer, name, field.name, position, n_rows, rules or None, description, comment
