"""Create the silver tables, populate them from existing data and inspect their layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import CONTENT_TYPES, ContentType
from reelmart.functions.values import map_lookup
from reelmart.models.silver import with_content_type
from reelmart.operators.rows import conform_to_schema, union_all
from reelmart.session import broadcast_if_small, run_concurrently, create_local_df
from reelmart.sources.warehouse import Namespace

SILVER_TABLES = tuple(content.table for content in CONTENT_TYPES)


def create_tables(silver: Namespace) -> None:
    """Drop both silver tables and recreate them empty with their declared schemas."""

    def recreate_table(content: ContentType) -> None:
        silver.drop(content.table)
        silver.replace(
            content.table,
            create_local_df(silver.spark, [], content.silver_schema.toDDL()),
        )

    run_concurrently(silver.spark, recreate_table, CONTENT_TYPES)


def overwrite_tables(
    silver: Namespace, source_dfs: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Overwrite both silver tables, matching source columns by name, and return the row counts."""

    def overwrite_table(content: ContentType) -> tuple[str, int]:
        table = content.table
        return table, silver.replace(
            table, conform_to_schema(source_dfs[table], content.silver_schema)
        )

    return dict(run_concurrently(silver.spark, overwrite_table, CONTENT_TYPES))


def row_counts(namespace: Namespace, tables: Sequence[str]) -> DataFrame:
    """Return the row count of each named table or view as ``nb_lignes`` (0 if empty)."""
    n_rows = F.count("*").alias("nb_lignes")
    return union_all(
        namespace.read(table).select(F.lit(table).alias("table_name"), n_rows)
        for table in tables
    )


def initialize_tables(
    silver: Namespace, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Recreate the silver tables and report row counts before and after loading ``source_dfs``."""
    create_tables(silver)
    initial_counts = dict(row_counts(silver, SILVER_TABLES).collect())
    overwrite_tables(silver, source_dfs)
    column_counts = {table: len(silver.read(table).columns) for table in SILVER_TABLES}
    table_col = F.col("table_name")
    return row_counts(silver, SILVER_TABLES).select(
        table_col,
        map_lookup(table_col, column_counts).alias("n_columns"),
        map_lookup(table_col, initial_counts).cast("bigint").alias("n_rows_created"),
        "nb_lignes",
    )


def describe_table(namespace: Namespace, table: str) -> DataFrame:
    """Return one row per table column with its 1-based position, data type and non-null count."""
    df = namespace.read(table)
    column_stats = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(field.name).alias("n_filled"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def read_with_file_numbers(silver: Namespace) -> DataFrame:
    """Read all silver rows with ``file_no``, the 1-based index of each row's file in its table.

    Files are ordered by the task number and per-task file counter that Spark puts in their names.
    """
    file_name = F.col("_metadata.file_name")
    silver_df = union_all(
        with_content_type(
            silver.read(content.table).withColumn("_file", file_name), content
        )
        for content in CONTENT_TYPES
    )
    file_sort_keys = (
        F.regexp_extract("_file", r"^part-(\d+)-.*c(\d+)\.", group).cast("int")
        for group in (1, 2)
    )
    file_no = F.row_number().over(
        Window.partitionBy("content_type").orderBy(*file_sort_keys)
    )
    distinct_files = silver_df.select("content_type", "_file").distinct()
    file_numbers = distinct_files.select("_file", file_no.alias("file_no"))
    return silver_df.join(broadcast_if_small(file_numbers), "_file").drop("_file")
