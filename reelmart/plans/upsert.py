"""Upsert the latest state of each title into silver, retaining titles no longer in the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import CONTENT_TYPES, ContentType, Thresholds
from reelmart.models.silver import TITLE_KEY, clean_daily_records, with_content_type
from reelmart.operators.rows import (
    conform_to_schema,
    first_per_key,
    union_all,
    truncate_string_columns,
)
from reelmart.operators.skew import lookup_join
from reelmart.session import cut_lineage, run_concurrently
from reelmart.sources.warehouse import Namespace


def get_latest_clean_records(
    records: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each title's latest clean record as a silver row, with its date as ``ingested_at``."""
    daily = clean_daily_records(records, thresholds.min_votes).withColumnRenamed(
        "ingest_date", "ingested_at"
    )
    return truncate_string_columns(
        first_per_key(daily, TITLE_KEY, [F.desc("ingested_at")]), thresholds.max_chars
    )


def merge(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source``, which has one row per id, into ``target`` and add an ``action`` column.

    A new id is ``inserted``. An existing id is ``updated`` if the source row is newer than all of
    its target rows, which that row then replaces. Every other target row is ``kept``.
    """
    target_stats = target.groupBy("id").agg(
        F.max("ingested_at").alias("stored_at"), F.count("*").alias("n_stored")
    )
    action = F.when(F.col("n_stored").isNull(), "inserted").otherwise("updated")
    changes = cut_lineage(
        source.join(target_stats, "id", "left")
        .filter(
            F.col("stored_at").isNull() | (F.col("stored_at") < F.col("ingested_at"))
        )
        .select(*source.columns, action.alias("action"))
    )
    unchanged = lookup_join(target, changes.select("id"), ["id"], "anti")
    return unchanged.withColumn("action", F.lit("kept")).unionByName(changes)


def upsert_silver(
    silver: Namespace,
    records: DataFrame,
    thresholds: Thresholds = Thresholds(),
    contents: Sequence[ContentType] = CONTENT_TYPES,
) -> DataFrame:
    """Merge ``records`` into the silver tables and return all their rows with the ``action`` taken.

    Each table is replaced atomically, and the merge is idempotent. In the result, ``content_type``
    identifies the row's table, overriding any value stored in a ``kept`` row.
    """
    latest = get_latest_clean_records(records, thresholds)

    def upsert_table(content: ContentType) -> DataFrame:
        schema = content.silver_schema
        source = conform_to_schema(
            latest.filter(F.col("content_type") == content.name), schema
        )
        merged = merge(silver.snapshot(content.table), source)
        silver.replace(content.table, conform_to_schema(merged, schema))
        return with_content_type(merged, content)

    return union_all(run_concurrently(silver.spark, upsert_table, contents))


def count_actions(merged: DataFrame) -> DataFrame:
    """Count the inserted, updated and kept rows per content type."""
    counts = (
        F.count_if(F.col("action") == action).alias(f"n_{action}")
        for action in ("inserted", "updated", "kept")
    )
    return merged.groupBy("content_type").agg(*counts)
