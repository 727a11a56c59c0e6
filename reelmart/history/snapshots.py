"""Snapshot ordering helpers. Runs can be missed, so adjacent snapshots may be days apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.models.silver import TITLE_KEY
from reelmart.session import broadcast_if_small


def title_days() -> WindowSpec:
    """Return a window partitioned by title key and ordered by ingest date."""
    return Window.partitionBy(*TITLE_KEY).orderBy("ingest_date")


def trailing_days_window(
    start: int, end: int, keys: Sequence[str] = TITLE_KEY
) -> WindowSpec:
    """Return a per-key window from ``start`` to ``end`` calendar days before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("ingest_date"))
        .rangeBetween(-start, -end)
    )


def with_adjacent_dates(
    df: DataFrame, partition_by: Sequence[str] = ("content_type",)
) -> DataFrame:
    """Add ``day_no``, ``previous_date`` and ``next_date`` from each group's distinct ingest dates.

    ``df`` is read twice, so it should be materialized. The calendar has one row per group and day.
    """
    join_keys = [*partition_by, "ingest_date"]
    window = Window.partitionBy(*partition_by).orderBy("ingest_date")
    calendar_columns = {
        "day_no": F.row_number().over(window),
        "previous_date": F.lag("ingest_date").over(window),
        "next_date": F.lead("ingest_date").over(window),
    }
    calendar_df = df.select(*join_keys).distinct().withColumns(calendar_columns)
    return df.join(broadcast_if_small(calendar_df), join_keys)
