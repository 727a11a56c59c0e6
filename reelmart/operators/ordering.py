"""Exact ranks and medians of groups that are too large for one task.

A window partitioned by content type would sort half the catalogue in one task, so the rows are
range-partitioned instead. Each partition numbers its own rows, and an offset table with one row per
partition and group records how many of the group's rows are in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelmart.session import broadcast_if_small, cut_lineage


def range_sort(
    rows: DataFrame, order: Sequence[Column | str], ties: bool = False
) -> DataFrame:
    """Sort ``rows`` globally by range-partitioning and then sorting within each partition.

    Set ``ties`` if many rows may share the same sort key. A hash of their numeric columns and
    source partition ID then breaks ties, so that they can span several partitions. The hash does
    not depend on row order, so a retried task sends the same rows to the same partitions.
    """
    if not ties:
        return rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return (
        rows.withColumn("_tie", F.xxhash64(F.spark_partition_id(), *numeric_cols))
        .repartitionByRange(*order, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*order)
    )


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    *,
    ties: bool = False,
) -> DataFrame:
    """Add a 1-based, 64-bit row number per group, sorted by ``order``, like ``row_number``.

    See :func:`range_sort` for ``ties``.
    """
    sorted_df = _slice(rows, group_cols, order, ties)
    row_number = F.col("_before") + F.col("_serial") - F.col("_first_serial") + 1
    with_offsets = sorted_df.join(
        _partition_offsets(sorted_df, F.count("*")), ["_slice", "_group"]
    )
    return with_offsets.select(*rows.columns, row_number.alias(output_col))


def middle_values(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return each group's lower and upper median as ``low_middle`` and ``high_middle``.

    The two are equal for groups of odd size. ``histogram`` has one row per group and non-null
    ``value_col``, with that value's frequency in ``count_col``.
    """
    sorted_df = _slice(
        histogram.select(*group_cols, value_col, count_col),
        group_cols,
        [value_col],
        ties=False,
    )
    partition_window = Window.partitionBy("_slice", "_group").orderBy(value_col)
    cumulative_count = F.col("_before") + F.sum(count_col).over(partition_window)
    twice_cumulative = F.col("_reached") * 2
    total = F.col("_total")
    return (
        sorted_df.join(
            _partition_offsets(sorted_df, F.sum(count_col)), ["_slice", "_group"]
        )
        .withColumn("_reached", cumulative_count)
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(twice_cumulative >= total, F.col(value_col))).alias(
                "low_middle"
            ),
            F.min(F.when(twice_cumulative > total, F.col(value_col))).alias(
                "high_middle"
            ),
        )
    )


def _slice(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    ties: bool,
) -> DataFrame:
    """Range-sort the rows and add their group key, partition ID and row ID.

    The result is checkpointed because the partition boundaries come from a random sample.
    """
    helper_cols = {
        "_group": F.struct(*group_cols),
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return cut_lineage(
        range_sort(rows, [*group_cols, *order], ties).withColumns(helper_cols)
    )


def _partition_offsets(sorted_df: DataFrame, size_agg: Column) -> DataFrame:
    """Compute each group's starting offset in each partition, and its total size."""
    window = Window.partitionBy("_group")
    return broadcast_if_small(
        sorted_df.groupBy("_slice", "_group")
        .agg(size_agg.alias("_size"), F.min("_serial").alias("_first_serial"))
        .select(
            "_slice",
            "_group",
            "_first_serial",
            (F.sum("_size").over(window.orderBy("_slice")) - F.col("_size")).alias(
                "_before"
            ),
            F.sum("_size").over(window).alias("_total"),
        )
    )
