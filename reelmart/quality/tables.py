"""Silver table audits: column profiling, freshness and reconciliation against a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StructField,
)

from reelmart.catalogue import Thresholds
from reelmart.models.silver import TITLE_KEY, clean_daily_records
from reelmart.operators.rows import truncate_string_columns

_RECONCILED_COLUMNS = ("title", "vote_average", "vote_count", "original_language")


def _to_common_type(field: StructField) -> Column:
    """Wrap a value in a struct type shared by all columns, preserving 64-bit integer precision."""
    value = F.col(field.name)
    field_types = {"text": "string", "whole": "bigint", "real": "double"}
    if isinstance(field.dataType, DateType):
        field_values = {"whole": F.unix_date(value)}
    elif isinstance(field.dataType, (IntegralType, BooleanType)):
        field_values = {"whole": value}
    elif isinstance(field.dataType, NumericType):
        field_values = {"real": value}
    else:
        field_values = {"text": value}
    return F.struct(
        F.lit(field.name).alias("column_name"),
        *(
            field_values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        ),
    )


def profile(table: DataFrame) -> DataFrame:
    """Profile each column: null, blank and exact distinct counts, top value frequency and range.

    The range uses the value for numbers, days since the epoch for dates and length for strings.
    One scan computes the value counts of all columns, and the profile is derived from them.
    """
    unpivoted = table.select(F.inline(F.array(*map(_to_common_type, table.schema))))
    zero_counts = table.sparkSession.range(1).select(
        F.explode(F.lit(table.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns).count().unionByName(zero_counts, True)
    )
    numeric_value = F.coalesce("real", "whole", F.length("text"))

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(row_count_if(numeric_value.isNull())).alias("n_null"),
        F.sum(row_count_if(F.trim("text") == "")).alias("n_blank"),
        F.count(numeric_value).alias("n_distinct"),
        F.max(row_count_if(numeric_value.isNotNull())).alias("top_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def check_freshness(table: DataFrame, as_of: date, max_age_days: int = 1) -> DataFrame:
    """Return one row classifying a silver table as ``fresh``, ``stale`` or ``mixed`` on ``as_of``.

    A load overwrites the whole table, so a mix of old and new rows suggests manual loads. Rows
    with a future or null date are ``misdated`` and do not count as a load.
    """
    age_days = F.datediff(F.lit(as_of), "ingested_at")
    load_stats = table.agg(
        F.count("*").alias("n_rows"),
        F.count_if(age_days > max_age_days).alias("n_stale"),
        F.count_if(age_days.isNull() | (age_days < 0)).alias("n_misdated"),
        F.max(F.when(age_days >= 0, F.col("ingested_at"))).alias("last_load"),
    )
    n_not_fresh = F.col("n_stale") + F.col("n_misdated")
    status = F.when(n_not_fresh == F.col("n_rows"), "stale").when(
        n_not_fresh > 0, "mixed"
    )
    return load_stats.withColumn("status", status.otherwise("fresh"))


def reconcile(
    catalogue: DataFrame,
    records: DataFrame,
    run_date: date,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compare each title's silver rows in ``catalogue`` with its clean record for ``run_date``."""
    snapshot = clean_daily_records(
        records.filter(F.col("ingest_date") == run_date), thresholds.min_votes
    )
    values = F.struct(*_RECONCILED_COLUMNS)
    expected = truncate_string_columns(snapshot, thresholds.max_chars).select(
        *TITLE_KEY, values.alias("due")
    )
    actual = (
        truncate_string_columns(
            catalogue.filter(F.col("id").isNotNull()), thresholds.max_chars
        )
        .groupBy(*TITLE_KEY)
        .agg(F.count("*").alias("n_stored"), F.first(values).alias("held"))
    )
    n_stored = F.coalesce("n_stored", F.lit(0))
    return expected.join(actual, list(TITLE_KEY), "full").select(
        "content_type",
        "id",
        n_stored.alias("n_stored"),
        F.when(n_stored == 0, "missing")
        .when(F.col("due").isNull(), "extra")
        .when(n_stored > 1, "repeated")
        .when(F.col("due") != F.col("held"), "different")
        .otherwise("equal")
        .alias("status"),
    )
