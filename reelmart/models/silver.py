"""Cleaning rules that transform raw records into silver rows.

A title can appear in several feeds, or several times in one. Deduplication runs before filtering,
so a title is dropped if its first record is invalid, even if a later duplicate would pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import MIN_VOTES, TITLE_COLUMNS, ContentType, Thresholds
from reelmart.functions.dates import to_iso_date
from reelmart.operators.rows import (
    conform_to_schema,
    first_by,
    first_per_key,
    truncate_string_columns,
)

# The filters are SQL strings so that views and jobs can share them. An empty title passes.
HAS_ID_AND_TITLE = "id IS NOT NULL AND title IS NOT NULL"

# Deduplication priority: popular sorts before top_rated, then by position in the feed.
POSITION_ORDER = ("feed", "page", "pos")
DEDUP_ORDER = (*POSITION_ORDER, "record_id")

# The id comes first because Spark sorts fastest when the leading column has high cardinality.
TITLE_KEY = ("id", "content_type")
TITLE_DAY_KEY = (*TITLE_KEY, "ingest_date")


def min_votes_condition(min_votes: int = MIN_VOTES) -> str:
    """Return the SQL predicate requiring enough votes for a meaningful rating."""
    return f"vote_count IS NOT NULL AND vote_count >= {min_votes:d}"


def usable_condition(min_votes: int = MIN_VOTES) -> str:
    """Return the SQL predicate combining all of silver's row filters."""
    return f"{HAS_ID_AND_TITLE} AND {min_votes_condition(min_votes)}"


def is_usable(min_votes: int = MIN_VOTES) -> Column:
    """Check whether a row has an id, a title and enough votes. The result is never null."""
    return F.expr(usable_condition(min_votes))


def with_content_type(df: DataFrame, content_type: ContentType) -> DataFrame:
    """Set ``content_type``, and add the type's missing columns as nulls."""
    missing_columns = {column: F.lit(None) for column in content_type.lacks}
    return df.withColumns({**missing_columns, "content_type": F.lit(content_type.name)})


def harmonize_columns(raw_df: DataFrame, content_type: ContentType) -> DataFrame:
    """Map one content type's source fields to the columns shared by both types."""
    renames = {
        source_field: column for column, source_field in content_type.feed_names.items()
    }
    return with_content_type(raw_df.withColumnsRenamed(renames), content_type)


def cast_raw_columns(records_df: DataFrame) -> DataFrame:
    """Parse the release date string as a date and cast the adult flag to 0 or 1."""
    return records_df.withColumns(
        {
            "release_date": to_iso_date(F.col("release_date")),
            "adult": F.col("adult").cast("int"),
        }
    )


def add_load_metadata(
    df: DataFrame, content_type: ContentType, run_date: date
) -> DataFrame:
    """Add the content type and load date to every row."""
    return df.withColumns(
        {"content_type": F.lit(content_type.name), "ingested_at": F.lit(run_date)}
    )


def deduplicate_records(decoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate one day's decoded records by id.

    Returns ``columns`` from each id's first record, and its record count as ``n_copies``.
    """
    value_columns = [column for column in columns if column != "id"]
    return (
        decoded_df.groupBy("id")
        .agg(
            first_by(POSITION_ORDER, *value_columns).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .select("id", "first.*", "n_copies")
    )


def build_silver_rows(
    deduplicated_df: DataFrame,
    content_type: ContentType,
    run_date: date,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Filter deduplicated records, truncate their strings and conform them to the silver schema."""
    usable_df = truncate_string_columns(
        deduplicated_df.filter(is_usable(thresholds.min_votes)), thresholds.max_chars
    )
    return conform_to_schema(
        add_load_metadata(usable_df, content_type, run_date), content_type.silver_schema
    )


def clean_daily_records(records_df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Reconstruct daily silver snapshots: one typed row per title and ``ingest_date``.

    Strings are not truncated. The result has at most one row per title and day, however many
    duplicates were ingested, which bounds the size of window partitions over a title's history.
    """
    # Validate before the shuffle, so the title column can be pruned if a report does not use it.
    flagged_df = records_df.filter(F.col("id").isNotNull()).withColumn(
        "usable", is_usable(min_votes)
    )
    usable_df = first_per_key(flagged_df, TITLE_DAY_KEY, DEDUP_ORDER).filter("usable")
    return cast_raw_columns(usable_df).select(
        "content_type", "ingest_date", *TITLE_COLUMNS
    )
