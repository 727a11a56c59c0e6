"""The staging layer: views over silver for downstream models.

Silver has no constraints and may be loaded manually, so staging reapplies the cleaning filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import CONTENT_TYPES, MIN_VOTES, ContentType
from reelmart.models.silver import TITLE_KEY, is_usable, usable_condition
from reelmart.operators.rows import find_duplicate_keys
from reelmart.operators.skew import lookup_join

# Besides its key, each view exposes the columns common to all silver tables.
VIEW_COLUMNS = tuple(
    name
    for name in CONTENT_TYPES[0].silver_schema.names
    if name != "id"
    and all(name in content_type.silver_schema.names for content_type in CONTENT_TYPES)
)

CONTENT_COLUMNS = (
    "content_id",
    "title",
    "content_type",
    "vote_average",
    "vote_count",
    "popularity",
    "release_date",
    "original_language",
    "ingested_at",
)


def build_view_query(
    content_type: ContentType, silver_table: str, min_votes: int = MIN_VOTES
) -> str:
    """Build the SQL query for a content type's staging view over ``silver_table``."""
    columns = ", ".join([f"id AS {content_type.view_key}", *VIEW_COLUMNS])
    return f"SELECT {columns} FROM {silver_table} WHERE {usable_condition(min_votes)}"


def to_content_schema(view_df: DataFrame, content_type: ContentType) -> DataFrame:
    """Conform a staging view to the schema shared by the marts.

    The view's content type overrides the stored column. Movies and series have separate id spaces,
    so downstream models identify a title by the composite key (``content_type``, ``content_id``).
    """
    key_columns = {
        "content_id": F.col(content_type.view_key),
        "content_type": F.lit(content_type.name),
    }
    return view_df.withColumns(key_columns).select(*CONTENT_COLUMNS)


def apply_staging_filter(
    catalogue_df: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Apply the staging views' filter, for analyses that read both silver tables directly."""
    return catalogue_df.filter(is_usable(min_votes)).withColumnRenamed(
        "id", "content_id"
    )


def exclude_duplicate_ids(catalogue_df: DataFrame) -> DataFrame:
    """Return the silver rows whose id is non-null and unique within their table.

    Duplicates are detected from the key alone. As long as they are few enough to broadcast,
    the rows themselves are not shuffled, and later filters are still pushed down to the scan.
    """
    non_null_df = catalogue_df.filter(F.col("id").isNotNull())
    return lookup_join(
        non_null_df, find_duplicate_keys(catalogue_df, TITLE_KEY), TITLE_KEY, "anti"
    )
