"""The two marts: the ranking of well-rated titles and the catalogue's language distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import MIN_RATING
from reelmart.functions.values import percent_of
from reelmart.operators.ordering import number_rows

RANKING_TABLE = "fct_top_content"
LANGUAGE_TABLE = "dim_languages"

# Silver may contain duplicate ids, so the remaining columns break ties.
_TIEBREAK_COLUMNS = (
    "title",
    "vote_count",
    "release_date",
    "original_language",
    "ingested_at",
)


def is_well_rated(min_rating: float = MIN_RATING) -> Column:
    """Check whether the rating meets the threshold, comparing both as 32-bit floats."""
    return F.col("vote_average") >= F.lit(min_rating).cast("float")


def ranking_order(*tiebreakers: Column | str) -> list[Column | str]:
    """Return the sort order: rating, then popularity, both descending, null popularity first."""
    return [F.desc("vote_average"), F.desc_nulls_first("popularity"), *tiebreakers]


def ranking_key(id_column: str) -> Column:
    """Return :func:`ranking_order` as a single sort key, where lower values rank higher."""
    return F.struct(-F.col("vote_average"), -F.col("popularity"), id_column)


def rank_by_type(content: DataFrame) -> DataFrame:
    """Assign unique, consecutive ranks within each content type, starting at 1 for the best."""
    order = ranking_order("content_id", *map(F.asc_nulls_last, _TIEBREAK_COLUMNS))
    return number_rows(content, ["content_type"], order, "rank_by_type", ties=True)


def ranking(content: DataFrame, min_rating: float = MIN_RATING) -> DataFrame:
    """Build the ranking mart: all well-rated rows, ranked within their content type."""
    return rank_by_type(content.filter(is_well_rated(min_rating)))


def sort_ranking(mart_df: DataFrame) -> DataFrame:
    """Sort the ranking for display, interleaving movies and series."""
    return mart_df.orderBy(*ranking_order("content_type", "rank_by_type"))


def count_by_language(
    content: DataFrame, group_columns: Sequence[str] = ("content_type",)
) -> DataFrame:
    """Count rows per language as ``nb_contenus``. Null languages form their own group."""
    return content.groupBy("original_language", *group_columns).agg(
        F.count("*").alias("nb_contenus")
    )


def type_total(group_columns: Sequence[str] = ("content_type",)) -> Column:
    """Sum ``nb_contenus`` per content type. Each window partition has one row per language."""
    return F.sum("nb_contenus").over(Window.partitionBy(*group_columns))


def with_language_share(
    counts: DataFrame, group_columns: Sequence[str] = ("content_type",)
) -> DataFrame:
    """Add ``pct_du_catalogue``, each language's percentage of its content type."""
    return counts.withColumn(
        "pct_du_catalogue", percent_of(F.col("nb_contenus"), type_total(group_columns))
    )


def languages(content: DataFrame) -> DataFrame:
    """Build the language mart from all staged rows, regardless of rating."""
    return with_language_share(count_by_language(content))


def sort_languages(mart_df: DataFrame) -> DataFrame:
    """Sort the language mart for display: by content type, then by descending count."""
    return mart_df.orderBy(
        "content_type", F.desc("nb_contenus"), F.asc_nulls_last("original_language")
    )
