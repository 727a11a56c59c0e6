"""Daily history of both marts, with changes between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import MIN_RATING
from reelmart.history.snapshots import title_days, with_adjacent_dates
from reelmart.models.marts import (
    ranking_order,
    count_by_language,
    is_well_rated,
    with_language_share,
)
from reelmart.operators.ordering import number_rows
from reelmart.session import cut_lineage

_SNAPSHOT_KEYS = ("content_type", "ingest_date")


def build_ranking_history(
    snapshots_df: DataFrame, min_rating: float = MIN_RATING
) -> DataFrame:
    """Build daily rankings with each title's rank in the previous ranking and best rank to date."""
    well_rated_df = snapshots_df.filter(is_well_rated(min_rating))
    ranked_df = number_rows(
        well_rated_df.select(*_SNAPSHOT_KEYS, "id", "vote_average", "popularity"),
        _SNAPSHOT_KEYS,
        ranking_order("id"),
        "rank_by_type",
    )
    window = title_days()
    was_ranked = F.lag("ingest_date").over(window) == F.col("previous_date")
    previous_rank = F.when(was_ranked, F.lag("rank_by_type").over(window))
    return with_adjacent_dates(ranked_df).select(
        *_SNAPSHOT_KEYS,
        F.col("id").alias("content_id"),
        "vote_average",
        "rank_by_type",
        previous_rank.alias("previous_rank"),
        (previous_rank - F.col("rank_by_type")).alias("places_gained"),
        F.min("rank_by_type").over(window).alias("best_rank"),
    )


def build_language_history(snapshots_df: DataFrame) -> DataFrame:
    """Build the daily language distribution, with count changes since the previous snapshot."""
    shares_df = cut_lineage(
        with_language_share(
            count_by_language(snapshots_df, _SNAPSHOT_KEYS), _SNAPSHOT_KEYS
        )
    )
    window = Window.partitionBy("content_type", "original_language").orderBy(
        "ingest_date"
    )
    previous_count = F.when(
        F.lag("ingest_date").over(window) == F.col("previous_date"),
        F.lag("nb_contenus").over(window),
    ).when(F.col("previous_date").isNotNull(), 0)
    return with_adjacent_dates(shares_df).select(
        *_SNAPSHOT_KEYS,
        "original_language",
        "nb_contenus",
        "pct_du_catalogue",
        (F.col("nb_contenus") - previous_count).alias("count_change"),
    )
