"""Simulate silver and ranking row counts under other settings without rerunning the pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import Thresholds
from reelmart.models.marts import is_well_rated
from reelmart.models.silver import (
    DEDUP_ORDER,
    HAS_ID_AND_TITLE,
    TITLE_DAY_KEY,
    is_usable,
)
from reelmart.operators.rows import first_per_key


def simulate_page_limits(
    records_df: DataFrame,
    page_limits: Sequence[int] = (1, 3, 10, 30, 100, 300, 1000, 10_000, 100_000),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count the titles a crawl of ``max_pages`` pages per feed would load, by type and day.

    The limit also affects which record survives deduplication. A title's first record in a feed is
    kept if its page is within the limit and no duplicate in a higher-priority feed is.
    """
    is_valid = is_usable(thresholds.min_votes)
    flagged_df = records_df.filter(F.col("id").isNotNull()).withColumns(
        {"usable": is_valid, "ranked": is_valid & is_well_rated(thresholds.min_rating)}
    )
    feed_window = Window.partitionBy(*TITLE_DAY_KEY).orderBy("feed")
    superseded_at_page = F.min("page").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_within_limit(limit: int) -> Column:
        is_selected = (F.col("page") <= limit) & ~(
            F.col("outranked_from") <= limit
        ).eqNullSafe(True)
        return F.struct(
            F.lit(limit).alias("max_pages"),
            F.count_if(is_selected & F.col("usable")).alias("n_silver"),
            F.count_if(is_selected & F.col("ranked")).alias("n_ranked"),
        )

    return (
        first_per_key(flagged_df, [*TITLE_DAY_KEY, "feed"], DEDUP_ORDER)
        .withColumn("outranked_from", superseded_at_page)
        .groupBy("content_type", "ingest_date")
        .agg(F.array(*map(count_within_limit, page_limits)).alias("totals"))
        .select("content_type", "ingest_date", F.inline("totals"))
    )


def simulate_thresholds(
    catalogue_df: DataFrame,
    vote_thresholds: Sequence[int] = (1, 10, 50, 100, 500, 1000),
    rating_thresholds: Sequence[float] = (6.0, 6.5, 7.0, 7.5, 8.0),
) -> DataFrame:
    """Count staging view and ranking rows for each content type and pair of thresholds.

    Rows are pre-aggregated once by the highest vote and rating thresholds they meet, so only that
    small set of counts is summed for each pair.
    """

    def bucket_by_threshold(column: str, thresholds: Sequence[float]) -> Column:
        typed_thresholds = (
            F.lit(threshold).cast(catalogue_df.schema[column].dataType)
            for threshold in thresholds
        )
        met_thresholds = (
            F.when(F.col(column) >= threshold, threshold)
            for threshold in typed_thresholds
        )
        return F.array_max(F.array(*met_thresholds)).alias(column)

    threshold_pairs = (
        F.struct(
            F.lit(votes).alias("min_votes"), F.lit(float(rating)).alias("min_rating")
        )
        for votes, rating in product(vote_thresholds, rating_thresholds)
    )
    is_staged = F.col("vote_count") >= F.col("min_votes")
    is_ranked = is_staged & (F.col("vote_average") >= F.col("min_rating").cast("float"))
    return (
        catalogue_df.filter(HAS_ID_AND_TITLE)
        .groupBy(
            "content_type",
            bucket_by_threshold("vote_count", vote_thresholds),
            bucket_by_threshold("vote_average", rating_thresholds),
        )
        .count()
        .select("*", F.inline(F.array(*threshold_pairs)))
        .groupBy("content_type", "min_votes", "min_rating")
        .agg(
            F.sum(F.when(is_staged, F.col("count")).otherwise(0)).alias("n_staged"),
            F.sum(F.when(is_ranked, F.col("count")).otherwise(0)).alias("n_ranked"),
        )
    )
