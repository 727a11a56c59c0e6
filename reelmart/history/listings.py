"""Feed overlap, streaks and retention. Computed from raw records so that every listing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import POPULAR, TOP_RATED
from reelmart.history.snapshots import with_adjacent_dates
from reelmart.models.silver import TITLE_KEY, TITLE_DAY_KEY
from reelmart.session import cut_lineage


def overlap(records_df: DataFrame) -> DataFrame:
    """Compute the Jaccard overlap of the popular and top-rated feeds per content type and day."""
    feed = F.col("feed")
    membership_df = (
        records_df.filter(F.col("id").isNotNull() & feed.isin(POPULAR, TOP_RATED))
        .groupBy(*TITLE_DAY_KEY)
        .agg(*(F.bool_or(feed == name).alias(name) for name in (POPULAR, TOP_RATED)))
    )
    n_both = F.count_if(F.col(POPULAR) & F.col(TOP_RATED))
    return membership_df.groupBy("content_type", "ingest_date").agg(
        F.count_if(POPULAR).alias("n_popular"),
        F.count_if(TOP_RATED).alias("n_top_rated"),
        n_both.alias("n_both"),
        (n_both / F.count("*")).alias("overlap"),
    )


def compute_feed_streaks(records_df: DataFrame) -> DataFrame:
    """Find each title's consecutive appearances in a feed, ignoring days the feed has no data."""
    listing_key = (*TITLE_KEY, "feed")
    # Keep null ids until the calendar is built: they show that the feed ran that day.
    daily_df = cut_lineage(
        records_df.groupBy(*listing_key, "ingest_date").agg(F.min("page").alias("page"))
    )
    days_listed = F.row_number().over(
        Window.partitionBy(*listing_key).orderBy("ingest_date")
    )
    return (
        with_adjacent_dates(daily_df, ["content_type", "feed"])
        .filter(F.col("id").isNotNull())
        .withColumn("days_missed", F.col("day_no") - days_listed)
        .groupBy("content_type", "feed", "id", "days_missed")
        .agg(
            F.min("ingest_date").alias("first_date"),
            F.max("ingest_date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.min("page").alias("best_page"),
            F.bool_or(F.col("next_date").isNull()).alias("ongoing"),
        )
        .drop("days_missed")
    )


def compute_cohort_retention(records_df: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of titles, grouped by their first week in a feed."""
    listing_key = (*TITLE_KEY, "feed")
    cohort_key = ("content_type", "feed", "cohort_week")
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every title appears in its first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("n_listed").over(Window.partitionBy(*cohort_key))
    return (
        records_df.filter(F.col("id").isNotNull())
        .select(*listing_key, F.trunc("ingest_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*listing_key)))
        .groupBy(*cohort_key, weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("n_listed"))
        .select(
            *cohort_key, "weeks_later", cohort_size.alias("cohort_size"), "n_listed"
        )
        .withColumn("retention", F.col("n_listed") / F.col("cohort_size"))
    )
