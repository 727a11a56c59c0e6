"""Named queries that run the history reports on a capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.history import changes, listings, marts, trends
from reelmart.models.silver import clean_daily_records
from reelmart.sources.capture import Capture
from reelmart.sources.warehouse import Warehouse


def _load_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_daily_records(Capture(spark, data_dir).records())


def title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of each title's name, release date and language."""
    versions_df = changes.update_versions(
        Warehouse.scratch(spark).mart, _load_clean_snapshots(spark, data_dir)
    )
    return versions_df.drop("last_seen")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily full snapshots into a change feed of added, removed and changed titles."""
    return changes.build_change_feed(_load_clean_snapshots(spark, data_dir))


def top_content_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rankings with each title's rank change since the previous ranking."""
    return marts.build_ranking_history(_load_clean_snapshots(spark, data_dir))


def language_share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's daily language distribution."""
    return marts.build_language_history(_load_clean_snapshots(spark, data_dir))


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's daily popularity and votes with the trailing week and flag spikes."""
    return trends.compute_title_trends(_load_clean_snapshots(spark, data_dir))


def rating_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new title's rating and votes as of 7, 14 and 28 days after release."""
    return trends.get_ratings_after_release(_load_clean_snapshots(spark, data_dir))


def vote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a title's votes fell or its rating changed more than new votes can explain."""
    return trends.detect_vote_anomalies(_load_clean_snapshots(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily title overlap between the popular and top-rated feeds."""
    return listings.overlap(Capture(spark, data_dir).records())


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's streaks of consecutive appearances in a feed."""
    return listings.compute_feed_streaks(Capture(spark, data_dir).records())


def title_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for weekly cohorts of titles entering a feed."""
    return listings.compute_cohort_retention(Capture(spark, data_dir).records())
