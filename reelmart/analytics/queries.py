"""Query entry points that run the reports and estimates against a capture."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import (
    browsing,
    lookalikes,
    provenance,
    ratings,
    sampling,
    sketches,
)
from reelmart.analytics.genres import compute_genre_distribution
from reelmart.analytics.what_if import simulate_page_limits, simulate_thresholds
from reelmart.catalogue import FEEDS
from reelmart.models.pages import in_snapshots, select_pages
from reelmart.models.staging import apply_staging_filter, exclude_duplicate_ids
from reelmart.session import scratch_path
from reelmart.sources.capture import RUN_DATE, Capture


def _load_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_staging_filter(Capture(spark, data_dir).catalogue())


def _load_staged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_staging_filter(
        exclude_duplicate_ids(Capture(spark, data_dir).catalogue())
    )


def top_titles_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated titles per content type, language and release decade."""
    return browsing.get_top_titles_by_category(_load_staged_titles(spark, data_dir))


def language_ranking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which languages are over- or under-represented among well-rated titles."""
    return browsing.compute_language_lift(_load_staged_rows(spark, data_dir))


def catalogue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of counts, votes and ratings by content type, language and release decade."""
    return browsing.build_catalogue_cube(_load_staged_rows(spark, data_dir))


def genre_share(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return title counts, percentages and ratings by genre and content type for ``run_date``."""
    capture = Capture(spark, data_dir)
    snapshot_df = capture.objects().filter(in_snapshots(FEEDS, run_date))
    return compute_genre_distribution(select_pages(snapshot_df), capture.genres())


def page_limit_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles each daily run would have loaded and ranked under different page limits."""
    return simulate_page_limits(Capture(spark, data_dir).records())


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging view and ranking rows under different vote and rating thresholds."""
    return simulate_thresholds(Capture(spark, data_dir).catalogue())


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bayesian average ratings so that titles with few votes cannot top the ranking."""
    return ratings.compute_weighted_ratings(_load_staged_titles(spark, data_dir))


def adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating of each language, decade and type, controlling for the other two."""
    return ratings.compute_adjusted_ratings(_load_staged_rows(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five titles with a similar synopsis for each well-rated title."""
    return lookalikes.find_similar_titles(_load_staged_titles(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared group id to listings of the same work under different ids."""
    return lookalikes.group_duplicate_listings(Capture(spark, data_dir).catalogue())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% stratified sample of the catalogue that covers every language."""
    return sampling.stratified_sample(
        exclude_duplicate_ids(Capture(spark, data_dir).catalogue())
    )


def ranking_provenance(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the source page and position of every title ranked on ``run_date``."""
    return provenance.get_ranking_provenance(
        Capture(spark, data_dir).objects(), run_date
    )


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles in the feeds, per language and in total."""
    return sketches.estimate_distinct_titles(Capture(spark, data_dir).records())


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct titles per feed from stored daily sketches."""
    sketch_store = sketches.ReachSketchStore(spark, scratch_path(spark, "reach"))
    sketch_store.summarize(Capture(spark, data_dir).records())
    return sketch_store.reach()


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating, vote count and popularity quantiles for each feed."""
    return sketches.estimate_score_quantiles(Capture(spark, data_dir).records())


def approx_title_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's percentile rank within its content type, for badges such as top 5%."""
    return sketches.estimate_percentile_ranks(_load_staged_titles(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's heavy hitters, such as a promoted title repeated on most pages."""
    return sketches.find_frequent_titles(Capture(spark, data_dir).records())
