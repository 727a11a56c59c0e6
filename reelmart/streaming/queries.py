"""Entry points that run each streaming job over all available data in a capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import scratch_path
from reelmart.sources.capture import Capture
from reelmart.streaming.alerts import FeedMatch, NewTitles, RatingCrossings
from reelmart.streaming.catalogue import LanguageShare, SilverUpsert, TopContent
from reelmart.streaming.intake import PageIngest, RecordDedup
from reelmart.streaming.monitoring import FeedHealth, FetchSessions


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Capture(spark, data_dir).records(stream=True)


def _new_root(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed page's records once and return ingestion counts per feed and day."""
    return PageIngest(
        Capture(spark, data_dir).objects(stream=True), _new_root(spark)
    ).catch_up()


def stream_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records with their lateness in days."""
    columns = ("content_type", "record_id", "feed", "ingest_date", "id", "landed_at")
    return RecordDedup(
        _records(spark, data_dir).select(*columns), _new_root(spark)
    ).catch_up()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live titles with their latest values, regardless of record arrival order."""
    live_titles = SilverUpsert(_records(spark, data_dir), _new_root(spark)).catch_up()
    return live_titles.drop("original_title", "overview", "adult")


def stream_top_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 live titles for each content type."""
    return TopContent(_records(spark, data_dir), _new_root(spark)).catch_up()


def stream_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language mart for the live titles."""
    return LanguageShare(_records(spark, data_dir), _new_root(spark)).catch_up()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's unusable and late records per one-hour sliding window and flag alerts."""
    return FeedHealth(_records(spark, data_dir), _new_root(spark)).catch_up()


def stream_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles listed in both feeds on the same day, with the time of the match."""
    return FeedMatch(_records(spark, data_dir), _new_root(spark)).catch_up()


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's request sessions, which show crawls, pauses and reruns."""
    responses = Capture(spark, data_dir).responses(stream=True)
    return FetchSessions(responses, _new_root(spark)).catch_up()


def stream_rating_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a title crossed the well-rated threshold in either direction."""
    return RatingCrossings(_records(spark, data_dir), _new_root(spark)).catch_up()


def stream_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles in the record streams that are not yet in the warehouse."""
    catalogue = Capture(spark, data_dir).catalogue()
    return NewTitles(_records(spark, data_dir), _new_root(spark), catalogue).catch_up()
