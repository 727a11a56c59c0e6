"""Named queries that train and apply the models on a capture."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from reelmart.learning import forecasts, gaps, languages, segments, topics
from reelmart.models.silver import clean_daily_records
from reelmart.models.staging import exclude_duplicate_ids
from reelmart.sources.capture import RUN_DATE, Capture


def _load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclude_duplicate_ids(Capture(spark, data_dir).catalogue())


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every title, including those with too few votes to be ranked."""
    return gaps.predict_ratings(_load_titles(spark, data_dir))


def language_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the original language of every title, including those with a malformed code."""
    return languages.impute_languages(_load_titles(spark, data_dir))


def adult_flag_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every title for adult content, training on films because series lack the flag."""
    return gaps.score_adult(_load_titles(spark, data_dir))


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into eight audience segments by rating, votes and popularity."""
    return segments.segment(_load_titles(spark, data_dir))


def overview_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the synopses and assign each title its dominant topic."""
    return topics.tag_topics(_load_titles(spark, data_dir))


def popularity_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast next-day popularity over the held-out week ending on the run date."""
    clean_df = clean_daily_records(Capture(spark, data_dir).records())
    return forecasts.forecast_popularity(clean_df, cutoff=run_date - timedelta(days=7))


def chart_exit_prediction(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict each popular title's next-day exit probability for the last seven days."""
    records = Capture(spark, data_dir).records()
    return forecasts.predict_exits(records, cutoff=run_date - timedelta(days=6))
