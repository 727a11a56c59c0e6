"""Next-day forecasts. Features use only past data, and nothing after ``cutoff`` is trained on."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import POPULAR
from reelmart.history.snapshots import trailing_days_window, title_days
from reelmart.learning import features
from reelmart.models.silver import TITLE_DAY_KEY
from reelmart.session import broadcast_if_small, checkpoint_with_metric, cut_lineage

# Log popularity this far above the 7-day rolling median is treated as a transient spike.
_SPIKE_THRESHOLD = 0.5
_TYPICAL_PAGE_SIZE = 20


def _build_feature_array(columns: Sequence[Column]) -> Column:
    return F.array(
        *(F.coalesce(column.cast("double"), F.lit(0.0)) for column in columns)
    )


def _prepare_features(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, n_labelled = checkpoint_with_metric(df, F.count("label"))
    return (
        checkpointed_df.withColumn("features", array_to_vector(F.col("signals"))),
        n_labelled,
    )


def forecast_popularity(clean_df: DataFrame, cutoff: date) -> DataFrame:
    """Forecast next-day popularity for every observation on or after ``cutoff``.

    Popularity is noisy and reverts after spikes, so the model predicts the change in log popularity
    from the deviation from the title's previous value, 7-day median and 28-day mean.
    """
    log_pop = F.log("popularity")
    day = F.col("ingest_date")
    title_window = title_days()
    median_diff = (
        F.percentile_approx(log_pop, 0.5).over(trailing_days_window(6, 0)) - log_pop
    )
    has_label = (F.lead(day).over(title_window) == F.date_add(day, 1)) & (day < cutoff)
    feature_cols = [
        F.lag(log_pop).over(title_window) - log_pop,
        median_diff,
        F.least(median_diff + _SPIKE_THRESHOLD, F.lit(0.0)),
        F.avg(log_pop).over(trailing_days_window(27, 0)) - log_pop,
    ]
    features_df, n_labelled = _prepare_features(
        clean_df.filter(F.col("popularity") > 0).select(
            *TITLE_DAY_KEY,
            "popularity",
            _build_feature_array(feature_cols).alias("signals"),
            F.when(has_label, F.lead(log_pop).over(title_window) - log_pop).alias(
                "label"
            ),
        )
    )
    return (
        features.with_ridge_prediction(
            features_df, n_labelled, shrinkage=0.1, default=0.0
        )
        .filter(day >= cutoff)
        .select(
            "content_type",
            "id",
            F.date_add(day, 1).alias("forecast_date"),
            F.col("popularity").alias("last_popularity"),
            (F.col("popularity") * F.exp(F.round("estimate", 6))).alias(
                "predicted_popularity"
            ),
        )
    )


def predict_exits(records: DataFrame, cutoff: date) -> DataFrame:
    """Predict the next-day exit probability of each popular-feed listing on or after ``cutoff``.

    The features are feed position and popularity relative to the daily mean, their 7-day rolling
    averages, and how consistently the title has been listed.
    """
    daily_keys = ["content_type", "ingest_date"]
    day = F.col("ingest_date")
    listings_df = cut_lineage(
        records.filter((F.col("feed") == POPULAR) & F.col("id").isNotNull())
        .groupBy(*TITLE_DAY_KEY)
        .agg(
            F.min(F.col("page") + F.col("pos") / _TYPICAL_PAGE_SIZE).alias("place"),
            F.log(F.max("popularity")).alias("level"),
        )
    )
    next_run_date = F.lead(day).over(Window.partitionBy("content_type").orderBy(day))
    daily_stats_df = (
        listings_df.groupBy(*daily_keys)
        .agg(F.avg("place").alias("mean_place"), F.avg("level").alias("mean_level"))
        .withColumn(
            "has_outcome", (next_run_date == F.date_add(day, 1)) & (day < cutoff)
        )
    )
    title_window = title_days()
    week_window = trailing_days_window(6, 0)
    rel_rank = F.try_divide("place", "mean_place")
    rel_pop = F.col("level") - F.col("mean_level")
    feature_cols = [
        rel_rank,
        rel_rank * rel_rank,
        F.avg(rel_rank).over(week_window),
        rel_pop,
        F.avg(rel_pop).over(week_window),
        F.count("*").over(week_window),
        F.lag(day).over(title_window) == F.date_sub(day, 1),
    ]
    is_exit = ~F.lead(day).over(title_window).eqNullSafe(F.date_add(day, 1))
    features_df, n_labelled = _prepare_features(
        listings_df.join(broadcast_if_small(daily_stats_df), daily_keys).select(
            *TITLE_DAY_KEY,
            _build_feature_array(feature_cols).alias("signals"),
            F.when(F.col("has_outcome"), is_exit.cast("int")).alias("label"),
        )
    )
    return (
        features.with_logistic_probability(features_df, n_labelled, penalty=0.001)
        .filter(day >= cutoff)
        .select(
            "content_type", "id", day, F.round("chance", 6).alias("exit_probability")
        )
    )
