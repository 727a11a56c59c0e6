"""Daily and post-release trends in title metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import RATING_SCALE
from reelmart.history.snapshots import trailing_days_window, title_days


def compute_title_trends(
    snapshots_df: DataFrame,
    lookback_days: int = 7,
    spike_factor: float = 2.0,
    min_days: int = 3,
) -> DataFrame:
    """Compare each row with the same title's previous ``lookback_days`` calendar days.

    A ``spike`` is a popularity above ``spike_factor`` times the trailing maximum, provided the
    window has at least ``min_days`` days of data.
    """
    window = trailing_days_window(lookback_days, 1)
    n_days = F.count("*").over(window)
    votes_gained = F.col("vote_count").cast("bigint") - F.first("vote_count").over(
        window
    )
    days_elapsed = F.datediff("ingest_date", F.first("ingest_date").over(window))
    exceeds_threshold = (
        F.col("popularity") > F.max("popularity").over(window) * spike_factor
    )
    return snapshots_df.select(
        "content_type",
        "id",
        "ingest_date",
        "popularity",
        n_days.cast("int").alias("n_days"),
        F.avg("popularity").over(window).alias("mean_popularity"),
        (votes_gained / days_elapsed).alias("votes_per_day"),
        ((n_days >= min_days) & exceeds_threshold).eqNullSafe(True).alias("spike"),
    )


def get_ratings_after_release(
    snapshots_df: DataFrame, day_offsets: Sequence[int] = (7, 14, 28)
) -> DataFrame:
    """Return each title's point-in-time metrics at the given day offsets after release.

    This is an as-of lookup without a join: each row is valid until the title's next snapshot and
    matches the offsets that fall in that interval. Uses the latest known release date.
    """
    window = title_days()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day = F.col("ingest_date")
    intervals_df = snapshots_df.withColumns(
        {
            "release_date": F.last("release_date").over(full_window),
            "holds_until": F.coalesce(F.date_sub(F.lead(day).over(window), 1), day),
        }
    )
    return (
        intervals_df.withColumn("days_after", F.explode(F.lit(list(day_offsets))))
        .filter(
            F.date_add("release_date", F.col("days_after")).between(
                day, F.col("holds_until")
            )
        )
        .select(
            "content_type",
            "id",
            "days_after",
            "release_date",
            day.alias("as_of_date"),
            "vote_average",
            "vote_count",
            "popularity",
        )
    )


def detect_vote_anomalies(
    snapshots_df: DataFrame, tolerance: float = 0.11
) -> DataFrame:
    """Find days when a title's votes fell or its rating changed more than new votes can explain.

    These indicate that the source purged votes or sent a bad value. A rating is a mean, so the
    contribution of existing votes is fixed and only new votes can move it. ``tolerance`` allows
    for ratings rounded to one decimal.
    """
    scale_min, scale_max = RATING_SCALE
    window = title_days()
    lagged_df = snapshots_df.filter(F.col("vote_average").isNotNull()).select(
        "content_type",
        "id",
        "ingest_date",
        F.lag("ingest_date").over(window).alias("previous_date"),
        F.lag("vote_count").over(window).alias("previous_votes"),
        "vote_count",
        F.lag("vote_average").over(window).alias("previous_rating"),
        "vote_average",
    )
    old_weight = F.try_divide("previous_votes", "vote_count")
    new_contribution = F.col("vote_average") - F.col("previous_rating") * old_weight
    in_bounds = new_contribution.between(
        scale_min * (1 - old_weight) - tolerance,
        scale_max * (1 - old_weight) + tolerance,
    )
    anomaly = F.when(old_weight > 1, "votes_fell").when(~in_bounds, "rating_jumped")
    return lagged_df.withColumn("anomaly", anomaly).filter(F.col("anomaly").isNotNull())
