"""Rankings and aggregates for catalogue browsing and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import MIN_RATING
from reelmart.functions.dates import decade_of
from reelmart.models.marts import ranking_order, is_well_rated, ranking_key, type_total
from reelmart.operators.ordering import middle_values
from reelmart.operators.rows import top_k_per_key
from reelmart.session import cut_lineage

_DIMENSIONS = ("content_type", "original_language", "decade")


def get_top_titles_by_category(
    titles_df: DataFrame, k: int = 10, min_rating: float = MIN_RATING
) -> DataFrame:
    """Return the top ``k`` well-rated staged titles per content type, language and decade."""
    well_rated_df = titles_df.filter(is_well_rated(min_rating)).withColumn(
        "decade", decade_of(F.col("release_date"))
    )
    return top_k_per_key(
        well_rated_df, _DIMENSIONS, ranking_order("content_id"), k, "place"
    ).select(*_DIMENSIONS, "place", "content_id", "title", "vote_average")


def compute_language_lift(
    staged_df: DataFrame, min_rating: float = MIN_RATING
) -> DataFrame:
    """Return each language's lift (ranking share / catalogue share) and top-ranked title.

    Both marts derive from the same rows, so a single aggregation avoids joining them.
    """
    is_ranked = is_well_rated(min_rating)
    counts_df = staged_df.groupBy("content_type", "original_language").agg(
        F.count("*").alias("nb_contenus"),
        F.count_if(is_ranked).alias("n_ranked"),
        F.min(F.when(is_ranked, ranking_key("content_id")))["content_id"].alias(
            "best_content_id"
        ),
    )
    total_ranked = F.sum("n_ranked").over(Window.partitionBy("content_type"))
    lift = F.try_divide("n_ranked", total_ranked) / (
        F.col("nb_contenus") / type_total()
    )
    return counts_df.select(
        *counts_df.columns[:-1], lift.alias("lift"), "best_content_id"
    )


def build_catalogue_cube(
    staged_df: DataFrame, min_rating: float = MIN_RATING
) -> DataFrame:
    """Build a cube of counts, votes, mean and exact median rating by type, language and decade.

    ``level`` is a bitmask of the rolled-up dimensions, which distinguishes subtotals from groups
    with a null key. Rows are pre-aggregated by rating, so only the resulting histogram is cubed.
    """
    rating_counts_df = (
        staged_df.withColumn("decade", decade_of(F.col("release_date")))
        .groupBy(*_DIMENSIONS, "vote_average")
        .agg(F.count("*").alias("n"), F.sum("vote_count").alias("votes"))
    )
    grouping_cols = (
        F.when(F.getbit("level", F.lit(bit)) == 0, F.col(name)).alias(name)
        for bit, name in zip((2, 1, 0), _DIMENSIONS, strict=True)
    )
    histogram_df = cut_lineage(
        rating_counts_df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy(F.struct("level", *grouping_cols).alias("cell"), "vote_average")
        .agg(F.sum("n").alias("n"), F.sum("votes").alias("votes"))
    )
    n = F.col("n")
    rating = F.col("vote_average").cast("double")
    totals_df = histogram_df.groupBy("cell").agg(
        F.sum(n).alias("n_titles"),
        F.sum(F.when(is_well_rated(min_rating), n).otherwise(0)).alias("n_well_rated"),
        F.sum("votes").alias("total_votes"),
        (F.sum(n * rating) / F.sum(F.when(rating.isNotNull(), n))).alias("mean_rating"),
    )
    median_bounds_df = middle_values(
        histogram_df.filter(rating.isNotNull()), ["cell"], "vote_average", "n"
    )
    median = (F.col("low_middle").cast("double") + F.col("high_middle")) / 2
    return totals_df.join(median_bounds_df, "cell", "left").select(
        "cell.*", *totals_df.columns[1:], median.alias("median_rating")
    )
