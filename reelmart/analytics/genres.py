"""Genre distribution of the catalogue. Reads bronze because silver drops the feeds' genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import Thresholds
from reelmart.functions.values import percent_of, to_integer
from reelmart.models.marts import is_well_rated
from reelmart.models.pages import (
    explode_results,
    get_feed_fields,
    parse_bodies,
    cast_records,
)
from reelmart.models.silver import POSITION_ORDER, TITLE_KEY, is_usable
from reelmart.operators.rows import first_per_key


def compute_genre_distribution(
    pages_df: DataFrame,
    genre_names_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return silver title counts and ratings by content type and genre for one day's pages.

    A title is counted once in each of its genres, so percentages can sum to more than 100.
    Titles with no parseable genre are grouped under a null ``genre_id``. ``genre`` is the ``name``
    looked up in ``genre_names_df``, or null if the id has no match.
    """
    columns = ("id", "title", "vote_count", "vote_average")
    raw_genre_ids = F.from_json("record.genre_ids", "array<string>")
    genre_ids = F.array_distinct(
        F.array_compact(F.transform(raw_genre_ids, lambda x: to_integer(x)))
    )
    records_df = explode_results(
        parse_bodies(pages_df, [*get_feed_fields(columns), "genre_ids"])
    )
    typed_df = cast_records(records_df.withColumn("genres", genre_ids), columns)
    titles_df = first_per_key(typed_df, TITLE_KEY, POSITION_ORDER).filter(
        is_usable(thresholds.min_votes)
    )

    # n_first counts each title under its first genre only, so it sums to the content type's total.
    type_total = F.sum("n_first").over(Window.partitionBy("content_type"))
    metric_cols = ("n_titles", "n_well_rated", "mean_rating", "pct_du_catalogue")
    return (
        titles_df.select("*", F.posexplode_outer("genres").alias("place", "genre_id"))
        .groupBy("content_type", "genre_id")
        .agg(
            F.count("*").alias("n_titles"),
            F.count_if(is_well_rated(thresholds.min_rating)).alias("n_well_rated"),
            F.avg("vote_average").alias("mean_rating"),
            F.count_if(F.zeroifnull("place") == 0).alias("n_first"),
        )
        .withColumn("pct_du_catalogue", percent_of(F.col("n_titles"), type_total))
        .join(
            genre_names_df.select("genre_id", F.col("name").alias("genre")),
            "genre_id",
            "left",
        )
        .select("content_type", "genre_id", "genre", *metric_cols)
    )
