"""Synopsis similarity search and duplicate listing detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import MIN_RATING
from reelmart.functions.values import words
from reelmart.models.marts import is_well_rated
from reelmart.operators.components import connected_components
from reelmart.operators.neighbours import find_nearest_sets
from reelmart.operators.rows import spread
from reelmart.operators.skew import lookup_join


def find_similar_titles(
    titles_df: DataFrame, k: int = 5, min_rating: float = MIN_RATING
) -> DataFrame:
    """Find up to ``k`` same-type neighbours per well-rated title by synopsis word overlap."""
    word_sets_df = spread(
        titles_df.filter(is_well_rated(min_rating)), "content_id"
    ).select(
        "content_type",
        F.col("content_id").alias("id"),
        words(F.col("overview")).alias("members"),
    )
    return find_nearest_sets(word_sets_df, ["content_type"], k).withColumnRenamed(
        "id", "content_id"
    )


def group_duplicate_listings(catalogue_df: DataFrame) -> DataFrame:
    """Assign each id a ``group_id`` (the lowest id for the same work) and a ``group_size``.

    Ids match on release date plus either title or original title, ignoring case and surrounding
    spaces. Each id gets an edge to the lowest id with the same match key instead of pairwise
    edges, and the groups are the connected components of the resulting graph.
    """
    listings_df = catalogue_df.filter(F.col("id").isNotNull()).withColumnRenamed(
        "id", "node"
    )
    normalized_titles = F.array(
        *(F.lower(F.trim(column)) for column in ("title", "original_title"))
    )
    match_keys = ["release_date", "name", "name_kind", "content_type"]
    keyed_df = (
        listings_df.select(
            "*", F.posexplode(normalized_titles).alias("name_kind", "name")
        )
        .filter(F.col("release_date").isNotNull() & (F.col("name") != ""))
        .select(*match_keys, "node")
    )
    duplicate_keys_df = (
        keyed_df.groupBy(*match_keys)
        .agg(F.min("node").alias("other"), F.max("node").alias("highest"))
        .filter(F.col("other") < F.col("highest"))
    )
    components_df = connected_components(
        lookup_join(keyed_df, duplicate_keys_df, match_keys), ["content_type"]
    )

    group_keys = ["content_type", "root"]
    sizes_df = components_df.groupBy(*group_keys).agg((F.count("*") + 1).alias("size"))
    members_df = lookup_join(components_df, sizes_df, group_keys).unionByName(
        sizes_df.withColumn("node", F.col("root"))
    )
    return (
        listings_df.select("content_type", "node")
        .distinct()
        .join(members_df, ["content_type", "node"], "left")
        .select(
            "content_type",
            F.col("node").alias("content_id"),
            F.coalesce("root", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
