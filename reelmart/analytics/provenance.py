"""Trace ranked titles back to their source records in bronze."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import FEEDS, Feed, Thresholds
from reelmart.models.marts import is_well_rated
from reelmart.models.pages import decode, in_snapshots, select_pages
from reelmart.models.silver import POSITION_ORDER, TITLE_KEY, is_usable
from reelmart.operators.rows import first_by


def get_ranking_provenance(
    objects_df: DataFrame,
    run_date: date,
    feeds: Sequence[Feed] = FEEDS,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the source page and position of each deduplicated title ranked on ``run_date``.

    ``n_copies`` and ``n_pages`` count all records and pages that listed the title.
    """
    filter_cols = ("title", "vote_count", "vote_average")
    pages_df = select_pages(objects_df.filter(in_snapshots(feeds, run_date)), feeds)
    return (
        decode(pages_df, ["id", *filter_cols])
        .groupBy(*TITLE_KEY)
        .agg(
            first_by(
                POSITION_ORDER, "object_key", "pos", "written_at", *filter_cols
            ).alias("source"),
            F.count("*").alias("n_copies"),
            F.count_distinct("feed", "page").alias("n_pages"),
        )
        .select("*", "source.*")
        .filter(is_usable(thresholds.min_votes) & is_well_rated(thresholds.min_rating))
        .withColumnRenamed("id", "content_id")
        .select(
            "content_type",
            "content_id",
            "object_key",
            "pos",
            "written_at",
            "n_copies",
            "n_pages",
        )
    )
