"""Streaming alerts for cross-feed matches, new titles and rating threshold crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import MIN_VOTES, POPULAR, TOP_RATED, Thresholds
from reelmart.history.snapshots import title_days
from reelmart.models.marts import is_well_rated
from reelmart.models.silver import DEDUP_ORDER, TITLE_KEY, TITLE_DAY_KEY, is_usable
from reelmart.operators.rows import first_by
from reelmart.session import cut_lineage
from reelmart.streaming.job import UpsertJob
from reelmart.streaming.sinks import UpsertTable


class FeedMatch(UpsertJob):
    """Upserts the titles that appear in both the popular and top-rated feeds on the same day.

    A stream-stream join would multiply the duplicates of the two feeds. Aggregating each feed's
    earliest arrival time gives the same matches with one state row per title and day.
    """

    def __init__(self, records: DataFrame, root: str) -> None:
        first_arrivals = (
            F.min(F.when(F.col("feed") == feed, F.col("landed_at"))).alias(f"{feed}_at")
            for feed in (POPULAR, TOP_RATED)
        )
        matches = (
            records.filter(F.col("id").isNotNull())
            .groupBy("content_type", "ingest_date", "id")
            .agg(*first_arrivals)
            .dropna()
            .withColumn("matched_at", F.greatest("popular_at", "top_rated_at"))
        )
        super().__init__(matches, root, TITLE_DAY_KEY)


class NewTitles(UpsertJob):
    """Tracks usable titles whose ids are missing from the silver rows in ``catalogue``.

    Known ids are written to a lookup table once, in the first batch. The lookup runs after the
    aggregation, so it happens once per title and batch instead of once per record.
    """

    def __init__(
        self,
        records: DataFrame,
        root: str,
        catalogue: DataFrame,
        min_votes: int = MIN_VOTES,
    ) -> None:
        first_record = first_by(
            ["landed_at", "record_id"],
            "title",
            "feed",
            F.col("landed_at").alias("first_seen_at"),
        )
        seen_titles = (
            records.filter(is_usable(min_votes))
            .groupBy(*TITLE_KEY)
            .agg(first_record.alias("first"), F.max("landed_at").alias("last_seen_at"))
            .select("content_type", "id", "first.*", "last_seen_at")
        )
        super().__init__(seen_titles, root, TITLE_KEY)
        self.known_ids = catalogue.select(*TITLE_KEY).dropna().distinct()
        self.known = UpsertTable(
            self.spark, f"{root}/known", self.known_ids.schema, TITLE_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.known.has_batches():
            self.known.upsert(0, self.known_ids)
        seen_titles = cut_lineage(batch_df)
        known_keys = self.known.read(only=seen_titles.select(*TITLE_KEY))
        self.table.upsert(
            batch_id, seen_titles.join(known_keys, list(TITLE_KEY), "anti")
        )


class RatingCrossings(UpsertJob):
    """Tracks the days on which a title entered or left the well-rated list.

    The state holds each title's daily rating. Each batch recomputes the crossings of the affected
    titles, so a late-arriving record can insert, update or delete a past crossing.
    """

    def __init__(
        self, records: DataFrame, root: str, thresholds: Thresholds = Thresholds()
    ) -> None:
        rating = F.when(is_usable(thresholds.min_votes), F.col("vote_average"))
        daily_ratings = (
            records.filter(F.col("id").isNotNull())
            .groupBy(*TITLE_DAY_KEY)
            .agg(F.min_by(rating, F.struct(*DEDUP_ORDER)).alias("vote_average"))
        )
        super().__init__(daily_ratings, root, TITLE_DAY_KEY, lookup_keys=TITLE_KEY)
        self.well_rated = is_well_rated(thresholds.min_rating)
        schema = self._crossings(daily_ratings).schema
        self.crossings = UpsertTable(self.spark, f"{root}/crossings", schema, TITLE_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = (
            self.table.upsert(batch_id, batch_df).select(*TITLE_KEY).distinct()
        )
        daily_ratings = self.table.read(before=batch_id + 1, only=affected_keys)
        self.crossings.upsert(
            batch_id, self._crossings(daily_ratings), cleared=affected_keys
        )

    def result(self) -> DataFrame:
        return self.crossings.read()

    def _crossings(self, daily_ratings: DataFrame) -> DataFrame:
        title_window = title_days()
        crossed = self.well_rated != F.lag(self.well_rated).over(title_window)
        direction = F.when(self.well_rated, "entered").otherwise("left")
        return (
            daily_ratings.filter(F.col("vote_average").isNotNull())
            .select(
                "content_type",
                "id",
                "ingest_date",
                F.when(crossed, direction).alias("direction"),
                F.lag("ingest_date").over(title_window).alias("previous_date"),
                F.lag("vote_average").over(title_window).alias("previous_rating"),
                "vote_average",
            )
            .filter(F.col("direction").isNotNull())
        )
