"""Incremental updates of the silver table and both marts from the record streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from reelmart.catalogue import TITLE_COLUMNS, Thresholds
from reelmart.models.marts import (
    ranking_order,
    is_well_rated,
    ranking_key,
    with_language_share,
)
from reelmart.models.silver import DEDUP_ORDER, TITLE_KEY, is_usable, cast_raw_columns
from reelmart.operators.rows import first_by, top_k_per_key, truncate_string_columns
from reelmart.streaming.job import UpsertJob
from reelmart.streaming.sinks import BatchTable


def current_records(
    records: DataFrame, columns: Sequence[str], min_votes: int
) -> DataFrame:
    """Return ``columns`` of each title's latest deduplicated record, flagged ``live`` if usable.

    Unusable records stay in the state so that a late-arriving older record cannot restore a title.
    """
    latest_first = [-F.unix_date("ingest_date"), *DEDUP_ORDER]
    latest_record = first_by(latest_first, is_usable(min_votes).alias("live"), *columns)
    return (
        records.filter(F.col("id").isNotNull())
        .groupBy(*TITLE_KEY)
        .agg(latest_record.alias("current"))
        .select("content_type", "id", "current.*")
    )


class SilverUpsert(UpsertJob):
    """Applies each batch's inserts, updates and deletes to a silver table of films and series."""

    def __init__(
        self, records: DataFrame, root: str, thresholds: Thresholds = Thresholds()
    ) -> None:
        columns = [*(name for name in TITLE_COLUMNS if name != "id"), "ingest_date"]
        truncated = truncate_string_columns(
            cast_raw_columns(records), thresholds.max_chars
        )
        current = current_records(truncated, columns, thresholds.min_votes)
        super().__init__(
            current.withColumnRenamed("ingest_date", "ingested_at"), root, TITLE_KEY
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("live").drop("live")


class TopContent(UpsertJob):
    """Publishes the top ``size`` live films and series after each batch.

    The ranking is normally computed from the previous ranking and the changed titles. A full scan
    is needed only when a ranked title drops far enough that an unranked one could replace it.
    """

    def __init__(
        self,
        records: DataFrame,
        root: str,
        size: int = 100,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        columns = ("title", "vote_average", "popularity", "ingest_date")
        super().__init__(
            current_records(records, columns, thresholds.min_votes), root, TITLE_KEY
        )
        self.size = size
        self.eligible = F.col("live") & is_well_rated(thresholds.min_rating)
        self.shown = columns
        schema = StructType([*self.updates.schema]).add("rank_by_type", IntegerType())
        self.lists = BatchTable(self.spark, f"{root}/lists", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed = self.table.upsert(batch_id, batch_df)
        if batch_id == 0:
            self.lists.write(batch_id, self._top(changed))
            return
        previous = self.lists.last(before=batch_id)
        unchanged = previous.drop("rank_by_type").join(changed, list(TITLE_KEY), "anti")
        ranking = self._top(unchanged.unionByName(changed))
        if self._has_slipped(previous, ranking):
            ranking = self._top(self.table.read(before=batch_id + 1))
        self.lists.write(batch_id, ranking)

    def result(self) -> DataFrame:
        return self.lists.last().select(
            "content_type",
            F.col("rank_by_type").cast("bigint"),
            F.col("id").alias("content_id"),
            *self.shown,
        )

    def _top(self, titles: DataFrame) -> DataFrame:
        eligible = titles.filter(self.eligible)
        return top_k_per_key(
            eligible, ["content_type"], ranking_order("id"), self.size, "rank_by_type"
        )

    def _has_slipped(self, previous: DataFrame, current: DataFrame) -> bool:
        """Return whether a previously full ranking is now incomplete or has a lower cutoff.

        Unranked titles are all below the old cutoff, so they cannot qualify otherwise.
        """

        def get_cutoff(ranking: DataFrame, alias: str) -> DataFrame:
            last_ranked = ranking.filter(F.col("rank_by_type") == self.size)
            return last_ranked.select("content_type", ranking_key("id").alias(alias))

        cutoffs = get_cutoff(previous, "old").join(
            get_cutoff(current, "new"), "content_type", "left"
        )
        return not cutoffs.filter(
            F.col("new").isNull() | (F.col("new") > F.col("old"))
        ).isEmpty()


class LanguageShare(UpsertJob):
    """Updates the language mart incrementally by applying count deltas for the changed titles."""

    _SCHEMA = (
        StructType()
        .add("original_language", StringType())
        .add("content_type", StringType())
        .add("nb_contenus", LongType())
        .add("pct_du_catalogue", DoubleType())
    )

    def __init__(
        self, records: DataFrame, root: str, thresholds: Thresholds = Thresholds()
    ) -> None:
        current = current_records(records, ["original_language"], thresholds.min_votes)
        super().__init__(current, root, TITLE_KEY)
        self.mart = BatchTable(self.spark, f"{root}/mart", self._SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ("original_language", "content_type")

        def select_amount(df: DataFrame, amount: Column) -> DataFrame:
            return df.select(*group_keys, amount.alias("amount"))

        current = self.table.upsert(batch_id, batch_df)
        previous = self.table.read(before=batch_id, only=current.select(*TITLE_KEY))
        counts = (
            select_amount(self.mart.last(before=batch_id), F.col("nb_contenus"))
            .unionByName(select_amount(previous.filter("live"), F.lit(-1)))
            .unionByName(select_amount(current.filter("live"), F.lit(1)))
            .groupBy(*group_keys)
            .agg(F.sum("amount").alias("nb_contenus"))
        )
        self.mart.write(
            batch_id, with_language_share(counts.filter(F.col("nb_contenus") > 0))
        )

    def result(self) -> DataFrame:
        return self.mart.last()
