"""Restate silver history with late-arriving records and log the corrections for consumers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.catalogue import Thresholds
from reelmart.functions.dates import days_late
from reelmart.models.silver import DEDUP_ORDER, TITLE_KEY, is_usable, cast_raw_columns
from reelmart.operators.rows import (
    conform_to_schema,
    first_per_key,
    truncate_string_columns,
)
from reelmart.plans.backfill import HISTORY_SCHEMA
from reelmart.session import cut_lineage
from reelmart.sources.partitioned import DailyTable
from reelmart.sources.versions import VersionedDirectory

_KEY = [*TITLE_KEY, "ingested_at"]
_DELIVERY_SCHEMA = "feed string, page int, pos int, record_id bigint, usable boolean"
_CORRECTION_SCHEMA = (
    "content_type string, ingest_date date, id bigint, change string, old_record_id bigint, "
    "new_record_id bigint, old_rating float, new_rating float"
)


@dataclass(frozen=True)
class RestatedHistory:
    """Stores one deduplicated record per title and day under ``root``, even if it is unusable.

    A late-arriving record only needs to be compared with the stored one, so earlier records never
    have to be reprocessed.
    """

    spark: SparkSession
    root: str
    thresholds: Thresholds = Thresholds()

    @property
    def winners(self) -> DailyTable:
        """The table of deduplicated records, including their feed positions."""
        schema = StructType([*HISTORY_SCHEMA, *StructType.fromDDL(_DELIVERY_SCHEMA)])
        return DailyTable(self.spark, f"{self.root}/days", schema, "ingested_at")

    def history(self) -> DataFrame:
        """Return the daily silver snapshots, restated with all records received so far."""
        return self.winners.read().filter("usable").select(*HISTORY_SCHEMA.names)

    def corrections(self) -> DataFrame:
        """Return the log of rows ``added``, ``removed`` or ``replaced`` after publication."""
        # A restatement interrupted between its two writes logs duplicate corrections on retry.
        return self._log.read(StructType.fromDDL(_CORRECTION_SCHEMA)).distinct()

    def publish(self, records: DataFrame) -> list[date]:
        """Write the daily partitions that do not exist yet, using only on-time records."""
        is_new = ~F.col("ingest_date").isin(_collect_ingest_dates(self.winners.read()))
        on_time = self._first_copies(records.filter(is_new & ~_is_late()))
        return sorted(self.winners.replace_days(on_time))

    def restate(self, records: DataFrame) -> list[date]:
        """Merge records that landed after their ingest date and return the dates that changed.

        Only changed partitions are overwritten, so reprocessing the same records is a no-op.
        """
        late = cut_lineage(self._first_copies(records.filter(_is_late())))
        existing = self.winners.read().filter(
            F.col("ingested_at").isin(_collect_ingest_dates(late))
        )
        return self._replace_beaten(existing, late)

    @property
    def _log(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.root}/corrections")

    def _first_copies(self, records: DataFrame) -> DataFrame:
        flagged = records.filter(F.col("id").isNotNull()).withColumns(
            {
                "usable": is_usable(self.thresholds.min_votes),
                "ingested_at": F.col("ingest_date"),
            }
        )
        truncated = truncate_string_columns(
            cast_raw_columns(flagged), self.thresholds.max_chars
        )
        return first_per_key(
            conform_to_schema(truncated, self.winners.schema), _KEY, DEDUP_ORDER
        )

    def _replace_beaten(self, existing: DataFrame, late: DataFrame) -> list[date]:
        sort_key = F.struct(*DEDUP_ORDER)
        usable = F.col("usable")
        tracked_values = F.when(usable, F.struct("record_id", "vote_average"))
        previous = existing.select(
            *_KEY, sort_key.alias("old_place"), tracked_values.alias("old")
        )
        should_upsert = F.col("old_place").isNull() | (sort_key < F.col("old_place"))
        upserts = cut_lineage(
            late.join(previous, _KEY, "left")
            .filter(should_upsert)
            .withColumn("new", tracked_values)
        )
        if not (changed_dates := _collect_ingest_dates(upserts)):
            return []

        has_old = F.col("old").isNotNull()
        has_new = F.col("new").isNotNull()
        self._log.append(
            upserts.filter(has_old | has_new).select(
                "content_type",
                F.col("ingested_at").alias("ingest_date"),
                "id",
                F.when(~has_old, "added")
                .when(~has_new, "removed")
                .otherwise("replaced")
                .alias("change"),
                *(
                    F.col(f"{side}.record_id").alias(f"{side}_record_id")
                    for side in ("old", "new")
                ),
                *(
                    F.col(f"{side}.vote_average").alias(f"{side}_rating")
                    for side in ("old", "new")
                ),
            )
        )
        unchanged = existing.filter(F.col("ingested_at").isin(changed_dates)).join(
            upserts, _KEY, "anti"
        )
        self.winners.replace_days(
            unchanged.unionByName(upserts.select(*existing.columns))
        )
        return changed_dates


def _is_late() -> Column:
    return days_late(F.col("landed_at"), F.col("ingest_date")) > 0


def _collect_ingest_dates(df: DataFrame) -> list[date]:
    return sorted(day for (day,) in df.select("ingested_at").distinct().collect())
