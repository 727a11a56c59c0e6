"""Backfill the silver history: a snapshot of what silver would have held on each past day."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from reelmart.catalogue import TITLE_COLUMNS, Thresholds
from reelmart.models.silver import clean_daily_records
from reelmart.operators.rows import truncate_string_columns
from reelmart.sources import files
from reelmart.sources.partitioned import DailyTable

HISTORY_SCHEMA = StructType(
    [
        StructField("content_type", StringType()),
        StructField("ingested_at", DateType()),
        *(StructField(name, data_type) for name, data_type in TITLE_COLUMNS.items()),
    ]
)


@dataclass(frozen=True)
class SilverHistory:
    """A table under ``root`` partitioned by day, with marker files that track completed days."""

    spark: SparkSession
    root: str
    thresholds: Thresholds = Thresholds()

    @property
    def table(self) -> DailyTable:
        """The underlying history table."""
        return DailyTable(
            self.spark, f"{self.root}/days", HISTORY_SCHEMA, "ingested_at"
        )

    def finished_days(self) -> dict[date, str]:
        """Map each backfilled day to the fingerprint its records had when it was processed.

        Each backfill batch writes one marker file, and later markers override earlier ones.
        """
        markers = (
            json.loads(files.read_text(self.spark, path)) for path in self._note_paths()
        )
        return {
            date.fromisoformat(day): fingerprint
            for marker in markers
            for day, fingerprint in marker.items()
        }

    def backfill(
        self,
        records: DataFrame,
        first_day: date | None = None,
        last_day: date | None = None,
        *,
        redo: bool = False,
        days_per_job: int = 31,
    ) -> list[date]:
        """Backfill the new or changed days in a date range and return them.

        ``records`` must be complete for every day it covers. A completed day is reprocessed if its
        record count or latest ``landed_at`` has changed, as with late-arriving data, or if
        ``redo`` is set. Each Spark job processes a batch of days, so an interruption loses at most
        one batch. Days outside the range are never modified.
        """
        day = F.col("ingest_date")
        in_range = records.filter(day.between(first_day or day, last_day or day))
        fingerprint = F.concat_ws("@", F.count("*"), F.unix_micros(F.max("landed_at")))
        current = dict(in_range.groupBy("ingest_date").agg(fingerprint).collect())
        previous = {} if redo else self.finished_days()
        pending_days = sorted(
            day for day in current if current[day] != previous.get(day)
        )
        for start in range(0, len(pending_days), days_per_job):
            days = pending_days[start : start + days_per_job]
            self._replace_days(records, days)
            path = f"{self.root}/finished/{len(self._note_paths()):09d}.json"
            files.write_text_atomic(
                self.spark, path, json.dumps({str(day): current[day] for day in days})
            )
        return pending_days

    def _note_paths(self) -> list[str]:
        return list(files.glob_paths(self.spark, f"{self.root}/finished/*.json"))

    def _replace_days(self, records: DataFrame, days: Sequence[date]) -> None:
        batch = records.filter(F.col("ingest_date").isin(*days))
        cleaned = clean_daily_records(batch, self.thresholds.min_votes)
        truncated = truncate_string_columns(cleaned, self.thresholds.max_chars)
        self.table.replace_days(
            truncated.withColumnRenamed("ingest_date", "ingested_at"), days
        )
