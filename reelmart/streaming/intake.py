"""Exactly-once ingestion of pages and records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.catalogue import FEEDS, TITLE_COLUMNS
from reelmart.functions.dates import days_late
from reelmart.models import pages
from reelmart.session import create_local_df
from reelmart.sources.bronze import OBJECT_SCHEMA, BronzeStore
from reelmart.sources.objects import ENTRY_SCHEMA
from reelmart.streaming.job import StreamJob, deduplicate_stream
from reelmart.streaming.sinks import BatchTable


class PageIngest(StreamJob):
    """Appends the records of new bronze pages to a flat table, dated by the page's object key.

    Every page is also recorded in an ingestion log. Pages without a results array are quarantined:
    their raw body is kept in the log.
    """

    def __init__(self, objects: DataFrame, root: str) -> None:
        super().__init__(self.parse(objects), root)
        self.records = BatchTable(
            self.spark, f"{root}/records", self._flat(self.updates).schema
        )
        self.log = BatchTable(
            self.spark, f"{root}/pages", self._logged(self.updates).schema
        )

    @staticmethod
    def parse(objects: DataFrame) -> DataFrame:
        """Parse the pages in ``objects`` into the format that :meth:`apply` expects."""
        parsed = pages.parse_bodies(
            pages.select_pages(objects), pages.get_feed_fields()
        )
        is_malformed = F.col("results").isNull()
        quarantine_cols = {
            "quarantined": is_malformed,
            "body": F.when(is_malformed, F.col("body")),
        }
        return parsed.withColumns(quarantine_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.records.write(batch_id, self._flat(batch_df))
            self.log.write(batch_id, self._logged(batch_df))
        finally:
            batch_df.unpersist()

    def quarantine(self) -> DataFrame:
        """Return the quarantined pages with their raw bodies."""
        return self.log.read().filter("quarantined").drop("quarantined")

    def result(self) -> DataFrame:
        """Count the ingested pages, quarantined pages, records and distinct ids per feed and day."""
        grouped_pages = self.log.read().groupBy(*pages.SNAPSHOT_KEY)
        grouped_records = self.records.read().groupBy(*pages.SNAPSHOT_KEY)
        return (
            grouped_pages.agg(
                F.count("*").alias("n_pages"),
                F.count_if("quarantined").alias("n_quarantined"),
            )
            .join(
                grouped_records.agg(
                    F.count("*").alias("n_records"),
                    F.count_distinct("id").alias("n_ids"),
                ),
                list(pages.SNAPSHOT_KEY),
                "left",
            )
            .fillna(0, ["n_records", "n_ids"])
        )

    @staticmethod
    def _flat(parsed: DataFrame) -> DataFrame:
        typed = pages.cast_records(pages.explode_results(parsed))
        return typed.select(*pages.SNAPSHOT_KEY, "page", "pos", *TITLE_COLUMNS)

    @staticmethod
    def _logged(parsed: DataFrame) -> DataFrame:
        return parsed.select(
            "object_key", *pages.SNAPSHOT_KEY, "written_at", "quarantined", "body"
        )


class PageFollower(StreamJob):
    """Polls a store for new page files under any date and runs :class:`PageIngest` on them.

    Spark's file source would list the store on one machine and skip empty files, so the stream is
    used only as a trigger: each micro-batch runs a distributed listing and reads the new pages.
    Each key is ingested once; a page that a rerun later overwrites is not reprocessed.
    """

    def __init__(self, store: BronzeStore, root: str) -> None:
        trigger_stream = store.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        super().__init__(trigger_stream, root)
        self.store = store
        self.ingest = PageIngest(create_local_df(self.spark, [], OBJECT_SCHEMA), root)
        self.claims = BatchTable(
            self.spark, f"{root}/claims", StructType.fromDDL(ENTRY_SCHEMA)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._take_new_pages()

    def catch_up(self) -> DataFrame:
        self._take_new_pages()
        return self.result()

    def result(self) -> DataFrame:
        return self.ingest.result()

    def _take_new_pages(self) -> None:
        """Ingest new pages, recording their keys first so that a retry reads the same pages."""
        last_batch_id = self.claims.versions.latest()
        if last_batch_id != self.ingest.log.versions.latest():
            self._take(last_batch_id)
        listing = pages.select_pages(
            self.store.list_objects([feed.prefix for feed in FEEDS])
        )
        new_pages = listing.join(self.claims.read(), "object_key", "anti")
        if not new_pages.isEmpty():
            batch_id = 0 if last_batch_id is None else last_batch_id + 1
            self.claims.write(batch_id, new_pages)
            self._take(batch_id)

    def _take(self, batch_id: int) -> None:
        objects = self.store.read_listed(self.claims.read([batch_id]))
        self.ingest.apply(PageIngest.parse(objects), batch_id)


class RecordDedup(StreamJob):
    """Deduplicates redelivered records and appends each one with a ``days_late`` column.

    All input columns are preserved.
    """

    def __init__(self, records: DataFrame, root: str) -> None:
        deduplicated = deduplicate_stream(records, ["record_id", "content_type"])
        lateness = days_late(F.col("landed_at"), F.col("ingest_date"))
        super().__init__(deduplicated.withColumn("days_late", lateness), root)
        self.table = BatchTable(self.spark, f"{root}/table", self.updates.schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
