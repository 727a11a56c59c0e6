"""Bronze pages compacted into a few large Parquet files per day, preserved byte for byte.

One file per page does not scale to millions of pages a day, because every small file has to be
listed and opened individually. The archive has the same interface as the file store, so a run can
land its pages here directly without creating small files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType, TimestampType

from reelmart.catalogue import FEEDS, Feed
from reelmart.models.pages import select_pages
from reelmart.session import cut_lineage
from reelmart.sources.bronze import Snapshot, count_by_folder, filter_snapshot_pages
from reelmart.sources.partitioned import DailyTable

ARCHIVE_SCHEMA = (
    StructType()
    .add("object_key", StringType())
    .add("content_type", StringType())
    .add("feed", StringType())
    .add("ingest_date", DateType())
    .add("written_at", TimestampType())
    .add("body", StringType())
)


class PageArchive:
    """Stores the pages of ``feeds`` under ``root``, one row per object key, partitioned by day."""

    def __init__(
        self, spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS
    ) -> None:
        self.spark = spark
        self.root = root
        self.feeds = feeds
        # Pages compress well and are costly to parse, so a small row group is enough for one task.
        layout = {"sort_keys": ["object_key"], "row_group_bytes": 4 * 2**20}
        self.table = DailyTable(spark, root, ARCHIVE_SCHEMA, **layout)

    def add(self, objects: DataFrame) -> list[date]:
        """Upsert the pages in ``objects`` by object key and return the affected days.

        Only those partitions are rewritten, and their other pages are retained.
        """
        pages = select_pages(objects, self.feeds).select(*ARCHIVE_SCHEMA.names)
        if not self.table.exists():
            return sorted(self.table.replace_days(pages))
        days = [
            row.ingest_date for row in pages.select("ingest_date").distinct().collect()
        ]
        unchanged = self.read_days(days).join(pages, "object_key", "anti")
        self.table.replace_days(pages.unionByName(unchanged))
        return days

    def put(self, objects: DataFrame) -> DataFrame:
        """Upsert the pages with a non-null ``body`` and return all input rows without ``body``."""
        fetched = cut_lineage(objects.withColumn("written_at", F.current_timestamp()))
        self.add(fetched.filter(F.col("body").isNotNull()))
        return fetched.drop("written_at", "body")

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the pages for ``days``. Partition pruning skips the files of other days."""
        return self.table.read().filter(F.col("ingest_date").isin(list(days)))

    def snapshot(self, folders: Sequence[str]) -> Snapshot:
        """Return the pages in the given snapshot folders, counted without reading ``body``."""
        days = {date.fromisoformat(posixpath.basename(folder)) for folder in folders}
        pages = filter_snapshot_pages(self.read_days(days), folders)
        [counts] = pages.agg(F.array(*count_by_folder(folders))).first()
        return Snapshot(pages, dict(zip(folders, counts, strict=True)))
