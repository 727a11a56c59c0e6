"""Bronze maintenance: retention, and compaction of small page files into an archive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import RETENTION_DAYS
from reelmart.functions.dates import utc_date
from reelmart.models.pages import select_pages
from reelmart.plans.outcome import DataError
from reelmart.sources.archive import PageArchive


class Expiry(NamedTuple):
    """The retained objects, the keys of expired objects, and per-folder counts of both."""

    kept: DataFrame
    expired_keys: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class RetentionPolicy:
    """Expires objects under ``prefix`` written at least ``days`` UTC days before ``as_of``."""

    as_of: date
    prefix: str = "raw/"
    days: int = RETENTION_DAYS

    def apply(self, objects: DataFrame) -> Expiry:
        """Split objects into retained and expired. Deletion is left to the store's owner."""
        age_days = F.datediff(F.lit(self.as_of), utc_date(F.col("written_at")))
        is_expired = F.col("object_key").startswith(self.prefix) & (
            age_days >= self.days
        )
        folder = F.regexp_extract("object_key", r"(?s)^(.*)/", 1)
        size = F.octet_length("body")
        return Expiry(
            kept=objects.filter(~is_expired),
            expired_keys=objects.filter(is_expired).select("object_key"),
            report=objects.groupBy(folder.alias("folder")).agg(
                F.count_if(~is_expired).alias("n_kept"),
                F.count_if(is_expired).alias("n_expired"),
                F.sum(F.when(is_expired, 0).otherwise(size)).alias("kept_bytes"),
                F.sum(F.when(is_expired, size).otherwise(0)).alias("expired_bytes"),
            ),
        )


def compact_pages(objects: DataFrame, archive: PageArchive) -> None:
    """Compact the pages in ``objects`` into the archive and verify them.

    Archived pages are retained after they expire from the source, so rerunning compaction neither
    duplicates nor drops rows.
    """
    days = archive.add(objects)
    verify_archive(select_pages(objects, archive.feeds), archive.read_days(days))


def verify_archive(pages: DataFrame, archived: DataFrame) -> None:
    """Raise :class:`DataError` unless each page is archived exactly once with the same checksum."""
    source_df = pages.select("object_key", _checksum(), F.lit(True).alias("in_source"))
    archive_df = archived.select(
        "object_key", _checksum(), F.lit(False).alias("in_source")
    )
    n_mismatched = (
        source_df.unionByName(archive_df)
        .groupBy("object_key", "body_sha256")
        .agg(
            F.bool_or("in_source").alias("due"),
            F.count_if(~F.col("in_source")).alias("held"),
        )
        .filter(F.col("due") & (F.col("held") != 1))
        .count()
    )
    if n_mismatched:
        raise DataError(
            f"{n_mismatched} pages are missing, altered or repeated in the archive"
        )


def build_manifest(archive: PageArchive) -> DataFrame:
    """Read the archive and return each page's size, checksum and file."""
    return archive.table.read().select(
        "object_key",
        "content_type",
        "feed",
        "ingest_date",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        _checksum(),
        F.substring_index("_metadata.file_path", "/", -2).alias("archive_file"),
    )


def _checksum() -> Column:
    return F.sha2("body", 256).alias("body_sha256")
