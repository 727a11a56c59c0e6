"""Load a daily bronze snapshot into the silver movie and series tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.catalogue import CONTENT_TYPES, FEEDS, ContentType, Feed, Thresholds
from reelmart.models.pages import decode, select_pages
from reelmart.models.silver import deduplicate_records, build_silver_rows
from reelmart.plans.outcome import DataError
from reelmart.session import cut_lineage, run_concurrently, create_local_df
from reelmart.sources.bronze import Bronze, Snapshot
from reelmart.sources.warehouse import LoadTarget


class MissingSnapshotError(DataError):
    """Raised when a feed has no pages for the run date, as loading would silently drop titles."""


class LoadCounts(NamedTuple):
    """Counts of pages read, records read and rows written for one table load."""

    table_name: str
    n_pages: int
    n_records: int
    nb_lignes: int


@dataclass(frozen=True)
class SilverLoad:
    """Overwrites the silver tables in ``target`` with the ``run_date`` snapshot from ``store``."""

    store: Bronze
    target: LoadTarget
    run_date: date
    feeds: Sequence[Feed] = FEEDS
    thresholds: Thresholds = Thresholds()

    def run(self, contents: Sequence[ContentType] = CONTENT_TYPES) -> list[LoadCounts]:
        """Load the tables for ``contents``. Nothing is loaded if any of their feeds has no pages."""
        spark = self.store.spark
        snapshots = dict(
            zip(
                contents,
                run_concurrently(spark, self.require_pages, contents),
                strict=True,
            )
        )
        return run_concurrently(
            spark, lambda content: self._load(content, snapshots[content]), contents
        )

    def report(self, counts: Sequence[LoadCounts]) -> DataFrame:
        """Convert the counts returned by :meth:`run` to a DataFrame."""
        schema = "table_name string, n_pages bigint, n_records bigint, nb_lignes bigint"
        return create_local_df(self.store.spark, counts, schema)

    def folders(self, content: ContentType) -> list[str]:
        """Return the bronze input directories for a content type."""
        return [
            f.folder(self.run_date)
            for f in self.feeds
            if f.content_type == content.name
        ]

    def require_pages(self, content: ContentType) -> Snapshot:
        """Return a content type's pages; raise :class:`MissingSnapshotError` if a feed has none."""
        snapshot = self.store.snapshot(self.folders(content))
        empty_folders = [
            folder for folder, n_pages in snapshot.n_pages.items() if n_pages == 0
        ]
        if empty_folders or not snapshot.n_pages:
            raise MissingSnapshotError(
                f"no pages for {content.table} in {empty_folders}"
            )
        return snapshot

    def _load(self, content: ContentType, snapshot: Snapshot) -> LoadCounts:
        pages = select_pages(snapshot.pages, self.feeds)
        columns = list(content.fields)
        deduped = deduplicate_records(decode(pages, columns, [content]), columns)
        observation = Observation()
        observed = deduped.observe(observation, F.sum("n_copies").alias("n_records"))
        # Materialize once so the target can sample and count without reparsing the pages.
        silver_df = cut_lineage(
            build_silver_rows(observed, content, self.run_date, self.thresholds)
        )
        n_rows = self.target.replace(content.table, silver_df)
        n_pages = sum(snapshot.n_pages.values())
        return LoadCounts(
            content.table, n_pages, observation.get["n_records"] or 0, n_rows
        )
