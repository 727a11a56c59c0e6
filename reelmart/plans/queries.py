"""Run the jobs on a capture. Each call uses new scratch storage and never modifies its input."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.catalogue import (
    CONTENT_TYPES,
    FEEDS,
    MAX_TEXT_CHARS,
    MOVIE,
    SERIES,
    ContentType,
)
from reelmart.models import marts
from reelmart.models.pages import parse_bodies, select_pages
from reelmart.models.staging import VIEW_COLUMNS
from reelmart.operators.rows import union_all, truncate_string_columns
from reelmart.plans import ingest, modelling, tables, upsert
from reelmart.plans.backfill import SilverHistory
from reelmart.plans.daily import DailyRun, read_lineage_entries
from reelmart.plans.dictionary import build_data_dictionary
from reelmart.plans.housekeeping import RetentionPolicy, compact_pages, build_manifest
from reelmart.plans.lineage import build_dataset_events, find_upstream_datasets
from reelmart.plans.load import SilverLoad
from reelmart.plans.quarantine import split_and_quarantine
from reelmart.plans.repair import SilverRepair
from reelmart.plans.restatement import RestatedHistory
from reelmart.session import cut_lineage, scratch_path, create_local_df
from reelmart.sources.archive import PageArchive
from reelmart.sources.bronze import BronzeStore
from reelmart.sources.capture import RUN_DATE, Capture
from reelmart.sources.feeds import PagedFeeds
from reelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _logged_feeds(spark: SparkSession, data_dir: str) -> PagedFeeds:
    capture = Capture(spark, data_dir)
    return PagedFeeds(spark, capture.path("feed_responses"), capture.feeds())


def _restored_store(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    content_types: Sequence[ContentType],
) -> BronzeStore:
    """Restore one day's pages, unchanged, from the capture's bronze table to files."""
    type_names = {content.name for content in content_types}
    folders = [
        feed.folder(run_date) for feed in FEEDS if feed.content_type in type_names
    ]
    store = BronzeStore.scratch(spark)
    store.restore(Capture(spark, data_dir).objects(), folders)
    return store


def _loaded(
    spark: SparkSession, data_dir: str, run_date: date, content: ContentType
) -> DataFrame:
    silver = Warehouse.scratch(spark).silver
    store = _restored_store(spark, data_dir, run_date, [content])
    log.info("loaded %s", *SilverLoad(store, silver, run_date).run([content]))
    return silver.read(content.table)


def _new_archive(source: PagedFeeds) -> PageArchive:
    return PageArchive(
        source.spark, scratch_path(source.spark, "archive"), source.feeds
    )


def _daily_run(spark: SparkSession, data_dir: str, run_date: date) -> DailyRun:
    source = _logged_feeds(spark, data_dir)
    store = _new_archive(source)
    warehouse = Warehouse.scratch(spark)
    return DailyRun(source, store, warehouse, run_date, retry_delay_seconds=0)


def paged_feed_scan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per feed page for the run date, with its request and latest usable body."""
    pages = _logged_feeds(spark, data_dir).pages(run_date)
    return pages.select("content_type", "feed", "page", "request", "n_attempts", "body")


def feed_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest one day into bronze and return page, record and failed page counts per feed."""
    source = _logged_feeds(spark, data_dir)
    return ingest.ingest(source, BronzeStore.scratch(spark), run_date).report


def bronze_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all logged runs, including reruns, and report the final state of each object key."""
    source = _logged_feeds(spark, data_dir)
    return ingest.land_history(source, _new_archive(source))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze pages and records per feed and in total, before deduplication or filtering."""
    capture = Capture(spark, data_dir)
    feeds = capture.feeds()
    pages = ingest.with_page_size(select_pages(capture.objects(), feeds))
    return ingest.feed_totals(pages.withColumn("stored", F.lit(True)), feeds).drop(
        "n_failed_pages"
    )


def json_page_scan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Parse the run date's multi-line JSON files and return one summary row per file."""
    store = _restored_store(spark, data_dir, run_date, CONTENT_TYPES)
    parsed = parse_bodies(
        store.snapshot([feed.folder(run_date) for feed in FEEDS]).pages
    )
    return parsed.select(
        "object_key", "is_object", F.array_size("results").alias("n_results")
    )


def silver_movies(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the silver movie table from the run date's page files and return it."""
    return _loaded(spark, data_dir, run_date, MOVIE)


def silver_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the silver series table from the run date's page files and return it."""
    return _loaded(spark, data_dir, run_date, SERIES)


def silver_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite both silver tables and report the pages and records read and the rows written."""
    store = _restored_store(spark, data_dir, run_date, CONTENT_TYPES)
    load = SilverLoad(store, Warehouse.scratch(spark).silver, run_date)
    return load.report(load.run())


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the silver tables and return row counts before and after loading existing rows."""
    return tables.initialize_tables(
        Warehouse.scratch(spark).silver, Capture(spark, data_dir).silver_tables()
    )


def create_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the silver tables; return each column's position, type and non-null count."""
    silver = Warehouse.scratch(spark).silver
    tables.create_tables(silver)
    row_counts = tables.overwrite_tables(
        silver, Capture(spark, data_dir).silver_tables()
    )
    return union_all(tables.describe_table(silver, table) for table in row_counts)


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's loaded row count, collected during the write to avoid a second scan."""
    source_dfs = Capture(spark, data_dir).silver_tables()
    row_counts = tables.overwrite_tables(Warehouse.scratch(spark).silver, source_dfs)
    return create_local_df(
        spark, row_counts.items(), "table_name string, nb_lignes bigint"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each silver table."""
    return tables.row_counts(
        Capture(spark, data_dir).warehouse().silver, tables.SILVER_TABLES
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver movie table by its catalog name."""
    return Capture(spark, data_dir).warehouse().silver.read(MOVIE.table)


def sorted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver tables sorted by release date, then rating; return each row's file number."""
    silver = Warehouse.scratch(spark).silver
    tables.overwrite_tables(silver, Capture(spark, data_dir).silver_tables())
    return tables.read_with_file_numbers(silver).select(
        "content_type", "id", "title", "release_date", "vote_average", "file_no"
    )


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both staging views and read them by name."""
    warehouse = Capture(spark, data_dir).warehouse()
    modelling.publish_views(warehouse)
    return union_all(
        warehouse.staging.read(content.table).select(
            F.lit(content.table).alias("view_name"),
            F.col(content.view_key).alias("content_id"),
            *VIEW_COLUMNS,
        )
        for content in CONTENT_TYPES
    )


def staging_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie staging view, keyed by ``movie_id``."""
    warehouse = Capture(spark, data_dir).warehouse()
    modelling.publish_views(warehouse)
    return warehouse.staging.read(MOVIE.table)


def staging_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series staging view, keyed by ``series_id``."""
    warehouse = Capture(spark, data_dir).warehouse()
    modelling.publish_views(warehouse)
    return warehouse.staging.read(SERIES.table)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging models as views and return their row counts."""
    warehouse = Capture(spark, data_dir).warehouse()
    modelling.publish_views(warehouse)
    return tables.row_counts(warehouse.staging, modelling.VIEWS)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both marts as tables and return their row counts."""
    warehouse = Capture(spark, data_dir).warehouse()
    modelling.build_models(warehouse)
    return tables.row_counts(warehouse.mart, modelling.MARTS)


def top_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ranking mart: all highly rated movies and series, ranked within content type."""
    warehouse = Capture(spark, data_dir).warehouse()
    modelling.build_models(warehouse, [marts.RANKING_TABLE])
    return modelling.read_ranking(warehouse)


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the language mart: count and percentage of titles per language and content type."""
    warehouse = Capture(spark, data_dir).warehouse()
    modelling.build_models(warehouse, [marts.LANGUAGE_TABLE])
    return modelling.read_languages(warehouse)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the data quality rules on the silver tables and return their failure counts."""
    return modelling.check_silver(Capture(spark, data_dir).warehouse()).report


def model_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views, rebuild the marts and run the rules, returning one status row for each."""
    return modelling.build_and_test(Capture(spark, data_dir).warehouse()).report


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline from ingestion to quality checks and return the ranking mart."""
    pipeline = _daily_run(spark, data_dir, run_date)
    pipeline.run()
    return modelling.read_ranking(pipeline.warehouse)


def daily_refresh_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stop the daily pipeline after the movie load, resume it and return the language mart."""
    pipeline = _daily_run(spark, data_dir, run_date)
    pipeline.run(stop_after="load_movies")
    pipeline.run()
    return modelling.read_languages(pipeline.warehouse)


def run_lineage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline; list the datasets and columns each stage and model read and wrote."""
    pipeline = _daily_run(spark, data_dir, run_date)
    pipeline.run()
    return build_dataset_events(read_lineage_entries(pipeline.warehouse))


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the views and marts and return their upstream datasets, derived from the ledger."""
    warehouse = Capture(spark, data_dir).warehouse()
    modelling.build_with_lineage(warehouse)
    return find_upstream_datasets(modelling.get_model_ledger(warehouse).table())


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver tables, views and marts and return catalog metadata for every column."""
    warehouse = Capture(spark, data_dir).warehouse()
    modelling.build_models(warehouse)
    return build_data_dictionary(warehouse)


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate copies of the silver tables by id and return every original row's outcome."""
    repair = SilverRepair(Capture(spark, data_dir).warehouse())
    repair.run().raise_on_failure()
    value_columns = ("title", "vote_average", "vote_count", "popularity", "ingested_at")
    return repair.accounts().select("content_type", "id", *value_columns, "outcome")


def silver_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's on-time records, merge late-arriving ones and return the corrections."""
    records = Capture(spark, data_dir).records()
    history = RestatedHistory(spark, scratch_path(spark, "history"))
    history.publish(records)
    history.restate(records)
    return history.corrections()


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all past snapshots and backfill them into a history table partitioned by day."""
    history = SilverHistory(spark, scratch_path(spark, "history"))
    history.backfill(Capture(spark, data_dir).records())
    return history.table.read()


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each title's latest clean record into copies of the silver tables; return the result."""
    capture = Capture(spark, data_dir)
    merged = upsert.upsert_silver(capture.warehouse().silver, capture.records())
    value_columns = ("title", "vote_average", "vote_count", "popularity", "ingested_at")
    return merged.select("content_type", "id", *value_columns, "action")


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and rejected records separately and return the rejects with their reasons."""
    split = split_and_quarantine(
        Capture(spark, data_dir).records(), scratch_path(spark, "records")
    )
    return split.quarantine.select(
        "content_type",
        "record_id",
        "ingest_date",
        "feed",
        "id",
        "reason",
        "winner_record_id",
    )


def bronze_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the expired bronze keys and report expired and retained objects and bytes per folder."""
    expiry = RetentionPolicy(as_of=run_date).apply(Capture(spark, data_dir).objects())
    expiry.expired_keys.write.parquet(scratch_path(spark, "expired"))
    return expiry.report


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all pages into a verified archive and return each page's size, checksum and file."""
    archive = PageArchive(spark, scratch_path(spark, "archive"))
    compact_pages(Capture(spark, data_dir).objects(), archive)
    return build_manifest(archive)
