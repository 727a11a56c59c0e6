"""Entry points that run the data quality checks and audits on a capture."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.models.pages import select_pages
from reelmart.operators.rows import union_all
from reelmart.quality import feeds, pages, records, rules, tables
from reelmart.sources.capture import RUN_DATE, SCHEDULE_START, Capture


def _audit_silver_tables(
    capture: Capture, audit: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        audit(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in capture.silver_tables().items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows with a null id or title, with enough columns to locate and fix them."""
    output_cols = (
        "column_name",
        "id",
        "title",
        "original_title",
        "vote_count",
        "ingested_at",
    )
    return _audit_silver_tables(
        Capture(spark, data_dir),
        lambda table: rules.find_null_violations(table, ["id", "title"]).select(
            *output_cols
        ),
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each silver table and report whether their rows conflict."""
    movies, series = (
        table.withColumn("table_name", F.lit(name))
        for name, table in Capture(spark, data_dir).silver_tables().items()
    )
    all_titles = movies.unionByName(series, allowMissingColumns=True)
    return rules.find_duplicate_ids(all_titles, ["table_name", "id"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values, skew and range of every silver column."""
    return _audit_silver_tables(Capture(spark, data_dir), tables.profile)


def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each silver table's last load date and stale row count."""
    return _audit_silver_tables(
        Capture(spark, data_dir), lambda table: tables.check_freshness(table, run_date)
    )


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile each title in silver with the row expected from the run date's snapshot."""
    capture = Capture(spark, data_dir)
    return tables.reconcile(capture.catalogue(), capture.records(), run_date)


def check_page_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored pages and records that violate the data contract, per feed and day."""
    return pages.count_page_violations(select_pages(Capture(spark, data_dir).objects()))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types received per feed and day against the declared fields."""
    return pages.profile_field_types(select_pages(Capture(spark, data_dir).objects()))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pages stored by each day's crawl with the totals reported by the service."""
    return pages.coverage(select_pages(Capture(spark, data_dir).objects()))


def snapshot_completeness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find missing snapshots, missing pages and late pages from the object store listing."""
    capture = Capture(spark, data_dir)
    return pages.check_completeness(
        capture.objects(), capture.feeds(), SCHEDULE_START, run_date
    )


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's rows at every stage: ingestion, deduplication, cleaning and ranking."""
    return records.compute_load_funnel(Capture(spark, data_dir).records())


def dedup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting same-day duplicates, and titles lost because the kept record is unusable."""
    return records.find_conflicting_duplicates(Capture(spark, data_dir).records())


def value_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid values per day that the declared rules do not catch."""
    return records.check_values(Capture(spark, data_dir).records())


def column_width_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings that a load will truncate or that will still exceed their column width."""
    return records.audit_widths(Capture(spark, data_dir).records())


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a feed's volume was zero, or far below or above the prior week's median."""
    return feeds.detect_volume_anomalies(Capture(spark, data_dir).records())


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request failures and retry outcomes per endpoint and run."""
    return feeds.summarize_fetch_reliability(Capture(spark, data_dir).responses())
