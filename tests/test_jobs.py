"""Tests for jobs supporting the daily run: idempotency, failure recovery and data preservation."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from reelmart.analytics.sketches import ReachSketchStore
from reelmart.catalogue import MOVIE
from reelmart.functions.dates import days_late
from reelmart.history.changes import update_versions, versions
from reelmart.models import marts
from reelmart.models.pages import select_pages
from reelmart.models.silver import clean_daily_records
from reelmart.named_queries import get_reference_sql, with_shared_ctes
from reelmart.plans import modelling, queries, tables
from reelmart.plans.backfill import SilverHistory
from reelmart.plans.dictionary import build_data_dictionary
from reelmart.plans.housekeeping import (
    RetentionPolicy,
    compact_pages,
    build_manifest,
    verify_archive,
)
from reelmart.plans.lineage import build_dataset_events, find_upstream_datasets
from reelmart.plans.load import SilverLoad
from reelmart.plans.outcome import DataError
from reelmart.plans.quarantine import split_and_quarantine
from reelmart.plans.repair import SilverRepair
from reelmart.plans.restatement import RestatedHistory
from reelmart.plans.upsert import count_actions, upsert_silver
from reelmart.session import create_local_df
from reelmart.sources.archive import PageArchive
from reelmart.sources.capture import RUN_DATE, Capture
from reelmart.sources.partitioned import DailyTable
from reelmart.sources.warehouse import Namespace, Warehouse
from tests import made_up
from tests.comparing import assert_same_rows, run_sql, run_sql_with_ctes

RUN_DATES = [RUN_DATE + timedelta(days=n) for n in range(3)]


def make_records_df(spark, capture_dir, *rows):
    return Capture(
        spark, made_up.write_capture(capture_dir, movie_records=list(rows))
    ).records()


def test_backfill_resumes_after_failure_and_reruns_only_selected_days(
    spark, tmp_path, monkeypatch
):
    history = SilverHistory(spark, str(tmp_path / "history"))
    daily_records = (made_up.record(n, n, day) for n, day in enumerate(RUN_DATES))
    records_df = make_records_df(spark, tmp_path / "first", *daily_records)
    original_replace_days = DailyTable.replace_days

    def fail_after_first_day(self, df, days):
        if days != RUN_DATES[:1]:
            raise OSError("stopped")
        return original_replace_days(self, df, days)

    def read_stored_keys():
        return sorted(history.table.read().select("ingested_at", "id").collect())

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DailyTable, "replace_days", fail_after_first_day)
        history.backfill(records_df, days_per_job=1)
    assert history.backfill(records_df) == RUN_DATES[1:]
    assert history.backfill(records_df) == []
    assert read_stored_keys() == [(day, n) for n, day in enumerate(RUN_DATES)]

    corrected_df = make_records_df(
        spark,
        tmp_path / "second",
        made_up.record(0, 70, RUN_DATES[0]),
        made_up.record(1, 71, RUN_DATES[1]),
        made_up.record(2, 72, RUN_DATES[2], vote_count=1),
    )
    assert (
        history.backfill(corrected_df, first_day=RUN_DATES[1], redo=True)
        == RUN_DATES[1:]
    )
    assert read_stored_keys() == [(RUN_DATES[0], 0), (RUN_DATES[1], 71)]


def test_backfill_reprocesses_days_with_late_records(spark, tmp_path):
    on_time = [made_up.record(n, n, day, page=2) for n, day in enumerate(RUN_DATES)]
    late = [
        made_up.record(8, 8, RUN_DATES[0]),
        made_up.record(9, 2, RUN_DATES[2], vote_count=0),
    ]
    history = SilverHistory(spark, str(tmp_path / "history"))
    history.backfill(make_records_df(spark, tmp_path / "first", *on_time))
    all_records_df = make_records_df(spark, tmp_path / "second", *on_time, *late)
    assert history.backfill(all_records_df) == [RUN_DATES[0], RUN_DATES[2]]
    assert history.backfill(all_records_df) == []
    assert sorted(row.id for row in history.table.read().collect()) == [0, 1, 8]


def test_restated_history_matches_backfill_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    records_df = Capture(spark, awkward_dir).records()
    is_late = days_late(F.col("landed_at"), F.col("ingest_date")) > 0
    restated = RestatedHistory(spark, str(tmp_path / "restated"))
    restated.publish(records_df)
    assert restated.corrections().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(DailyTable, "replace_days")
        restated.restate(records_df.filter(is_late))
    assert restated.restate(records_df.filter(is_late)) != []
    assert restated.restate(records_df.filter(is_late)) == []

    expected = run_sql(awkward_dir, get_reference_sql(queries.silver_restatement))
    assert_same_rows(restated.corrections(), expected)
    backfill_df = queries.silver_backfill(spark, awkward_dir)
    assert Counter(restated.history().collect()) == Counter(backfill_df.collect())


def test_restatement_corrects_day_with_only_late_records(spark, tmp_path):
    late_record = made_up.record(1, 5, RUN_DATES[0], landed_at=made_up.at(RUN_DATES[1]))
    capture_dir = made_up.write_capture(tmp_path, movie_records=[late_record])
    corrections_df = queries.silver_restatement(spark, capture_dir)
    assert corrections_df.collect() == [
        ("movie", RUN_DATES[0], 5, "added", None, 1, None, 8.0)
    ]


def test_repair_is_idempotent_and_preserves_rows_after_failure(
    spark, awkward_dir, monkeypatch
):
    capture = Capture(spark, awkward_dir)
    repair = SilverRepair(capture.warehouse())
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Namespace, "replace")
        repair.run()
    assert repair.run().ok
    table_dir = repair.warehouse.silver.current_folder(MOVIE.table)
    assert (
        repair.run().ok
        and repair.warehouse.silver.current_folder(MOVIE.table) == table_dir
    )
    valid_df = repair.warehouse.silver.read(MOVIE.table)
    quarantined_df = repair.quarantine(MOVIE)
    combined_df = valid_df.unionByName(quarantined_df.drop("outcome"))
    assert Counter(combined_df.collect()) == Counter(capture.silver(MOVIE).collect())


def test_data_dictionary_preserves_descriptions_after_reload(spark, awkward_dir):
    capture = Capture(spark, awkward_dir)
    warehouse = capture.warehouse()
    modelling.build_models(warehouse)
    entries = build_data_dictionary(warehouse).collect()
    tables.overwrite_tables(warehouse.silver, capture.silver_tables())
    assert build_data_dictionary(warehouse).collect() == entries and len(entries) == 59
    assert spark.catalog.getDatabase(warehouse.silver.name).description

    columns = {
        row.column_name: row for row in entries if row[:2] == ("silver", MOVIE.table)
    }
    assert [(row.position, name) for name, row in columns.items()] == [
        *enumerate(MOVIE.silver_schema.names, start=1)
    ]
    assert {row.n_rows for row in columns.values()} == {capture.silver(MOVIE).count()}
    assert [row.rules for row in entries if row.rules] == [
        "not_null,unique",
        "not_null",
    ] * 2
    documented = [
        columns[name] for name in ("id", "title", "vote_average", "ingested_at")
    ]
    descriptions = {
        columns["id"].relation_description,
        *(row.column_description for row in documented),
    }
    assert (
        len(descriptions) == 5
        and all(descriptions)
        and "0 to 10" in columns["vote_average"].column_description
    )


def test_lineage_uses_latest_completed_build_per_model(spark, awkward_dir, monkeypatch):
    warehouse = Capture(spark, awkward_dir).warehouse()
    modelling.build_with_lineage(warehouse, RUN_DATE)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(marts, "ranking")
        modelling.build_with_lineage(warehouse, RUN_DATE)
    ledger_df = modelling.get_model_ledger(warehouse).table()
    events = set(
        build_dataset_events(ledger_df)[
            "stage", "attempt", "event_type", "run_id"
        ].collect()
    )
    assert Counter(event.event_type for event in events) == {
        "START": 8,
        "COMPLETE": 7,
        "FAIL": 1,
    }

    attempts = {
        event.run_id: event.attempt for event in events if event.event_type == "START"
    }
    lineage_rows = find_upstream_datasets(ledger_df).collect()
    assert Counter(row.distance for row in lineage_rows) == {1: 6, 2: 4}
    table_names = {name for row in lineage_rows for name in row[:2]}
    row_counts = {
        name: spark.table(warehouse.prefix + name).count() for name in table_names
    }
    for row in lineage_rows:
        assert attempts[row.run_id] == (1 if row.model == "mart.fct_top_content" else 2)
        assert (row.model_rows, row.upstream_rows) == (
            row_counts[row.model],
            row_counts[row.upstream],
        )


def test_incremental_sketches_match_full_build(spark, awkward_dir, tmp_path):
    records_df = Capture(spark, awkward_dir).records()
    full, incremental = (
        ReachSketchStore(spark, str(tmp_path / name)) for name in ("whole", "parts")
    )
    full.summarize(records_df)
    is_late = F.col("record_id") % 3 == 0
    is_movie = F.col("content_type") == MOVIE.name
    for batch_filter in (~is_late & is_movie, ~is_late & ~is_movie, is_late, is_late):
        incremental.summarize(records_df.filter(batch_filter))
    assert sorted(incremental.reach().collect()) == sorted(full.reach().collect())


def test_upsert_is_idempotent(spark, awkward_dir):
    capture = Capture(spark, awkward_dir)
    silver = capture.warehouse().silver
    merged_df = upsert_silver(silver, capture.records(), contents=[MOVIE])
    stored_rows = Counter(silver.read(MOVIE.table).collect())
    cols = [*MOVIE.fields, "ingested_at"]
    assert Counter(silver.read(MOVIE.table)[cols].collect()) == Counter(
        merged_df[cols].collect()
    )

    rerun_df = upsert_silver(silver, capture.records(), contents=[MOVIE])
    assert count_actions(rerun_df).collect() == [("movie", 0, 0, stored_rows.total())]
    assert Counter(silver.read(MOVIE.table).collect()) == stored_rows


def test_incremental_version_updates_match_full_rebuild(spark, awkward_dir):
    clean_df = clean_daily_records(Capture(spark, awkward_dir).records())
    mart = Warehouse.scratch(spark).mart
    for last_day in (RUN_DATE - timedelta(days=7), RUN_DATE - timedelta(days=1)):
        update_versions(mart, clean_df.filter(F.col("ingest_date") <= last_day))
    today_df = clean_df.filter(F.col("ingest_date") == RUN_DATE)
    for batch_df in (today_df.filter("content_type = 'movie'"), today_df, today_df):
        stored_df = update_versions(mart, batch_df)
    assert Counter(stored_df.collect()) == Counter(versions(clean_df).collect())


def test_versions_match_full_rebuild_after_late_or_corrected_middle_day(
    spark, awkward_dir
):
    clean_df = clean_daily_records(Capture(spark, awkward_dir).records())
    days = sorted(day for (day,) in clean_df.select("ingest_date").distinct().collect())
    is_middle_day = F.col("ingest_date") == days[len(days) // 2]
    mart = Warehouse.scratch(spark).mart
    update_versions(mart, clean_df.filter(~is_middle_day))
    stored_df = update_versions(mart, clean_df.filter(is_middle_day))
    assert Counter(stored_df.collect()) == Counter(versions(clean_df).collect())
    corrected_df = clean_df.filter(~is_middle_day | (F.col("id") % 2 == 0))
    stored_df = update_versions(mart, corrected_df.filter(is_middle_day))
    assert Counter(stored_df.collect()) == Counter(versions(corrected_df).collect())


def test_versions_are_null_safe_and_count_duplicate_days(spark):
    days = [RUN_DATE + timedelta(days=n) for n in range(6)]
    all_null = (None, None, None)
    with_title = ("", None, None)
    with_date = ("", RUN_DATE, None)
    history = [
        all_null,
        all_null,
        with_title,
        with_date,
        ("", RUN_DATE, "fr"),
        all_null,
    ]
    rows = [
        ("movie", 1, day, *values) for day, values in zip(days, history, strict=True)
    ]
    rows += [
        ("series", 1, days[0], *all_null),
        *[("movie", None, days[0], *all_null)] * 2,
    ]
    rows += [("movie", 2, None, *all_null), ("movie", 2, days[1], *all_null)]
    rows += [("movie", 3, None, *all_null), ("movie", 3, days[1], *with_title)]
    schema = """content_type string, id long, ingest_date date,
        title string, release_date date, original_language string"""
    assert set(versions(create_local_df(spark, rows, schema)).collect()) == {
        ("movie", 1, 1, *all_null, days[0], days[2], 2, days[1]),
        *(
            ("movie", 1, n, *history[n], days[n], days[n + 1], 1, days[n])
            for n in (2, 3, 4)
        ),
        ("movie", 1, 5, *all_null, days[5], None, 1, days[5]),
        ("series", 1, 1, *all_null, days[0], None, 1, days[0]),
        ("movie", None, 1, *all_null, days[0], None, 2, days[0]),
        ("movie", 2, 1, *all_null, days[1], None, 2, days[1]),
        ("movie", 3, 1, *all_null, None, days[1], 1, None),
        ("movie", 3, 2, *with_title, days[1], None, 1, days[1]),
    }


def test_every_record_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    records_df = Capture(spark, awkward_dir).records()
    result = split_and_quarantine(records_df, str(tmp_path))
    combined_df = result.clean.unionByName(
        result.quarantine.select(*records_df.columns)
    )
    assert Counter(combined_df.collect()) == Counter(records_df.distinct().collect())
    assert result.clean.count() == len(
        run_sql_with_ctes(awkward_dir, "SELECT id FROM clean")
    )


def test_retention_expires_raw_objects_at_90_days(spark, tmp_path):
    ages = {"raw/due": 90, "raw/young": 89, "raw/future": -5, "rawer/old": 400}
    rows = [
        {
            "object_key": key,
            "written_at": made_up.at(RUN_DATE - timedelta(age), 1439),
            "body": "",
        }
        for key, age in ages.items()
    ]
    objects_df = Capture(
        spark, made_up.write_capture(tmp_path, bronze_pages=rows)
    ).objects()
    result = RetentionPolicy(RUN_DATE).apply(objects_df)
    assert result.expired_keys.collect() == [("raw/due",)]
    assert result.kept.count() == 3
    assert (
        RetentionPolicy(RUN_DATE, prefix="raw", days=1).apply(objects_df).kept.count()
        == 1
    )


class TestArchive:
    MANIFEST = with_shared_ctes(
        """SELECT object_key, content_type, feed, ingest_date, strlen(body) AS n_bytes,
                  sha256(body) AS body_sha256
           FROM stored"""
    )

    def test_archives_all_pages_in_one_file_per_day(self, spark, data_dir):
        manifest_df = queries.bronze_compaction(spark, data_dir)
        assert_same_rows(
            manifest_df.drop("archive_file"), run_sql(data_dir, self.MANIFEST)
        )
        files = manifest_df.select("archive_file", "ingest_date").distinct().collect()
        assert len(files) == len(dict(files)) == len({day for _, day in files})

    def test_recompaction_preserves_expired_pages(self, spark, awkward_dir, tmp_path):
        objects_df = Capture(spark, awkward_dir).objects()
        archive = PageArchive(spark, str(tmp_path))
        compact_pages(objects_df, archive)
        compact_pages(
            objects_df.filter(F.col("object_key").contains("page_2")), archive
        )
        manifest_df = build_manifest(archive).drop("archive_file")
        assert_same_rows(manifest_df, run_sql(awkward_dir, self.MANIFEST))

    def test_verification_detects_corruption(self, spark, awkward_dir):
        pages_df = select_pages(Capture(spark, awkward_dir).objects())
        modified_df = pages_df.withColumn("body", F.trim("body"))
        for corrupted_df in (
            pages_df.filter("page > 1"),
            pages_df.union(pages_df),
            modified_df,
        ):
            with pytest.raises(DataError):
                verify_archive(pages_df, corrupted_df)

    def test_silver_loads_directly_from_archive(self, spark, awkward_dir, tmp_path):
        archive = PageArchive(spark, str(tmp_path))
        compact_pages(Capture(spark, awkward_dir).objects(), archive)
        load = SilverLoad(archive, Warehouse.scratch(spark).silver, RUN_DATE)
        expected = run_sql(awkward_dir, get_reference_sql(queries.silver_load))
        assert_same_rows(load.report(load.run()), expected)
