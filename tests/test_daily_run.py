"""Test the daily run: end-to-end output, failures, retries, restarts and lineage."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from datetime import date, timedelta

import pytest

from reelmart.catalogue import FEEDS, MOVIE, SERIES
from reelmart.models.marts import LANGUAGE_TABLE
from reelmart.plans import modelling
from reelmart.plans.daily import DailyRun, read_lineage_entries
from reelmart.plans.ingest import ingest
from reelmart.plans.lineage import build_dataset_events, build_run_events
from reelmart.plans.load import MissingSnapshotError, SilverLoad
from reelmart.plans.outcome import DataError
from reelmart.quality.rules import Rule
from reelmart.sources.archive import PageArchive
from reelmart.sources.bronze import BronzeStore
from reelmart.sources.capture import RUN_DATE, Capture
from reelmart.sources.feeds import PagedFeeds
from reelmart.sources.warehouse import Namespace, Warehouse
from tests import made_up

NEXT_DAY = RUN_DATE + timedelta(days=1)
ALL_STAGES = ["ingest", "load_movies", "load_series", "models", "checks"]

FIELDS = (
    "id",
    "title",
    "release_date",
    "vote_average",
    "vote_count",
    "popularity",
    "original_language",
)
SAMPLE_FEEDS = {
    "movies_popular": [
        (1, "Aube", "2020-01-31", 8.5, 100, 50.0, "fr"),
        (2, "Brume", "", 7.0, 10, 5.0, "en"),
        (3, "Cendre", "2021-05-01", 9.0, 9, 9.0, "en"),
        (None, "Delta", "2021-05-02", 8.0, 50, 1.0, "en"),
        (4, None, "2021-05-03", 8.0, 50, 1.0, "en"),
        (5, "Écume", "2024-02-30", 6.9, 500, 99.0, "en"),
    ],
    "movies_top_rated": [
        (1, "Aube bis", "2020-01-31", 8.6, 101, 51.0, "fr"),
        (3, "Cendre", "2021-05-01", 9.0, 10, 9.0, "en"),
        (6, "Falaise", "2019-03-03", 8.5, 40, 50.0, None),
        (7, "Givre", "2018-04-04", 8.5, 40, None, "ja"),
    ],
    "series_popular": [
        (1, "Havre", "2022-06-06", 9.1, 30, 1.0, "ko"),
        (2, "", None, None, 20, 2.0, "ko"),
    ],
    "series_top_rated": [
        (3, "Isthme", "2023-07-07", 7.5, None, 3.0, "en"),
        (4, "Jetée", "2024-02-29", 7.5, 15, 3.0, "fr"),
    ],
}


def make_daily_run(spark, folder, responses, **settings) -> DailyRun:
    capture = Capture(spark, made_up.write_capture(folder, feed_responses=responses))
    source = PagedFeeds(spark, capture.path("feed_responses"))
    store = BronzeStore.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    return DailyRun(
        source, store, warehouse, RUN_DATE, retry_delay_seconds=0, **settings
    )


def get_stage_statuses(run: DailyRun) -> list[tuple[str, str]]:
    return [
        (entry["stage"], entry["status"]) for entry in run.ledger.entries(run.run_date)
    ]


def get_ranked_ids(run: DailyRun) -> set[int]:
    return {row.content_id for row in modelling.read_ranking(run.warehouse).collect()}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> DailyRun:
    responses = []
    for response_id, feed in enumerate(FEEDS):
        content = MOVIE if feed.content_type == MOVIE.name else SERIES
        records = (
            dict(zip(FIELDS, row, strict=True)) for row in SAMPLE_FEEDS[feed.feed_key]
        )
        body = made_up.page(
            *(made_up.to_source_fields(record, content) for record in records)
        )
        responses.append(made_up.make_response(response_id, feed.endpoint, body))
    run = make_daily_run(spark, tmp_path_factory.mktemp("example"), responses)
    assert run.run() == ALL_STAGES
    return run


def test_silver_tables_have_expected_ids_and_release_dates(example):
    def read_release_dates(content):
        return dict(
            example.warehouse.silver.read(content.table)["id", "release_date"].collect()
        )

    movie_dates = {
        1: date(2020, 1, 31),
        2: None,
        5: None,
        6: date(2019, 3, 3),
        7: date(2018, 4, 4),
    }
    assert read_release_dates(MOVIE) == movie_dates
    assert read_release_dates(SERIES) == {
        1: date(2022, 6, 6),
        2: None,
        4: date(2024, 2, 29),
    }


def test_ranking_mart_has_expected_ranks(example):
    ranking_df = modelling.read_ranking(example.warehouse)
    assert ranking_df["content_type", "content_id", "rank_by_type"].collect() == [
        ("series", 1, 1),
        ("movie", 7, 1),
        ("movie", 1, 2),
        ("movie", 6, 3),
        ("series", 4, 2),
        ("movie", 2, 4),
    ]


def test_language_mart_has_expected_shares(example):
    assert modelling.read_languages(example.warehouse).collect() == [
        ("en", "movie", 2, 40.0),
        ("fr", "movie", 1, 20.0),
        ("ja", "movie", 1, 20.0),
        (None, "movie", 1, 20.0),
        ("ko", "series", 2, 66.67),
        ("fr", "series", 1, 33.33),
    ]


def test_lineage_connects_feeds_to_marts(example):
    events = (
        build_dataset_events(example.ledger.table())
        .orderBy("entry_no", "direction")
        .collect()
    )
    known_datasets = {f"feed:{feed.endpoint}" for feed in FEEDS}
    for event in events:
        if event.direction == "write":
            known_datasets.add(event.dataset)
        assert (
            event.dataset in known_datasets
            and event.columns
            and event.event_type == "COMPLETE"
        )
    row_counts = {
        event.dataset: event.n_rows for event in events if event.direction == "write"
    }
    assert (row_counts["silver:stg_movies"], row_counts["mart:fct_top_content"]) == (
        5,
        6,
    )

    payloads = [
        json.loads(row.event)
        for row in build_run_events(example.ledger.table()).collect()
    ]
    assert {payload["job"]["name"] for payload in payloads} == set(ALL_STAGES)
    assert len({uuid.UUID(payload["run"]["runId"]) for payload in payloads}) == 5


def test_lineage_shows_each_mart_reading_both_staging_views(example):
    events_df = build_dataset_events(read_lineage_entries(example.warehouse)).filter(
        "direction = 'read'"
    )
    reads = set(events_df.select("stage", "dataset").collect())
    assert {
        (m, f"staging:{v}") for m in modelling.MARTS for v in modelling.VIEWS
    } <= reads


def test_ingest_reports_failed_page_and_stores_successful_pages(spark, tmp_path):
    failed = made_up.make_response(9, FEEDS[0].endpoint, None, page=2, http_status=503)
    run = make_daily_run(
        spark,
        tmp_path,
        [*made_up.make_single_page_responses(), failed],
        require_all_pages=True,
    )
    outcome = ingest(run.source, run.store, RUN_DATE)
    assert not outcome.ok
    assert ("total", 4, 4, 1) in outcome.report.collect()
    folders = [feed.folder(RUN_DATE) for feed in FEEDS]
    assert run.store.snapshot(folders).n_pages == dict.fromkeys(folders, 1)
    with pytest.raises(DataError):
        run.run()
    assert get_stage_statuses(run) == [("ingest", "failed")]


@pytest.mark.parametrize("store_type", [BronzeStore, PageArchive])
def test_rerun_overwrites_only_refetched_pages(spark, tmp_path, store_type):
    store = store_type(spark, str(tmp_path / "bronze"))
    initial_responses = (
        made_up.make_single_page_responses()
        + made_up.make_single_page_responses(NEXT_DAY, first_id=11)
    )
    source = make_daily_run(spark, tmp_path / "morning", initial_responses).source
    assert ingest(source, store, RUN_DATE).ok and ingest(source, store, NEXT_DAY).ok

    rerun_responses = [
        made_up.make_response(21, FEEDS[0].endpoint, made_up.page(made_up.title(21))),
        made_up.make_response(22, FEEDS[1].endpoint, None, http_status=503),
    ]
    rerun = replace(
        make_daily_run(spark, tmp_path / "evening", rerun_responses), store=store
    )
    rerun.run()
    assert get_ranked_ids(rerun) == {21, 2, 3, 4}
    [next_day_page] = store.snapshot([FEEDS[0].folder(NEXT_DAY)]).pages.collect()
    assert next_day_page.body == initial_responses[4]["body"]


def test_missing_feed_fails_run_before_writing_silver(spark, tmp_path):
    run = make_daily_run(spark, tmp_path, made_up.make_single_page_responses()[:-1])
    silver = run.warehouse.silver
    with pytest.raises(MissingSnapshotError):
        run.run()
    with pytest.raises(MissingSnapshotError, match="series/top_rated"):
        SilverLoad(run.store, silver, RUN_DATE).run()
    assert silver.current_folder(MOVIE.table) is None


def test_failed_stage_is_retried_and_run_resumes_after_restart(
    spark, tmp_path, monkeypatch
):
    run = make_daily_run(spark, tmp_path, made_up.make_single_page_responses())
    original_replace = Namespace.replace

    def fail_series_write(self, table, rows):
        if table == SERIES.table:
            raise OSError("disk gone")
        return original_replace(self, table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Namespace, "replace", fail_series_write)
        run.run()
    assert get_stage_statuses(run)[2:] == [("load_series", "failed")] * 2
    assert run.warehouse.mart.current_folder(LANGUAGE_TABLE) is None

    # Simulate a restart by using a new prefix with no tables registered in the catalog.
    restarted = replace(
        run, warehouse=replace(run.warehouse, prefix=f"{run.warehouse.prefix}2_")
    )
    assert restarted.run() == ALL_STAGES[2:]
    assert get_ranked_ids(restarted) == {1, 2, 3, 4}
    assert restarted.run() == ALL_STAGES
    assert modelling.read_ranking(restarted.warehouse).count() == 4


def test_only_failed_load_is_retried(spark, tmp_path, monkeypatch):
    run = make_daily_run(spark, tmp_path, made_up.make_single_page_responses())
    original_replace = Namespace.replace
    errors = [OSError("disk busy")]

    def fail_movie_write_once(self, table, rows):
        if table == MOVIE.table and errors:
            raise errors.pop()
        return original_replace(self, table, rows)

    monkeypatch.setattr(Namespace, "replace", fail_movie_write_once)
    run.run(stop_after="load_series")
    assert get_stage_statuses(run)[1:] == [
        ("load_movies", "failed"),
        ("load_series", "succeeded"),
        ("load_movies", "succeeded"),
        ("models", "stopped"),
    ]
    assert run.run() == ["models", "checks"]


def test_resume_reruns_load_overwritten_by_another_run_date(spark, tmp_path):
    responses = (
        made_up.make_single_page_responses()
        + made_up.make_single_page_responses(NEXT_DAY, first_id=11)
    )
    run = make_daily_run(spark, tmp_path, responses)
    assert run.run(stop_after="load_movies") == ALL_STAGES[:2]
    replace(run, run_date=NEXT_DAY).run(stop_after="load_series")
    assert run.run() == ALL_STAGES[1:]
    assert get_ranked_ids(run) == {1, 2, 3, 4}


def test_quality_rule_violation_fails_run_but_preserves_marts(spark, tmp_path):
    rules = [
        Rule(MOVIE.table, "original_language", "unique"),
        Rule(MOVIE.table, "id", "not_null"),
    ]
    run = make_daily_run(
        spark, tmp_path, made_up.make_single_page_responses(), rules=rules
    )
    with pytest.raises(DataError, match="original_language"):
        run.run()
    assert get_stage_statuses(run)[-2:] == [
        ("models", "succeeded"),
        ("checks", "failed"),
    ]
    assert get_ranked_ids(run) == {1, 2, 3, 4}
    with pytest.raises(ValueError, match="positive"):
        modelling.check_silver(run.warehouse, [Rule(MOVIE.table, "id", "positive")])
