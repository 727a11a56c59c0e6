"""Tests that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.catalogue import FEEDS
from reelmart.session import create_local_df
from reelmart.sources.bronze import BronzeStore
from reelmart.sources.capture import RUN_DATE, Capture
from reelmart.streaming.alerts import RatingCrossings
from reelmart.streaming.catalogue import LanguageShare, TopContent
from reelmart.streaming.intake import PageFollower, RecordDedup
from reelmart.streaming.monitoring import FetchSessions
from reelmart.streaming.sinks import UpsertTable
from reelmart.streaming.wiring import STREAM_JOBS
from tests import made_up
from tests.made_up import record

STREAMED_TABLES = ("feed_responses", "bronze_pages", "movie_records", "series_records")
DAY_1, DAY_2, DAY_3 = (RUN_DATE + timedelta(days=n) for n in range(3))


@pytest.fixture
def capture(spark, setting, tmp_path) -> Capture:
    setting("spark.sql.shuffle.partitions", "2")
    return Capture(spark, made_up.write_capture(tmp_path / "in"))


def append_and_catch_up(
    capture: Capture, job, *rows: dict, table: str = "movie_records"
) -> list:
    made_up.append_rows(capture.folder, table, list(rows))
    return sorted(job.catch_up().collect())


def test_top_content_replaces_demoted_title_with_next_ranked(capture, tmp_path):
    job = TopContent(capture.records(stream=True), str(tmp_path / "out"), size=2)

    def get_top_ids_after(*rows: dict) -> list[int]:
        return [row.content_id for row in append_and_catch_up(capture, job, *rows)]

    assert get_top_ids_after(
        *(record(n, n, vote_average=10 - n / 2) for n in (1, 2, 3, 4))
    ) == [1, 2]
    assert get_top_ids_after(record(5, 5, vote_average=9.25)) == [1, 5]
    assert get_top_ids_after(record(6, 1, DAY_2, vote_average=7.5)) == [5, 2]
    assert get_top_ids_after(
        record(7, 5, DAY_3, vote_count=0), record(8, 5, DAY_2)
    ) == [2, 3]


def test_language_correction_updates_counts(capture, tmp_path):
    job = LanguageShare(capture.records(stream=True), str(tmp_path / "out"))
    append_and_catch_up(
        capture, job, record(1, 1, original_language="xx"), record(2, 2)
    )
    assert append_and_catch_up(capture, job, record(3, 1, DAY_2)) == [
        ("fr", "movie", 2, 100.0)
    ]


def test_late_records_update_then_retract_rating_crossing(capture, tmp_path):
    job = RatingCrossings(capture.records(stream=True), str(tmp_path / "out"))

    def get_crossing_dates_after(*rows: dict) -> list:
        return [row.ingest_date for row in append_and_catch_up(capture, job, *rows)]

    assert get_crossing_dates_after(
        record(5, 1, DAY_1, vote_average=6.0), record(6, 1, DAY_3)
    ) == [DAY_3]
    assert get_crossing_dates_after(record(7, 1, DAY_2)) == [DAY_2]
    assert get_crossing_dates_after(record(1, 1, DAY_1)) == []


def test_late_request_merges_two_sessions(capture, tmp_path):
    job = FetchSessions(capture.responses(stream=True), str(tmp_path / "out"))

    def get_session_sizes_after(*minutes: int) -> list[int]:
        rows = (
            made_up.make_response(minute, "/tv/popular", "{}") for minute in minutes
        )
        return [
            row.n_requests
            for row in append_and_catch_up(capture, job, *rows, table="feed_responses")
        ]

    assert get_session_sizes_after(0, 10, 16) == [1, 1, 1]
    assert get_session_sizes_after(5, 10) == [3, 1]


def test_backlog_is_processed_in_bounded_batches(capture, tmp_path):
    for record_id in (1, 2, 1):
        made_up.append_rows(
            capture.folder, "movie_records", [record(record_id, 7, overview="Un phare")]
        )
    records = replace(capture, max_batch_bytes=1).records(stream=True)
    job = RecordDedup(records, str(tmp_path / "out"))
    deduplicated = job.catch_up().select("record_id", "overview").collect()
    assert sorted(deduplicated) == [(1, "Un phare"), (2, "Un phare")]
    assert len(job.table.versions.committed()) > 2


def test_page_files_are_ingested_incrementally(spark, tmp_path):
    store = BronzeStore(spark, str(tmp_path / "bronze"))

    def write_and_ingest(*objects: tuple[str, str]) -> list[tuple]:
        store.put(create_local_df(spark, objects, "object_key string, body string"))
        job = PageFollower(store, str(tmp_path / "out"))
        return [row[2:] for row in sorted(job.catch_up().collect())]

    body = made_up.page(made_up.title(1), None)
    assert write_and_ingest() == []
    assert write_and_ingest((f"{FEEDS[0].folder(DAY_2)}/page_1.json", body)) == [
        (DAY_2, 1, 0, 2, 1)
    ]
    # Simulate a late-arriving, truncated page.
    late_page = (f"{FEEDS[0].folder(DAY_1)}/page_1.json", body[:-1])
    assert write_and_ingest(late_page) == [(DAY_1, 1, 1, 0, 0), (DAY_2, 1, 0, 2, 1)]
    empty_page = (f"{FEEDS[0].folder(DAY_2)}/page_2.json", "")
    assert write_and_ingest(empty_page)[1] == (DAY_2, 2, 1, 2, 1)


def test_pages_are_ingested_exactly_once_after_mid_batch_failure(spark, tmp_path):
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    root = str(tmp_path / "out")

    def write_page(page_number: int) -> None:
        page = (
            f"{FEEDS[0].folder(DAY_1)}/page_{page_number}.json",
            made_up.page(made_up.title(page_number)),
        )
        store.put(create_local_df(spark, [page], "object_key string, body string"))

    def fail_log_write(batch_id, df):
        raise OSError("stopped after the records, before the log")

    write_page(1)
    failing_job = PageFollower(store, root)
    failing_job.ingest.log.write = fail_log_write
    with pytest.raises(StreamingQueryException, match="stopped after the records"):
        failing_job.start(processingTime="1 second").awaitTermination(120)
    write_page(2)
    assert [row[3:] for row in PageFollower(store, root).catch_up().collect()] == [
        (2, 0, 2, 2)
    ]


def get_input_rows_by_stage(spark) -> dict[int, int]:
    """Return the number of rows read from files by each recent stage, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, quantiles, None)
    recent_stages = (stages.apply(n) for n in range(min(stages.size(), 200)))
    return {stage.stageId(): stage.inputRecords() for stage in recent_stages}


@pytest.mark.parametrize("name", ["language_share", "rating_crossings", "new_titles"])
def test_single_record_batch_avoids_full_table_scan(spark, capture, tmp_path, name):
    n_titles = 100_000
    made_up.append_rows(
        capture.folder, "warehouse_movies", [{"id": n} for n in range(n_titles)]
    )
    made_up.append_rows(
        capture.folder, "movie_records", [record(n, n) for n in range(n_titles)]
    )
    job = STREAM_JOBS[name](capture, str(tmp_path / "out"))
    job.catch_up()
    baseline = get_input_rows_by_stage(spark)
    updated_record = record(
        n_titles, 7, DAY_2, vote_average=1.0, original_language="xx"
    )
    made_up.append_rows(capture.folder, "movie_records", [updated_record])
    result = job.catch_up()
    n_read = sum(
        n
        for stage_id, n in get_input_rows_by_stage(spark).items()
        if stage_id > max(baseline)
    )
    assert 0 < n_read < n_titles / 20
    assert (
        result.count()
        == {"language_share": 2, "rating_crossings": 1, "new_titles": 0}[name]
    )


def test_small_upserts_are_merged_without_rewriting_table(spark, tmp_path):
    def make_df(keys, value):
        return create_local_df(spark, [(key, value) for key in keys], "k int, v int")

    table = UpsertTable(
        spark, str(tmp_path), make_df([], 0).schema, ["k"], fold_every=1
    )
    table.upsert(0, make_df(range(20), 0))
    table.upsert(1, make_df([1], 1), cleared=make_df([2], 1))
    table.upsert(2, make_df([3], 2))
    assert len(list((tmp_path / "folded").iterdir())) == 1
    lookup_keys = make_df(range(5), 0).select("k")
    assert dict(table.read(only=lookup_keys).collect()) == {0: 0, 1: 1, 3: 2, 4: 0}
    table.upsert(3, make_df(range(10, 20), 3))
    assert len(list((tmp_path / "folded").iterdir())) == 2
    assert table.read().count() == 19


def test_upsert_table_reads_are_consistent_across_compactions(spark, tmp_path):
    def make_df(*pairs):
        return create_local_df(spark, pairs, "k int, v string")

    table = UpsertTable(spark, str(tmp_path), make_df().schema, ["k"], fold_every=2)
    assert table.read().collect() == []
    table.upsert(0, make_df((1, "a"), (2, "a"), (3, "a"), (3, "b")))
    table.upsert(1, make_df((1, "c")), cleared=make_df((1, ""), (2, "")))
    table.upsert(2, make_df((3, "d")))
    table.upsert(2, make_df((9, "a replay changes nothing")))
    assert sorted(table.read().collect()) == [(1, "c"), (3, "d")]
    assert sorted(table.read(before=2).collect()) == [(1, "c"), (3, "a"), (3, "b")]
    assert table.read(before=1, only=make_df((2, "")).select("k")).collect() == [
        (2, "a")
    ]
