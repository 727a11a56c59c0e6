"""Tests for the feed source and storage layers: round trips, reruns and failed writes."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from datetime import timedelta
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError, URLError

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmart.catalogue import CONTENT_TYPES, FEEDS
from reelmart.models.queries import encode_pages
from reelmart.named_queries import with_shared_ctes
from reelmart.plans import tables
from reelmart.plans.queries import create_silver_tables, sorted_write
from reelmart.session import create_local_df
from reelmart.sources import files, service
from reelmart.sources.bronze import BronzeStore
from reelmart.sources.capture import RUN_DATE, Capture
from reelmart.sources.feeds import PagedFeeds
from reelmart.sources.versions import VersionedDirectory
from reelmart.sources.warehouse import SILVER_SORT_KEYS, Namespace
from tests import made_up
from tests.comparing import assert_same_rows, run_sql, run_sql_with_ctes


def inject_task_failure(df):
    """Return ``df`` modified so that the task processing id 3 fails."""
    return df.withColumn("id", F.expr("IF(id = 3, raise_error('broken'), id)"))


def make_unique_name() -> str:
    return f"test_{uuid.uuid4().hex}"


class TestFeeds:
    # Dummy credential for tests.
    ACCESS_KEY = "not-a-real-key"

    def test_pages_are_fetched_by_url(self, spark, tmp_path):
        folder = tmp_path / "movie" / "popular"
        folder.mkdir(parents=True)
        bodies = {
            1: made_up.page(made_up.title(1, title="Été")),
            3: made_up.page(),
            5: "{}",
        }
        # Simulate a truncated page.
        bodies[4] = bodies[1][:-1]
        for page_number, body in bodies.items():
            (folder / f"fr-FR-{page_number}").write_text(body, "utf-8")
        url = tmp_path.as_uri() + "{endpoint}/{locale}-{page}"
        pages = PagedFeeds(spark, url, FEEDS[:1], max_pages=4).pages(RUN_DATE)
        assert sorted(pages.select("page", "n_attempts", "body").collect()) == [
            (1, 1, bodies[1]),
            (2, 3, None),
            (3, 1, bodies[3]),
            (4, 3, None),
        ]

    @pytest.mark.parametrize("max_pages, lengths", [(None, (10, 1)), (3, (3, 1))])
    def test_crawl_and_log_replay_follow_total_pages_up_to_limit(
        self, spark, tmp_path, max_pages, lengths
    ):
        # The first feed grows from eight pages to ten during the crawl.
        totals = {FEEDS[0]: [8] * 5 + [10] * 5, FEEDS[2]: [1]}
        for feed, reported_totals in totals.items():
            Path(f"{tmp_path}{feed.endpoint}").mkdir(parents=True)
            for page_number, total in enumerate(reported_totals, start=1):
                body = json.dumps(
                    {"page": page_number, "results": [], "total_pages": total}
                )
                Path(f"{tmp_path}{feed.endpoint}/{page_number}").write_text(body)
        url = tmp_path.as_uri() + "{endpoint}/{page}"
        live_source = PagedFeeds(spark, url, list(totals), max_pages=max_pages)
        log = live_source.responses(RUN_DATE)
        assert log.select("response_id").distinct().count() == log.count()
        log.write.parquet(str(tmp_path / "log"))
        pages = (
            replace(live_source, location=str(tmp_path / "log"))
            .pages(RUN_DATE)
            .dropna(subset="body")
        )
        assert sorted(pages.select("feed_key", "page").collect()) == [
            (feed.feed_key, page_index + 1)
            for feed, n_pages in zip(totals, lengths, strict=True)
            for page_index in range(n_pages)
        ]

    def test_feed_without_total_pages_requires_max_pages(self, spark, tmp_path):
        (tmp_path / "1").write_text(made_up.page())
        with pytest.raises(ValueError, match="set max_pages"):
            PagedFeeds(spark, tmp_path.as_uri() + "/{page}", FEEDS[:1]).pages(RUN_DATE)

    def test_access_key_is_sent_but_never_logged(self, monkeypatch):
        requested_urls = []

        def failing_urlopen(url, timeout):
            requested_urls.append(url)
            status = [None, 429, 401][len(requested_urls) - 1]
            raise (
                HTTPError(url, status, url, Message(), None)
                if status
                else URLError(url)
            )

        monkeypatch.setenv(service.ACCESS_KEY_ENV_VAR, self.ACCESS_KEY)
        monkeypatch.setattr(service, "urlopen", failing_urlopen)
        options = {
            "url": "https://feeds.invalid{endpoint}?key={access_key}&page={page}",
            "endpoints": '["/tv/popular"]',
            "locale": "fr-FR",
            "run_date": "2026-05-06",
            "max_pages": "1",
            "attempts": "5",
            "backoff_seconds": "0",
        }
        reader = service.FeedServiceSource(options).reader(None)
        rows = [
            row for partition in reader.partitions() for row in reader.read(partition)
        ]
        assert set(requested_urls) == {
            f"https://feeds.invalid/tv/popular?key={self.ACCESS_KEY}&page=1"
        }
        assert [row[-2] for row in rows] == [None, 429, 401]
        assert self.ACCESS_KEY not in repr(rows) + repr(vars(reader))

    def test_response_log_is_filtered_by_date_locale_and_page_limit(
        self, spark, tmp_path
    ):
        excluded_cases = [
            {"page": 3},
            {"locale": "fr-FR"},
            {"run_date": RUN_DATE - timedelta(days=1)},
        ]
        log = [
            made_up.make_response(
                n, "/tv/popular", "{}", **{"locale": "en-US", **overrides}
            )
            for n, overrides in enumerate([{"page": 2}, *excluded_cases])
        ]
        capture = Capture(spark, made_up.write_capture(tmp_path, feed_responses=log))
        source = PagedFeeds(
            spark, capture.path("feed_responses"), locale="en-US", max_pages=2
        )
        [page] = source.pages(RUN_DATE).collect()
        assert page.request == "/tv/popular?language=en-US&page=2"
        assert page.object_key == "raw/series/popular/2026-05-06/page_2.json"


class TestBronze:
    SCHEMA = "object_key string, body string"

    def test_objects_are_stored_byte_for_byte_and_upserted_by_key(
        self, spark, tmp_path
    ):
        root = tmp_path / "a b%20c"
        store = BronzeStore(spark, str(root))
        initial = {
            "d/page_1.json": "old",
            "d/page_2.json": 'é🎬\r\n"',
            "d/page_3.json": "",
        }
        updates = {
            "d/page_1.json": "new",
            "d/page_2.json": None,
            "d/page_01.json": "not a page",
        }
        for objects in (initial, updates):
            store.put(create_local_df(spark, objects.items(), self.SCHEMA))

        expected = initial | {key: body for key, body in updates.items() if body}
        on_disk = {
            f"d/{file.name}": file.read_bytes().decode()
            for file in (root / "d").iterdir()
        }
        assert on_disk == expected
        assert (
            dict(store.read_objects(["d", "none"])["object_key", "body"].collect())
            == expected
        )
        snapshot = store.snapshot(["d", "none"])
        assert sorted(row.body for row in snapshot.pages.collect()) == [
            "",
            "new",
            'é🎬\r\n"',
        ]
        assert snapshot.n_pages == {"d": 3, "none": 0}

    def test_file_listing_runs_only_on_executors(self, spark, tmp_path, monkeypatch):
        store = BronzeStore(spark, str(tmp_path))
        expected = {f"raw/{n % 3}/{n % 5}/page_{n}.json": "x" * n for n in range(1, 40)}
        store.put(create_local_df(spark, expected.items(), self.SCHEMA))
        monkeypatch.delattr(files, "_locate")
        objects = store.read_objects(["raw"])
        pages = store.snapshot(["raw/1/1"]).pages
        assert (
            dict(objects["object_key", "body"].collect()) == expected
            and pages.count() == 3
        )
        assert objects.inputFiles() == pages.inputFiles() == []

    def test_unsupported_root_uri_fails_fast(self, spark):
        with pytest.raises(ValueError, match="not supported"):
            BronzeStore(spark, "oss://made-up-bucket/bronze")

    def test_rejects_path_traversal_in_object_key(self, spark, tmp_path):
        store = BronzeStore(spark, str(tmp_path / "store"))
        with pytest.raises(PySparkException, match="not a key inside the store"):
            store.put(create_local_df(spark, [("../outside", "x")], self.SCHEMA))
        assert not (tmp_path / "outside").exists()

    def test_page_encoding_round_trips_all_records(self, spark, data_dir):
        encoded = encode_pages(spark, data_dir).collect()
        assert not any("\\u00e9" in page.body.lower() for page in encoded)
        for content in CONTENT_TYPES:
            fields = list(content.fields.values())
            expected = run_sql(
                data_dir,
                f"""SELECT DISTINCT ON (feed, ingest_date, page, pos)
                           feed, ingest_date, page, {", ".join(fields)}
                    FROM {content.name}_records
                    ORDER BY feed, ingest_date, page, pos, record_id DESC""",
            )
            decoded = []
            for page in sorted(
                page for page in encoded if page.content_type == content.name
            ):
                body = json.loads(page.body)
                results = body["results"]
                assert all(list(record) == fields for record in results)
                assert page.ids == ",".join(
                    json.dumps(record["id"]) for record in results
                )
                assert (body["page"], len(results)) == (page.page, page.n_results)
                decoded += [page.asDict() | record for record in results]
            assert expected.from_pylist(decoded, expected.schema) == expected


class TestWarehouse:
    def test_replace_is_atomic_and_visible_through_views(self, spark, tmp_path):
        namespace = Namespace(
            spark, make_unique_name(), str(tmp_path / "it's here")
        ).open()
        assert namespace.replace("t", spark.range(2)) == 2
        namespace.publish_view("v", f"SELECT * FROM {namespace.qualified('t')}")
        with pytest.raises(PySparkException):
            namespace.replace("t", inject_task_failure(spark.range(9)))
        assert namespace.read("v").count() == 2
        snapshot = namespace.snapshot("t")
        assert namespace.replace("t", namespace.read("t").union(spark.range(3))) == 5
        assert (namespace.read("v").count(), snapshot.count()) == (5, 2)

    def test_superseded_folders_exclude_current_table_location(self, spark, tmp_path):
        namespace = Namespace(spark, make_unique_name(), str(tmp_path)).open()
        namespace.replace("t", spark.range(1))
        first_folder = namespace.current_folder("t")
        namespace.replace("t", spark.range(2))
        VersionedDirectory(spark, f"{tmp_path}/t").append(spark.range(3))
        assert (namespace.read("t").count(), namespace.superseded_folders()) == (
            2,
            [first_folder],
        )

    def test_rejects_schema_owned_by_another_warehouse(self, spark, tmp_path):
        name = make_unique_name()
        Namespace(spark, name, str(tmp_path / "a b%20c")).open().open()
        with pytest.raises(ValueError, match="already belongs"):
            Namespace(spark, name, str(tmp_path / "other")).open()

    def test_missing_table_raises_file_not_found(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="stg_movies"):
            Capture(spark, str(tmp_path)).warehouse()

    def test_new_catalog_recovers_latest_committed_version(self, spark, tmp_path):
        namespace = Namespace(spark, make_unique_name(), str(tmp_path)).open()
        namespace.replace("t", spark.range(2))
        namespace.replace("t", spark.range(3).withColumn("more", F.lit(1)))
        with pytest.raises(PySparkException):
            namespace.replace("t", inject_task_failure(spark.range(9)))
        reopened = Namespace(spark, make_unique_name(), str(tmp_path)).open()
        assert sorted(reopened.read("t").collect()) == [(0, 1), (1, 1), (2, 1)]

    @pytest.mark.usefixtures("as_if_large")
    def test_rows_are_sorted_within_and_across_files(
        self, spark, tmp_path, awkward_dir
    ):
        silver = Namespace(
            spark, make_unique_name(), str(tmp_path), SILVER_SORT_KEYS, 25
        ).open()
        tables.overwrite_tables(silver, Capture(spark, awkward_dir).silver_tables())
        file_counts = (
            tables.read_with_file_numbers(silver)
            .groupBy("content_type", "file_no")
            .count()
            .collect()
        )
        for content in CONTENT_TYPES:
            paths = sorted(Path(tmp_path, content.table).glob("*/*.parquet"))
            rows_by_file = [pq.read_table(path).to_pylist() for path in paths]
            sort_keys = [
                [(row[key] is None, row[key]) for key in SILVER_SORT_KEYS]
                for rows in rows_by_file
                for row in rows
            ]
            assert len(rows_by_file) >= 12 and sort_keys == sorted(sort_keys)
            assert sorted(
                row for row in file_counts if row.content_type == content.name
            ) == [
                (content.name, file_no, len(rows))
                for file_no, rows in enumerate(rows_by_file, start=1)
            ]

    def test_sorted_write_preserves_all_rows(self, spark, data_dir):
        statement = (
            "SELECT content_type, id, title, release_date, vote_average FROM catalogue"
        )
        expected = run_sql(data_dir, with_shared_ctes(statement))
        assert_same_rows(sorted_write(spark, data_dir).drop("file_no"), expected)

    def test_created_tables_have_declared_columns(self, spark, awkward_dir):
        expected_counts = run_sql_with_ctes(
            awkward_dir, "FROM warehouse_series"
        ).count()
        metadata_df = create_silver_tables(spark, awkward_dir).filter(
            "table_name = 'stg_series'"
        )
        columns = (
            metadata_df.orderBy("position").select("column_name", "n_filled").collect()
        )
        assert columns == list(expected_counts.items())
