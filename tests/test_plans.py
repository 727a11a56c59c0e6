"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from reelmart.catalogue import FEEDS, MOVIE
from reelmart.history.changes import VERSIONED_COLUMNS, versions
from reelmart.models.silver import TITLE_KEY, clean_daily_records
from reelmart.named_queries import discover_queries
from reelmart.operators.ordering import range_sort
from reelmart.plans import load
from reelmart.plans.backfill import SilverHistory
from reelmart.session import cut_lineage, get_shared_dir, create_local_df
from reelmart.sources.bronze import BronzeStore
from reelmart.sources.capture import RUN_DATE, Capture
from reelmart.sources.warehouse import Warehouse
from tests import made_up
from tests.comparing import get_physical_plan


@pytest.fixture
def plan(spark, setting, awkward_dir):
    setting("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_physical_plan(discover_queries()[name](spark, awkward_dir))


def filter_lines_by_prefix(text: str, prefix: str) -> str:
    return "\n".join(line for line in text.splitlines() if line.startswith(prefix))


def test_duplicates_are_dropped_before_the_only_shuffle(spark, awkward_dir):
    plan_text = get_physical_plan(
        clean_daily_records(Capture(spark, awkward_dir).records()).select(
            "id", "popularity"
        )
    )
    assert (
        "row_number(), 1, Partial" in plan_text
        and plan_text.count("hashpartitioning") == 1
    )
    assert "overview" not in filter_lines_by_prefix(plan_text, "ReadSchema")


def test_dedup_conflicts_uses_one_shuffle_and_one_sort(plan):
    plan_text = plan("dedup_conflicts")
    assert plan_text.count("hashpartitioning") == 1 and plan_text.count(") Sort\n") == 1
    assert "overview" not in filter_lines_by_prefix(plan_text, "ReadSchema")


def test_versions_shuffle_and_sort_each_value_once(spark, awkward_dir):
    plan_text = get_physical_plan(
        versions(
            cut_lineage(clean_daily_records(Capture(spark, awkward_dir).records()))
        )
    )
    [shuffle_input] = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert re.findall(r"(\w+)#", shuffle_input) == [
        *TITLE_KEY,
        *VERSIONED_COLUMNS,
        "ingest_date",
    ]
    assert plan_text.count(") Sort\n") == 1 and "HashAggregate" not in plan_text


def test_top_ten_limit_is_applied_before_shuffle(plan):
    plan_text = plan("top_titles_per_language")
    assert "row_number(), 10, Partial" in plan_text
    assert "overview" not in filter_lines_by_prefix(plan_text, "ReadSchema")


def test_rank_by_type_avoids_window_operator(plan):
    assert "Window" not in plan("rank_by_type")


def test_filters_are_pushed_down_to_scan(plan):
    assert "GreaterThanOrEqual(vote_count,10)" in filter_lines_by_prefix(
        plan("staging_views"), "PushedFilters"
    )
    assert "GreaterThanOrEqual(vote_average,7.0)" in filter_lines_by_prefix(
        plan("min_rating"), "PushedFilters"
    )
    assert "popular/2026-05-06/" in filter_lines_by_prefix(
        plan("ranking_provenance"), "PushedFilters"
    )


@pytest.mark.parametrize("name", ["project_schema", "union_feeds"])
def test_only_movie_prefixes_are_scanned(plan, name):
    pushed_filters = filter_lines_by_prefix(plan(name), "PushedFilters").splitlines()
    assert all(
        "StringStartsWith(object_key,raw/movies/" in line for line in pushed_filters
    )
    assert pushed_filters and not any("raw/series" in line for line in pushed_filters)


def test_page_bodies_are_shuffled_once_after_partial_deduplication(plan):
    plan_text = plan("paged_feed_scan")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert (
        sum("latest" in columns or "body" in columns for columns in shuffle_inputs) == 1
    )
    assert "row_number(), 1, Partial" in plan_text


def test_range_sort_with_ties_sorts_once(spark, awkward_dir):
    sorted_df = range_sort(
        Capture(spark, awkward_dir).silver(MOVIE), ["release_date"], ties=True
    )
    assert get_physical_plan(sorted_df).count(") Sort") == 1


def test_load_materializes_only_retained_rows_and_truncated_text(spark, monkeypatch):
    body = made_up.page(
        made_up.title(1, overview="x" * 5000), made_up.title(2, vote_count=0)
    )
    pages = [(f"{feed.folder(RUN_DATE)}/page_1.json", body) for feed in FEEDS]
    store = BronzeStore.scratch(spark)
    checkpoints = []
    store.put(create_local_df(spark, pages, "object_key string, body string"))

    def record_checkpoint(df):
        checkpoints.append(cut_lineage(df))
        return checkpoints[-1]

    monkeypatch.setattr(load, "cut_lineage", record_checkpoint)
    counts = load.SilverLoad(store, Warehouse.scratch(spark).silver, RUN_DATE).run(
        [MOVIE]
    )
    assert counts == [(MOVIE.table, 2, 4, 1)]
    assert [len(row.overview) for df in checkpoints for row in df.collect()] == [2000]


def test_snapshot_completeness_prunes_body_column(plan):
    assert "body" not in filter_lines_by_prefix(
        plan("snapshot_completeness"), "ReadSchema"
    )


def test_decode_pages_parses_once_in_jvm_without_shuffle(plan):
    plan_text = plan("decode_pages")
    assert plan_text.count("StructField(results,") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_history_date_filter_prunes_partitions(spark, awkward_dir, tmp_path):
    history = SilverHistory(spark, str(tmp_path))
    history.backfill(Capture(spark, awkward_dir).records())
    plan_text = get_physical_plan(
        history.table.read().filter(f"ingested_at = '{RUN_DATE}'")
    )
    assert str(RUN_DATE) in filter_lines_by_prefix(plan_text, "PartitionFilters")


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
