"""Tests that results stay complete and correct under heavy key skew."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.models.queries import encode_pages
from reelmart.models.silver import TITLE_DAY_KEY
from reelmart.named_queries import discover_queries, with_shared_ctes
from reelmart.operators.skew import HotKeys
from reelmart.plans.quarantine import split_and_quarantine
from reelmart.quality.records import find_conflicting_duplicates, with_reject_reason
from reelmart.sources.capture import RUN_DATE, Capture
from tests import made_up
from tests.comparing import assert_same_rows, max_partition_share, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_capture(
        tmp_path_factory.mktemp("flooded"), **made_up.generate_skewed_tables()
    )


def test_detects_hot_keys_including_nulls(spark, flooded_dir):
    records = Capture(spark, flooded_dir).records()
    hot_df = HotKeys(records, TITLE_DAY_KEY).mark(records, "hot").filter("hot")
    assert {row.id for row in hot_df.select("id").distinct().collect()} == {None, 1, 2}


def test_validation_spreads_hot_keys_across_partitions(spark, flooded_dir):
    assert (
        max_partition_share(with_reject_reason(Capture(spark, flooded_dir).records()))
        < 0.2
    )


@pytest.mark.parametrize("title_id", ["id", "record_id"], ids=["hot", "ordinary"])
def test_validation_spreads_compressible_records_across_partitions(
    spark, setting, flooded_dir, title_id
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "true")
    setting("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    # Synthetic overviews that take hundreds of MB in memory but compress to almost nothing in a shuffle.
    overrides = {"id": F.col(title_id), "overview": F.repeat("feed", 700)}
    records = Capture(spark, flooded_dir).records().withColumns(overrides)
    assert max_partition_share(with_reject_reason(records)) < 0.25


@pytest.mark.parametrize("capture, n_passes", [("awkward_dir", 2), ("flooded_dir", 3)])
def test_validation_scans_input_twice_plus_once_for_hot_keys(
    spark, request, tmp_path, capture, n_passes
):
    records = Capture(spark, request.getfixturevalue(capture)).records()
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    split_and_quarantine(records.mapInArrow(count_rows, records.schema), str(tmp_path))
    assert n_read.value == n_passes * records.count()


def test_quarantine_split_preserves_distinct_records_under_skew(
    spark, flooded_dir, tmp_path
):
    records = Capture(spark, flooded_dir).records()
    result = split_and_quarantine(records, str(tmp_path))
    combined_df = result.clean.unionByName(result.quarantine.select(*records.columns))
    assert Counter(combined_df.collect()) == Counter(records.distinct().collect())


@pytest.mark.parametrize(
    "n_alike, n_hot", [(3, 0), (30_000, 1)], ids=["ordinary", "hot"]
)
def test_conflicts_count_nulls_zeros_and_duplicate_rows_once(
    spark, tmp_path, n_alike, n_hot
):
    null_fields = dict.fromkeys(["title", "vote_average", "vote_count", "popularity"])
    variants = [
        (1, {}),
        (1, {"title": ""}),
        (1, {"title": "Brume", "vote_count": 10}),
        *(
            (1, {"vote_average": value})
            for value in (0.0, -0.0, 0.0, float("nan"), float("nan"))
        ),
        *[(1, {})] * n_alike,
        *((2, {"popularity": value}) for value in (0.0, -0.0)),
        *((None, {"vote_count": value}) for value in (1, 2)),
    ]
    rows = [
        made_up.record(n, id, **null_fields | values)
        for n, (id, values) in enumerate(variants)
    ]
    records = Capture(
        spark, made_up.write_capture(tmp_path, movie_records=rows * 2)
    ).records()
    assert len(HotKeys(records, TITLE_DAY_KEY)) == n_hot
    assert find_conflicting_duplicates(records).collect() == [
        ("movie", RUN_DATE, 1, 8 + n_alike, 5, 10, 10, 0, True)
    ]


def test_refetched_page_is_rebuilt_from_latest_records(spark, flooded_dir):
    statement = """
        SELECT content_type, feed, ingest_date, page, count(*)::INTEGER AS n_results,
               string_agg(coalesce(id::VARCHAR, 'null'), ',' ORDER BY pos) AS ids
        FROM (
            SELECT DISTINCT ON (content_type, feed, ingest_date, page, pos) * FROM records
            ORDER BY record_id DESC
        )
        GROUP BY ALL"""
    expected = run_sql(flooded_dir, with_shared_ctes(statement))
    assert_same_rows(encode_pages(spark, flooded_dir).drop("body"), expected)
