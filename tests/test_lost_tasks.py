"""Tests that retrying a partially completed task neither drops nor duplicates rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ordering import number_rows
from reelmart.sources.bronze import BronzeStore

N_ROWS = 200


@pytest.fixture
def rows(spark, setting, as_if_large) -> DataFrame:
    """Return the ids below ``N_ROWS`` from tasks whose first attempt fails after one batch."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    return spark.range(N_ROWS, numPartitions=4).mapInArrow(
        fail_first_attempt, "id long"
    )


def test_pages_are_stored_exactly_once(spark, rows, tmp_path):
    key = F.format_string("day/page_%d.json", F.col("id") + 1)
    objects_df = rows.select(key.alias("object_key"), F.lit("{}").alias("body"))
    assert BronzeStore(spark, str(tmp_path)).put(objects_df).count() == N_ROWS
    assert [file.read_text() for file in tmp_path.glob("day/page_*")] == ["{}"] * N_ROWS


def test_tied_rows_are_numbered_without_gaps(rows):
    tied_df = rows.select(
        F.lit("movie").alias("kind"), (F.col("id") % 2).alias("rating")
    )
    numbered_df = number_rows(tied_df, ["kind"], ["rating"], "rank", ties=True)
    assert sorted(row.rank for row in numbered_df.collect()) == list(
        range(1, N_ROWS + 1)
    )
