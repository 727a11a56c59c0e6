"""Test non-unique IDs: heavily duplicated rows and rows that differ in which column is null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.extraction import extract_main_text
from reelmart.llm.repeats import find_repeats
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.spans import total_span_length
from reelmart.session import create_local_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
)

N_COPIES = 24_000


def flooded(df: DataFrame) -> DataFrame:
    """Append N_COPIES duplicates of the first row, spread across six partitions."""
    first_row = df.first()
    literal_cols = (
        F.lit(first_row[name]).cast(dtype).alias(name) for name, dtype in df.dtypes
    )
    return df.union(df.sparkSession.range(0, N_COPIES, 1, 6).select(*literal_cols))


def collect_with_max_task_rows(df: DataFrame) -> tuple[list[tuple], int]:
    """Return the collected rows and the row count of the largest partition."""
    rows = df.select(F.spark_partition_id(), "*").collect()
    return [row[1:] for row in rows], max(to_multiset(row[:1] for row in rows).values())


def test_find_repeats_distributes_duplicate_documents_across_tasks(spark, as_if_large):
    duplicate_text = generate_prose(1, 15)
    passage = generate_prose(2, 15)
    docs = documents(
        spark,
        [(None, duplicate_text), (2, f"<{passage}"), (3, f">{passage}"), (None, None)],
    )
    repeats_df = find_repeats(with_conflicting_columns(flooded(docs)), 40)
    rows, max_task_rows = collect_with_max_task_rows(
        repeats_df.select("doc_id", total_span_length(F.col("repeated_spans")))
    )
    other_rows = [(2, len(passage)), (3, len(passage)), (None, 0)]
    assert to_multiset(rows) == to_multiset(
        [(None, len(duplicate_text))] * (N_COPIES + 1) + other_rows
    )
    assert max_task_rows < 0.6 * N_COPIES


def test_extraction_distributes_duplicate_pages_across_tasks(spark, as_if_large):
    make_page = "<div>Made-up menu</div><article><p>{}</p></article>".format
    input_rows = [
        (n, f"https://made-up.example/{n}", make_page(generate_prose(n, 20)))
        for n in range(4)
    ]
    pages = create_local_df(
        spark, [*input_rows, [None] * 3], "page_id long, url string, html string"
    )
    expected = extract_main_text(pages).orderBy(F.asc_nulls_last("page_id")).collect()
    rows, max_task_rows = collect_with_max_task_rows(
        extract_main_text(with_conflicting_columns(flooded(pages)))
    )
    assert expected[0].text == " ".join(generate_prose(0, 20).split())
    assert to_multiset(rows) == to_multiset(expected + expected[:1] * N_COPIES)
    assert max_task_rows < 0.6 * N_COPIES


def test_deduplicates_identical_documents_before_shuffling_text(spark, as_if_large):
    docs = documents(
        spark,
        [
            (7, generate_prose(1, 15)),
            (2, generate_prose(1, 15).upper()),
            (3, generate_prose(3)),
        ],
    )
    deduplicated_df = drop_near_duplicates(flooded(docs))
    assert to_multiset(deduplicated_df) == to_multiset(docs.filter("doc_id < 7"))
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    plan_above_union = plan.partition("Union")[0]
    assert "WindowGroupLimit" in plan_above_union.rpartition("Exchange")[2]


def test_distinguishes_rows_with_nulls_in_different_columns(spark):
    text = generate_prose(1, 15)
    input_rows = [(1, None, text), (1, text, None), (2, text, None)]
    repeats_df = find_repeats(
        create_local_df(spark, input_rows, "doc_id long, text string, draft string"), 40
    )
    actual_df = repeats_df.select(
        "doc_id", "text", total_span_length(F.col("repeated_spans"))
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1, None, 0), (1, text, len(text)), (2, text, len(text))]
    )
