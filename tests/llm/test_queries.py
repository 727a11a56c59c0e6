"""End-to-end tests for the queries and pipeline on complete corpus directories."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256
from string import ascii_letters

import pytest

import corpus_pipeline
from reelmart.llm import queries
from reelmart.llm.__main__ import main
from reelmart.llm.tables import read_table
from reelmart.named_queries import discover_queries
from reelmart.session import create_local_df, store
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import reference_findings
from tests.llm.test_quality_rules import COUNT_COLUMNS, compute_reference_counts
from tests.llm.test_repeats import brute_force_short_spans, brute_force_spans
from tests.llm.test_simhash import compute_reference_clusters

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
QUERIES = [*discover_queries(["llm"]).values(), corpus_pipeline.run]


def write_tables(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = create_local_df(spark, tables.get(name, []), schema)
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> list[tuple]:
    return read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()


@pytest.fixture(scope="module")
def null_corpus(spark, tmp_path_factory) -> str:
    tables = {
        name: [[None] * len(schema.split(","))] * 2 for name, schema in SCHEMAS.items()
    }
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(params=QUERIES, ids=lambda query: query.__name__)
def query(request):
    if request.param is queries.token_counts and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs TOKENIZER_DIR")
    return request.param


def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_handles_all_null_rows(spark, null_corpus, query):
    drops_null_rows = query in (queries.chat_texts, corpus_pipeline.run)
    assert len(query(spark, null_corpus).collect()) == (0 if drops_null_rows else 2)


def test_cli_writes_query_result(spark, tmp_path):
    folder = write_tables(spark, tmp_path, pages=[(1, None, "<p>Made up")])
    main(["page_texts", folder, f"{tmp_path}/out"], spark)
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [(1, None, "Made up", 7)]


def test_read_table_repartitions_only_with_too_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    docs = documents(spark, [(n, generate_prose(n, 5)) for n in range(60)])
    for n_files, should_repartition in ((1, True), (3, False)):
        docs.repartition(n_files).write.parquet(
            f"{tmp_path}/{n_files}/documents.parquet"
        )
        table_df = read_table(spark, f"{tmp_path}/{n_files}", "documents")
        raw_df = spark.read.parquet(f"{tmp_path}/{n_files}/documents.parquet")
        assert table_df.sameSemantics(raw_df) != should_repartition
        assert to_multiset(table_df) == to_multiset(docs)


def test_contamination_matches_reference_on_sample(spark, sample_dir, sample):
    items = read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            *counts,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in reference_findings(sample, items)
    ]
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir)
    ) == to_multiset(expected)
    assert any(contaminated for *_, contaminated in expected)


def test_near_duplicates_match_reference_on_sample(spark, sample_dir, sample):
    expected = (
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in compute_reference_clusters(sample)
    )
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )


def test_repeated_passages_match_reference_on_sample(spark, sample_dir, sample):
    expected = []
    all_spans = brute_force_spans([text for _, text in sample], 400)
    all_short_spans = brute_force_short_spans([text for _, text in sample], 51, 400)
    for (doc_id, text), spans, short_spans in zip(
        sample, all_spans, all_short_spans, strict=True
    ):
        deduplicated = data = (text or "").encode()
        for start, end in reversed(spans):
            deduplicated = deduplicated[:start] + deduplicated[end:]
        sizes = (len(data), len(data) - len(deduplicated), len(spans))
        repeated_offsets = {
            offset for span in spans + short_spans for offset in range(*span)
        }
        expected.append(
            (
                doc_id,
                *sizes,
                sha256(deduplicated).hexdigest(),
                len(repeated_offsets),
                bool(repeated_offsets),
            )
        )
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_reports_repeats_over_fifty_words_below_removal_threshold(spark, tmp_path):
    # Synthetic passages: 51 words in 101 bytes, and 50 words in 149 bytes.
    above_limit = " ".join(ascii_letters[:51])
    at_limit = " ".join(map(str, range(10, 60)))
    texts = [
        f"one {above_limit} two",
        f"é\n{above_limit}",
        f"six {at_limit}",
        f"ten {at_limit}",
        "z" * 401,
        None,
    ]
    folder = write_tables(
        spark, tmp_path, documents=documents(spark, enumerate(texts)).collect()
    )
    result_df = queries.repeated_passages(spark, folder).orderBy("doc_id")
    assert result_df["n_removed", "n_repeated", "has_repeat"].collect() == [
        (0, 101, True),
        (0, 101, True),
        (0, 0, False),
        (0, 0, False),
        (401, 401, True),
        (0, 0, False),
    ]


def test_quality_verdicts_match_reference_counts_and_labels_on_sample(
    spark, sample_dir, sample
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert to_multiset(result_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (n, *compute_reference_counts(t)) for n, t in sample
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_language_id_accuracy_on_held_out_sample(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir)
    rows = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) > 0.98 * len(correct)


def test_quality_score_accuracy_on_held_out_sample(spark, sample_dir):
    predictions_df = queries.quality_scores(spark, sample_dir)
    rows = predictions_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(correct) > 0.93 * len(correct)


def test_pipeline_removes_repeats_over_fifty_words_regardless_of_byte_length(spark):
    # Synthetic passages: 51 words in 101 bytes, and 50 words in 149 bytes.
    above_limit = " ".join(ascii_letters[:51])
    at_limit = " ".join(map(str, range(10, 60)))
    unchanged_rows = [
        (4, f"one {at_limit} two"),
        (5, f"three {at_limit} four"),
        (6, None),
    ]
    rows = [
        (1, f"five {above_limit} six"),
        (2, f"sept é\n{above_limit}"),
        (3, above_limit),
        *unchanged_rows,
    ]
    result_df = corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "")
    assert to_multiset(result_df["doc_id", "text"]) == to_multiset(
        [(1, "five  six"), (2, "sept é\n"), *unchanged_rows]
    )


def test_each_pipeline_stage_removes_only_expected_content(spark, tmp_path):
    passage = generate_prose(500, 90)
    question = generate_prose(501, 40)
    clean_rows = [
        (n, generate_prose(n, 150, lang), lang)
        for n, lang in enumerate(["aa"] * 45 + ["bb"] * 15)
    ]
    dirty_rows = [
        (100, "1234 5678 !!!"),
        (101, "αβγ δεζ ηθι κλμ " * 9, None),
        (102, clean_rows[0][1].upper()),
        (103, f"{generate_prose(103)}<{passage}"),
        (104, f"{generate_prose(104)}>{passage}"),
        (105, f"{generate_prose(105)} {question}"),
    ]
    docs = documents(
        spark,
        clean_rows
        + dirty_rows
        + [(n, text, None, None) for n, text in edge_case_rows()],
    )
    labels = [(n, 1, 0) for n in range(60)]
    tables = {
        "documents": docs.collect(),
        "benchmark": [(1, question)],
        "labels": labels,
    }
    folder = write_tables(spark, tmp_path, **tables)

    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, store(
            stage(spark, with_conflicting_columns(docs), folder), name
        )
        assert docs.dtypes == input_df.dtypes
        dropped_ids_by_stage.append(
            {
                n
                for (n,) in to_multiset(input_df.select("doc_id"))
                - to_multiset(docs.select("doc_id"))
            }
        )
    assert dropped_ids_by_stage == [
        {100, 101, 901, 902, 903, 904, None},
        {102, 905},
        set(),
        {105},
    ]
    texts = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert all(texts[n] == (text, len(text)) for n, text, _ in clean_rows)
    assert texts[103] == (f"{generate_prose(103)}<", len(generate_prose(103)) + 1)

    mixed_df = corpus_pipeline.mix_to_targets(
        spark, with_conflicting_columns(docs), folder
    )
    assert to_multiset(mixed_df.drop("rate")) == to_multiset(
        corpus_pipeline.run(spark, folder).drop("rate")
    )
    assert mixed_df.filter("domain = 'bb'").count() > 2 * 15
