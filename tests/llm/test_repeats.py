"""Test suffix sorting and repeated substring detection against brute-force references."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.deep_shallow import SHALLOW_DEPTH, sort_suffixes
from reelmart.llm.repeats import find_repeats, remove_repeats
from reelmart.operators.skew import salted_join
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    find_true_runs,
    with_conflicting_columns,
)


def brute_force_spans(texts: list[str | None], width: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    starts = [range(len(data) - width + 1) for data in encoded]
    counts = Counter(
        d[i : i + width]
        for d, offsets in zip(encoded, starts, strict=True)
        for i in offsets
    )
    spans = []
    for data, offsets in zip(encoded, starts, strict=True):
        mask = [False] * len(data)
        for start in offsets:
            if counts[data[start : start + width]] > 1:
                mask[start : start + width] = [True] * width
        spans.append(tuple(find_true_runs(mask)))
    return spans


def brute_force_short_spans(
    texts: list[str | None], n_words: int, width: int
) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    ngram_spans = []
    for data in encoded:
        words = [match.span() for match in re.finditer(rb"\S+", data)]
        bounds = zip(words, words[n_words - 1 :], strict=False)
        ngram_spans.append(
            [(start, end) for (start, _), (_, end) in bounds if end - start < width]
        )
    counts = Counter(
        d[i:j]
        for d, doc_spans in zip(encoded, ngram_spans, strict=True)
        for i, j in doc_spans
    )
    spans = []
    for data, doc_spans in zip(encoded, ngram_spans, strict=True):
        mask = [False] * len(data)
        for start, end in doc_spans:
            if counts[data[start:end]] > 1:
                mask[start:end] = [True] * (end - start)
        spans.append(tuple(find_true_runs(mask)))
    return spans


def assert_spans_match_reference(docs, rows, width, **options):
    actual = find_repeats(docs, width, **options).collect()
    expected = zip(
        rows, brute_force_spans([text for _, text in rows], width), strict=True
    )
    assert to_multiset(
        (r.doc_id, r.text, tuple(map(tuple, r.repeated_spans))) for r in actual
    ) == to_multiset((*row, spans) for row, spans in expected)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * SHALLOW_DEPTH]), max_size=12
    )
)
def test_sort_suffixes_returns_sorted_order_and_lcp_array(parts):
    text = b"".join(parts)
    starts = np.tile(np.arange(len(text) + 1), 2)
    order, lcp = sort_suffixes(text, starts, np.full(len(starts), len(text)))
    suffixes = [text[start:] for start in starts[order]]
    assert sorted(order) == list(range(len(starts))) and suffixes == sorted(suffixes)
    pairs = zip(suffixes, suffixes[1:], strict=False)
    assert lcp.tolist() == [0, *(len(os.path.commonprefix(pair)) for pair in pairs)]


def test_finds_repeated_passages_among_edge_case_rows(spark):
    passage = generate_prose(1, 150, "cc")
    rows = [
        (n, f"{generate_prose(n)} {passage[n : 500 + 9 * n]} {generate_prose(-n)}")
        for n in range(2, 9)
    ]
    rows += [
        (20, passage[:150] * 2),
        (21, "ha " * 400),
        (22, generate_prose(22) + "|" + generate_prose(22)),
    ]
    rows += edge_case_rows()
    assert_spans_match_reference(
        with_conflicting_columns(documents(spark, rows)), rows, 400
    )


def test_repeats_respect_min_length_and_document_boundaries(spark):
    first, second, split = (generate_prose(seed, 200)[:400] for seed in (1, 2, 3))
    texts = [
        f"<{first}>",
        f"[{first}]",
        f"<{second[1:]}>",
        f"[{second[1:]}]",
        split[:200],
        split[200:],
    ]
    rows = list(enumerate([*texts, split, "z" * 400, "y" * 401]))
    actual = dict(
        find_repeats(documents(spark, rows))["doc_id", "repeated_spans"].collect()
    )
    assert {n: spans for n, spans in actual.items() if spans} == {
        0: [(1, 401)],
        1: [(1, 401)],
        8: [(0, 401)],
    }


@pytest.mark.parametrize(
    ("width", "max_bucket_pieces"), [(1, 9), (18, 10_000), (18, 2)]
)
def test_overlapping_repeats_match_brute_force(
    spark, as_if_large, width, max_bucket_pieces
):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(1200)))) for n in range(120)]
    docs = documents(spark, rows).coalesce(1)
    assert_spans_match_reference(docs, rows, width, max_bucket_pieces=max_bucket_pieces)


def test_min_words_adds_only_repeated_word_ngrams(spark, as_if_large):
    rng = random.Random(0)
    words = ["a", "b", "é", "cd", "efghijk"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(120)]
    ngram_pattern = re.compile(rb"(?<!\S)(?=(\S+(?:\s+\S+){5}))")
    matches = [list(ngram_pattern.finditer(text.encode())) for text in texts]
    counts = Counter(match[1] for doc_matches in matches for match in doc_matches)
    expected = []
    for text, doc_matches, byte_spans in zip(
        texts, matches, brute_force_spans(texts, 30), strict=True
    ):
        spans = [
            *byte_spans,
            *(match.span(1) for match in doc_matches if counts[match[1]] > 1),
        ]
        offsets = range(len(text.encode()))
        expected.append(
            find_true_runs(
                [any(start <= i < end for start, end in spans) for i in offsets]
            )
        )
    result_df = find_repeats(
        with_conflicting_columns(documents(spark, enumerate(texts))), 30, min_words=6
    )
    assert dict(result_df["doc_id", "repeated_spans"].collect()) == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("max_bucket_pieces", [10_000, 2])
def test_short_repeats_are_reported_in_separate_column(
    spark, as_if_large, max_bucket_pieces
):
    rng = random.Random(0)
    words = ["a", "b", "é", "a\n", "efghijklm", "efghijkln"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(90))) for _ in range(120)]
    rows = [*enumerate([*texts, *texts[:5], "ha " * 7, "ho " * 6]), *edge_case_rows()]
    ids, texts = zip(*rows, strict=True)
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = find_repeats(
        docs, 40, report_words=6, max_bucket_pieces=max_bucket_pieces
    )
    spans = result_df["doc_id", "repeated_spans", "short_repeated_spans"].collect()
    expected = (
        ids,
        brute_force_spans(texts, 40),
        brute_force_short_spans(texts, 6, 40),
    )
    assert to_multiset((n, tuple(a), tuple(b)) for n, a, b in spans) == to_multiset(
        zip(*expected, strict=True)
    )


def test_splitting_oversized_bucket_preserves_all_repeats(spark):
    boilerplate = generate_prose(0, 100)[:385]
    rng = random.Random(0)
    affixes = ("".join(rng.choices("xy", k=12)) for _ in range(1000))
    rows = [
        (n, f"{generate_prose(n, 30)}{next(affixes)}{boilerplate}{next(affixes)}")
        for n in range(300)
    ]
    assert_spans_match_reference(
        documents(spark, rows), rows, 400, max_bucket_pieces=20
    )


def test_passages_are_deduplicated_per_document_before_join(spark, monkeypatch):
    max_group_sizes = []

    def salted_join_spy(df, lookup_df, keys, *args):
        max_group_sizes.append(
            df.groupBy(*keys).count().agg({"count": "max"}).first()[0]
        )
        return salted_join(df, lookup_df, keys, *args)

    monkeypatch.setattr("reelmart.llm.repeats.salted_join", salted_join_spy)
    # Synthetic data: each document contains two long runs of the same word.
    texts = [
        f"{generate_prose(n, 20)} {'ha ' * 2000}{generate_prose(-n, 20)} {'ha ' * 500 * n}"
        for n in (1, 2, 3)
    ]
    byte_spans = brute_force_spans(texts, 40)
    word_spans = brute_force_short_spans(texts, 6, 40)
    expected = [
        find_true_runs(
            [
                any(start <= i < end for start, end in long + short)
                for i in range(len(text))
            ]
        )
        for text, long, short in zip(texts, byte_spans, word_spans, strict=True)
    ]
    result_df = find_repeats(
        documents(spark, enumerate(texts)), 40, min_words=6, report_words=6
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.repeated_spans for row in rows] == expected
    assert [tuple(row.short_repeated_spans) for row in rows] == word_spans
    # Per document, a bucket holds one piece from inside the runs plus their four boundary pieces.
    assert max(max_group_sizes) <= 5 * len(texts)


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = generate_prose(1)
    unchanged = [(4, None), (5, "")]
    rows = [
        (1, f"one é{passage}é"),
        (2, f"two ĩ{passage}è!"),
        (3, f"\n{passage}"),
        *unchanged,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = remove_repeats(docs)
    assert result_df.columns == docs.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, "one "), (2, "two !"), *unchanged]
    )


def test_documents_are_shuffled_once(spark, as_if_large):
    result_df = find_repeats(
        documents(spark, [(1, generate_prose(1)), (2, generate_prose(1))])
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert "ReusedExchange" in plan
    # The other two shuffles on the row key are for the requested pieces and the spans.
    assert (
        len(re.findall(r"- Exchange hashpartitioning\((key|_group|_work|cast)", plan))
        == 3
    )
