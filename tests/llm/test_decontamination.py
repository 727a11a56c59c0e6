"""Test the FM-index and contamination detection against brute-force references."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.decontamination import Benchmark, decontaminate, find_contamination
from reelmart.llm.fm_index import FMIndex
from reelmart.session import create_local_df
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def reference_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_findings(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ids_by_ngram[words[start : start + 13]].add(item_id)
    findings = []
    lengths = {len(ngram) for ngram in ids_by_ngram}
    for doc_id, text in rows:
        words = reference_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        contaminated = 20 * len(hit_positions) >= len(words) > 0
        findings.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(item_ids)),
                contaminated,
            )
        )
    return findings


def benchmark(spark, items, **options) -> Benchmark:
    return Benchmark(
        create_local_df(spark, items, "item_id long, text string"), **options
    )


@settings(max_examples=80, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=200), st.data()
)
def test_fm_index_locates_all_occurrences(symbols, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=5))
    index = FMIndex(np.array(symbols))
    size = np.array([len(pattern)])
    [start], [end] = index.search(np.array(pattern), size, size)
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, end))) == expected


@pytest.mark.parametrize("block_bytes", [2**24, 400])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    question = reference_words(generate_prose(1, 30, "bb"))
    answer = reference_words(generate_prose(2, 20, "cc"))
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:] + answer)),
        (9, "ka lo"),
    ]
    items += [
        (3, "Ka, lo!"),
        (4, None),
        (5, " ... "),
        (None, "mi mi"),
        (6, "ka"),
        (6, "ka"),
    ]
    rows = [
        (
            1,
            f"{generate_prose(1)} {'; '.join(question).upper()} {' '.join(answer)} {generate_prose(2)}",
        ),
        (2, " ".join(question[:12])),
        (3, " ".join(question[12:20])),
        (4, " ".join(question[:13]) + " x" * 247),
        (5, " ".join(question[:13]) + " x" * 248),
        (6, "mi mi mi x mi"),
        (7, " ".join(answer).upper()),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = find_contamination(
        docs, benchmark(spark, items, block_bytes=block_bytes)
    ).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in actual
    ) == to_multiset(reference_findings(rows, items))


def test_decontaminate_drops_contaminated_rows_and_optionally_removes_matches(spark):
    rows = [(1, "a b c d"), (2, "é " * 99 + "A, b c. Rest"), (3, None), (4, "c b a")]
    docs = documents(spark, rows)
    items = benchmark(spark, [(1, "a b"), (2, "b c")])
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert get_physical_plan(clean_df).count(") ArrowEvalPython") == 1
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(rows[1:])
    stripped_df = decontaminate(docs, items, cut_hits=True).select("doc_id", "text")
    assert to_multiset(stripped_df) == to_multiset([(2, "é " * 99 + "Rest"), *rows[2:]])


def test_empty_benchmark_flags_no_rows(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), benchmark(spark, [])
    )
    actual_df = result_df.select("n_words", "n_hit", "contaminated")
    assert to_multiset(actual_df) == to_multiset([(2, 0, False), (0, 0, False)])
