"""Test language identification on held-out synthetic text."""

from __future__ import annotations

import random

import pytest

from reelmart.llm.languages import (
    identify_languages,
    keep_known_languages,
    fit_language_filters,
)
from reelmart.llm.texts import TextShard
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

GIBBERISH = "".join(random.Random(0).choices("αβγδεζηθικλμνξ ", k=20_000))


@pytest.fixture(scope="module")
def labelled(spark):
    shared_quote = generate_prose(0, 8, "bb")
    rows = [
        (n, f"{generate_prose(n, 150, lang)} {shared_quote}", lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    return documents(spark, [*rows, (1, GIBBERISH, None), (2, None, "aa"), *rows[:5]])


@pytest.fixture(scope="module")
def filters(labelled):
    return fit_language_filters(with_conflicting_columns(labelled))


def test_identifies_short_held_out_texts_regardless_of_label(spark, filters):
    seeds = range(50, 100)
    rows = [
        (n, generate_prose(n, 6, lang).title(), "aa", lang)
        for lang in SYLLABLES
        for n in seeds
    ]
    predictions_df = identify_languages(documents(spark, rows), filters)
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert all(
        row.lang_pred == row.source and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )


def test_texts_without_letters_are_undetermined(spark, filters):
    rows = [*edge_case_rows(), (1, "12 + 3 = 15 € 🎬")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), filters
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_coverage_weights_start_and_end_of_long_text_equally(filters):
    aa_text, dd_text = (
        generate_prose(1, 200_000, lang).encode() for lang in ("aa", "dd")
    )
    coverage, swapped_coverage = filters.coverage(
        TextShard.of([aa_text + b" " + dd_text, dd_text + b" " + aa_text])
    )
    assert (
        coverage == pytest.approx(swapped_coverage, abs=1e-5)
        and coverage[[0, 3]].min() > 0.3
    )


def test_coverage_corrects_for_filter_false_positives(labelled):
    undersized_filters = fit_language_filters(labelled, slot_bits=13)
    assert undersized_filters.false_positive_rates.max() > 0.3
    assert (
        abs(undersized_filters.coverage(TextShard.of([GIBBERISH.encode()]))).max()
        < 0.15
    )


def test_supports_more_than_eight_languages(spark):
    def make_text(language: int, seed: int) -> str:
        letters = [chr(0x4E00 + 64 * language + n) for n in range(6)]
        return "".join(random.Random(seed).choices([*letters, " "], k=300))

    fitted_filters = fit_language_filters(
        documents(spark, [(n, make_text(n, 0), f"l{n}") for n in range(19)])
    )
    predictions_df = identify_languages(
        documents(spark, [(n, make_text(n, 1)) for n in range(19)]), fitted_filters
    )
    assert to_multiset(predictions_df.select("doc_id", "lang_pred")) == to_multiset(
        (n, f"l{n}") for n in range(19)
    )


def test_drops_unknown_languages_unless_filters_are_empty(spark, filters):
    docs = documents(
        spark, [(1, generate_prose(77), None), (2, GIBBERISH, None), (3, "42", None)]
    )
    assert to_multiset(keep_known_languages(docs, filters)) == to_multiset(
        docs.filter("doc_id = 1")
    )
    empty_filters = fit_language_filters(docs)
    assert to_multiset(keep_known_languages(docs, empty_filters)) == to_multiset(
        docs.filter("doc_id < 3")
    )
    assert {
        row.lang_pred for row in identify_languages(docs, empty_filters).collect()
    } == {"und"}
