"""Test fitted sampling rates against their targets and a reference solver."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pytest

from reelmart.llm import mixing
from reelmart.llm.domains import DomainClassifier
from reelmart.llm.mixing import FittedMix, MixTargets, temperature_weights
from reelmart.llm.tables import TRAINING_TARGETS
from reelmart.operators.skew import lookup_join
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def classifier(spark) -> DomainClassifier:
    rows = [
        (n, generate_prose(n, 300, lang), lang)
        for lang in ("aa", "bb", "cc")
        for n in range(30)
    ]
    return DomainClassifier.fit(
        documents(spark, [*rows, (1, None, "aa"), (2, "x", None)]), "lang"
    )


@pytest.fixture(scope="module")
def docs(spark):
    languages = ["aa"] * 6 + ["bb"] * 3 + ["cc"]
    texts = [generate_prose(n, 40 + n % 50, languages[n % 10]) for n in range(1000)]
    texts += [
        f"{generate_prose(n, 30, 'aa')} {generate_prose(n, 30, 'bb')}"
        for n in range(200)
    ]
    sources = ["hot", "hot", "small"]
    return documents(
        spark, [(n, text, None, sources[n % 3]) for n, text in enumerate(texts)]
    )


def tokens_by_domain(rows, weight_col: str) -> np.ndarray:
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_domains_and_sources_meet_targets(classifier, docs):
    targets = MixTargets(
        {"aa": 2, "bb": 2, "cc": 1, "absent": 5}, {"hot": 1, "small": 1}, 60_000
    )
    mix = FittedMix.fit(docs, classifier, targets)
    rows = mix.assign(docs).collect()
    assert sum(0.1 < row.posteriors[0] < 0.9 for row in rows) > 50
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rows)
    assert tokens_by_domain(rows, "rate") == pytest.approx(
        [24_000, 24_000, 12_000], rel=0.01
    )
    assert tokens_by_domain(rows, "n_copies") == pytest.approx(
        [24_000, 24_000, 12_000], rel=0.1
    )
    small_source_tokens = sum(
        row.rate * row.n_tokens for row in rows if row.source == "small"
    )
    small_source_totals = mix.totals.filter(
        "kind = 'source' AND name = 'small'"
    ).first()
    assert (small_source_totals.target, small_source_totals.expected) == pytest.approx(
        (30_000, small_source_tokens)
    )
    assert small_source_tokens == pytest.approx(30_000, rel=0.01)
    sampled_df = mix.sample(docs.repartition(5)).select("doc_id", "copy")
    assert to_multiset(sampled_df) == to_multiset(
        (row.doc_id, n + 1) for row in rows for n in range(row.n_copies)
    )


def test_infeasible_targets_yield_least_squares_solution(classifier, docs):
    mix = FittedMix.fit(
        docs, classifier, MixTargets({"bb": 1, "cc": 4}, max_rate=3, tolerance=1e-5)
    )
    rows = mix.assign(docs).collect()
    matrix = np.array([row.n_tokens * np.array(row.posteriors) for row in rows]).T
    available_tokens = matrix.sum(axis=1)
    target_tokens = available_tokens.sum() * np.array([0, 0.2, 0.8])
    rates = np.ones(len(rows))
    for _ in range(30):
        for i, column in enumerate(matrix.T):
            gradient = column / available_tokens @ (matrix @ rates - target_tokens)
            rates[i] = np.clip(
                rates[i] - gradient / (column / available_tokens @ column), 0, 3
            )
    solver_totals = (matrix @ rates, tokens_by_domain(rows, "rate"))
    expected_loss, actual_loss = (
        ((totals - target_tokens) ** 2 / available_tokens).sum()
        for totals in solver_totals
    )
    assert actual_loss == pytest.approx(expected_loss, rel=0.005)
    assert min(row.rate for row in rows) == 0 and max(row.rate for row in rows) == 3


def test_assigns_rates_to_edge_case_rows(spark, classifier):
    docs = with_conflicting_columns(
        documents(spark, [(n, text, None, None) for n, text in edge_case_rows()])
    )
    rows = (
        FittedMix.fit(
            docs, classifier, MixTargets(temperature_weights(1), temperature_weights(0))
        )
        .assign(docs)
        .collect()
    )
    assert len(rows) == len(edge_case_rows())
    assert all(
        row.rate == row.n_copies == bool((row.text or "").strip()) for row in rows
    )


def test_only_source_targets_apply_without_labels(spark):
    docs = documents(spark, [(1, "a b c", None, "one"), (2, "d", None, "two")])
    mix = FittedMix.fit(
        docs, DomainClassifier.fit(docs, "lang"), MixTargets({}, temperature_weights(0))
    )
    rows = mix.assign(docs).orderBy("doc_id").collect()
    assert [row.rate for row in rows] == pytest.approx([2 / 3, 2], rel=0.01)
    assert {row.domain for row in rows} == {None}


def test_tiny_source_meets_training_target(spark):
    sizes = {"large": 6660, "tiny": 10} | {f"site{n}": 700 for n in range(19)}
    rows = [
        (n, "a " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    docs = documents(spark, rows)
    mix = FittedMix.fit(docs, DomainClassifier.fit(docs, "lang"), TRAINING_TARGETS)
    rates = dict(mix.assign(docs).select("source", "rate").collect())
    scale = sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    assert rates == pytest.approx(
        {source: scale / n**0.5 for source, n in sizes.items()}, rel=0.01
    )
    assert mix.sample(docs).filter("source = 'tiny'").count() in (10, 11)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_meets_targets_with_high_source_cardinality(
    spark, monkeypatch, max_broadcast_bytes
):
    join = partial(
        lookup_join, hot_key_rows=100, max_broadcast_bytes=max_broadcast_bytes
    )
    monkeypatch.setattr(mixing, "lookup_join", join)
    sources = ["hot" if n % 3 == 0 else f"site{n % 500}" for n in range(1500)]
    docs = documents(
        spark,
        [(n, "a " * (1 + n % 4), None, source) for n, source in enumerate(sources)],
    )
    targets = MixTargets({}, temperature_weights(0), tolerance=0.01)
    mix = FittedMix.fit(docs, DomainClassifier.fit(docs, "lang"), targets)
    rows = mix.assign(docs).collect()
    tokens_by_source = Counter()
    for row in rows:
        tokens_by_source[row.source] += row.rate * row.n_tokens
    target_per_source = sum(row.n_tokens for row in rows) / 501
    hot_source_tokens = tokens_by_source.pop("hot")
    assert list(tokens_by_source.values()) == pytest.approx(
        [target_per_source] * 500, rel=0.01
    )
    assert hot_source_tokens < 2 * target_per_source


@pytest.mark.parametrize("weight", [-1, float("nan")])
def test_rejects_invalid_weights(classifier, docs, weight):
    with pytest.raises(ValueError, match="weights"):
        FittedMix.fit(docs, classifier, MixTargets({"aa": 1, "bb": weight}))
