"""Test the quality classifier's word vectors, neural network and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from reelmart.llm.examples import sample_labelled_examples
from reelmart.llm.network import MLPClassifier, fit_temperature
from reelmart.llm.quality_model import (
    WORD_HASH_BITS,
    QualityModel,
    pool_word_vectors,
    score_quality,
    word_vectors,
)
from reelmart.llm.texts import TextShard
from reelmart.session import create_local_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_prose(seed: int) -> str:
    """Generate prose that is deliberately corrupted in one of three ways."""
    words = generate_prose(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 30)),
    ][seed % 3]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [
        (n, generate_prose(n) if n % 4 else make_corrupted_prose(n)) for n in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, rows) -> QualityModel:
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (None, 1),
        (5, None),
        (5, 1),
        (9999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    return QualityModel.fit(docs, create_local_df(spark, labels, LABEL_SCHEMA))


def test_classifies_held_out_texts_accurately(spark, rows, model):
    scored = score_quality(documents(spark, rows[400:]), model).collect()
    assert np.mean([(row.score > 0.5) == (row.doc_id % 4 > 0) for row in scored]) > 0.97


def test_assigns_probabilities_to_edge_case_rows(spark, model):
    scored = score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert len(scored) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert (
        len({round(row.score, 9) for row in scored if not (row.text or "").strip()})
        == 1
    )


def test_score_is_neutral_without_labels(spark):
    docs = documents(spark, [(1, generate_prose(1))])
    model = QualityModel.fit(docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert score_quality(docs, model).first().score == 0.5


def test_words_with_identical_contexts_have_same_vector(spark):
    texts = ["the cat sat down", "the dog sat down", "seven tons of ore"]
    docs = documents(spark, list(enumerate(texts * 3)))
    vectors = word_vectors(docs)
    cat, dog, tons = vectors[
        TextShard.of([b"cat dog tons"]).hashed_words(WORD_HASH_BITS)[1]
    ]
    assert cat @ dog == pytest.approx(1) and cat @ tons < 0.5
    assert np.array_equal(vectors, word_vectors(docs.repartition(5)))


def test_pooling_does_not_truncate_long_text(model):
    texts = TextShard.of([(generate_prose(1, 9000) + make_corrupted_prose(3)).encode()])
    vectors = model.vectors[texts.hashed_words(WORD_HASH_BITS)[1]].astype(float)
    adjacent_similarity = (vectors[1:] * vectors[:-1]).sum() / len(vectors)
    expected = [
        *vectors.mean(axis=0),
        *vectors.std(axis=0),
        adjacent_similarity,
        np.log1p(len(vectors)),
    ]
    assert pool_word_vectors(texts, model.vectors)[0] == pytest.approx(
        expected, abs=1e-3
    )


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = MLPClassifier.fit(points[:2000], labels[:2000])
    assert np.mean(network.probabilities(points[2000:]).round() == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_labelled_sample_is_capped_and_deduplicated_by_id(spark, rows):
    docs = documents(spark, rows[:50] * 3)
    labels = create_local_df(
        spark, [(n, n % 2) for n in range(500)] + [(1, 0)], LABEL_SCHEMA
    )
    sampled_df = sample_labelled_examples(
        docs, labels, "quality", max_examples=20
    ).select("doc_id")
    assert sorted(to_multiset(sampled_df).values()) == [1] * 20
    all_examples_df = sample_labelled_examples(docs, labels, "quality").select(
        "doc_id", "quality"
    )
    assert to_multiset(all_examples_df) == to_multiset(
        (n, n % 2 * (n > 1)) for n in range(50)
    )
