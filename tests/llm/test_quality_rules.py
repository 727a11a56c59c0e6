"""Test text statistics against brute force and robust estimates against known distributions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelmart.llm.outliers import chi_square_quantile, fit_robust_estimates
from reelmart.llm.quality_rules import evaluate_quality_rules, text_statistics
from reelmart.session import create_local_df
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "A",
        "é#",
        "🎬<",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\u2028",
    ]
    rows = [(n, "".join(rng.choices(parts, k=n))) for n in range(300)]
    rows += [(400 + n, "x " * n) for n in range(7)] + edge_case_rows()
    stats_df = text_statistics(documents(spark, rows))
    assert "Python" not in get_physical_plan(
        stats_df
    ) and "Exchange" not in get_physical_plan(stats_df)
    assert to_multiset(stats_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (n, *compute_reference_counts(t)) for n, t in rows
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-3)


def test_estimates_are_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, 0.2], [0, 0.2, 0.5]])
    centres = {"one": np.zeros(3), "two": np.array([50.0, -20, 5])}
    rows = [("tiny", [0.0] * 3)]
    for group, centre in centres.items():
        inliers = rng.multivariate_normal(centre, covariance, 2400)
        outliers = rng.normal(centre + [-6, 8, 0], 0.5, (600, 3))
        rows += [(group, point) for point in np.vstack([inliers, outliers]).tolist()]
    points = create_local_df(spark, rows, "group string, point array<double>")
    estimates = dict(fit_robust_estimates(points, [0.01] * 3).collect())
    assert set(estimates) == set(centres)
    for group, estimate in estimates.items():
        fitted_covariance = np.linalg.inv(np.reshape(estimate.precision, (3, 3)))
        assert estimate.centre == pytest.approx(centres[group], abs=0.15)
        assert (
            fitted_covariance * covariance.trace() / fitted_covariance.trace()
            == pytest.approx(covariance, abs=0.15)
        )
        assert estimate.log_det == pytest.approx(
            np.linalg.slogdet(fitted_covariance)[1]
        )


def test_flags_repetition_only_when_atypical_for_source(spark):
    def make_text(
        seed: int, n_repeated_words: int = 0, n_repeated_lines: int = 0
    ) -> str:
        """Generate 200 words of synthetic text in 11 lines, optionally repeating words or lines."""
        words = generate_prose(seed, 200 - n_repeated_words).split()
        trailing_lines = [words[0]] * n_repeated_lines + list(dict.fromkeys(words))[
            : 10 - n_repeated_lines
        ]
        return "\n".join(
            [" ".join(words[10:] + words[10 : 10 + n_repeated_words]), *trailing_lines]
        )

    rows = [(n, make_text(n), "aa", "web") for n in range(200)]
    rows += [(n, make_text(n, 10 + n % 38), "aa", "songs") for n in range(200, 300)]
    rows += [
        (300, make_text(300, 45)),
        (301, make_text(300, 45), "aa", "songs"),
        (302, make_text(302, 3)),
    ]
    rows += [(303, make_text(303, n_repeated_lines=6))]
    results = evaluate_quality_rules(documents(spark, rows)).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {300, 303}


def test_detects_outliers_per_language_and_source(spark):
    def make_table_text(seed: int) -> str:
        return generate_prose(seed).replace(" ", "|| ")

    rows = [(n, generate_prose(n, 60 + n), "aa", "web") for n in range(300)]
    rows += [(n, make_table_text(n), "aa", None) for n in range(300, 360)]
    rows += [(n, make_table_text(0), "aa", "web") for n in range(400, 700)]
    rows += [
        (701, make_table_text(1), "aa", "rare"),
        (702, generate_prose(2), "aa", "rare"),
        (703, make_table_text(3), None),
    ]
    rows += [
        (704, generate_prose(4, 49)),
        (705, "la di da " * 30),
        (706, generate_prose(6).upper()),
    ]
    rows += edge_case_rows()[:-1]
    result_df = evaluate_quality_rules(with_conflicting_columns(documents(spark, rows)))
    assert "Python" not in get_physical_plan(result_df)
    results = result_df.collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.base_failed} == {
        704,
        705,
        901,
        902,
        903,
        904,
        None,
    }
    outlier_ids = {
        row.doc_id for row in results if not row.kept and not row.base_failed
    }
    assert outlier_ids == {*range(400, 700), 701, 706}
    assert [row.doc_id for row in results if row.kept and row.distance is None] == [703]
