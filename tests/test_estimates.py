"""Test approximate queries and fitted models against exact brute-force results."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from reelmart.analytics import queries, sketches
from reelmart.analytics.sampling import stratified_sample
from reelmart.models.staging import exclude_duplicate_ids
from reelmart.sources.capture import Capture
from tests.comparing import run_sql_with_ctes

FROM_RECORDS_WITH_ID = "FROM records WHERE id IS NOT NULL"
FROM_STAGED_TITLES = "FROM titles WHERE title IS NOT NULL AND vote_count >= 10"


def approx_nunique(ids: pd.Series):
    return pytest.approx(ids.nunique(), rel=0.05, abs=2)


def filter_by_language(
    df: pd.DataFrame, content_type: str, language: str | None
) -> pd.DataFrame:
    languages = df.original_language
    mask = languages.isna() if pd.isna(language) else languages == language
    return df[(df.content_type == content_type) & mask]


def filter_by_feed(df: pd.DataFrame, row) -> pd.DataFrame:
    return df[(df.content_type == row.content_type) & (df.feed == row.feed)]


def test_approx_distinct_titles_within_tolerance(spark, data_dir):
    records = run_sql_with_ctes(data_dir, FROM_RECORDS_WITH_ID)
    result = queries.approx_distinct_titles(spark, data_dir).collect()
    assert (
        len(result)
        == len(records[["content_type", "original_language"]].drop_duplicates()) + 2
    )
    for row in result:
        group = records[records.content_type == row.content_type]
        if not row.is_total:
            group = filter_by_language(group, row.content_type, row.original_language)
        assert (row.n_rows, row.approx_titles) == (len(group), approx_nunique(group.id))


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    id_col = F.col("id")
    skewed_id = (
        F.when(id_col % 100 == 0, -1).when(id_col % 201 == 1, -2).otherwise(id_col)
    )
    group_cols = dict.fromkeys(
        ("content_type", "feed", "original_language"), F.lit("x")
    )
    records = spark.range(400_000).withColumns({"id": skewed_id, **group_cols})

    estimates = {
        row.approx_titles
        for df in (records, records.union(records).repartition(3))
        for row in sketches.estimate_distinct_titles(df).collect()
    }
    assert list(estimates) == [pytest.approx(records.distinct().count(), rel=0.05)]
    [heavy_hitter] = sketches.find_frequent_titles(records).collect()
    assert (heavy_hitter.id, heavy_hitter.approx_count) == (
        -1,
        pytest.approx(4000, abs=400),
    )


def test_approx_rolling_reach_within_tolerance(spark, data_dir):
    records = run_sql_with_ctes(data_dir, FROM_RECORDS_WITH_ID)
    result = queries.approx_rolling_reach(spark, data_dir).collect()
    assert (
        len(result) == records.groupby(["content_type", "feed", "ingest_date"]).ngroups
    )
    for row in result:
        records_to_date = filter_by_feed(
            records[records.ingest_date <= row.ingest_date], row
        )
        assert row.titles_to_date == approx_nunique(records_to_date.id)
        for estimate, days in ((row.titles_day, 1), (row.titles_week, 7)):
            in_window = records_to_date.ingest_date > row.ingest_date - timedelta(days)
            assert estimate == approx_nunique(records_to_date.id[in_window])


def test_approx_score_quantiles_within_tolerance(spark, data_dir):
    records = run_sql_with_ctes(data_dir, "FROM records")
    result = queries.approx_score_quantiles(spark, data_dir).collect()
    assert len(result) == 4 * 3 * 7
    for row in result:
        values = filter_by_feed(records, row)[row.measure].dropna().astype(float)
        p = row.percent / 100
        assert row.n_values == len(values) and (values == row.value).any()
        assert (values < row.value).sum() <= (p + 0.001) * len(values) + 1
        assert (values <= row.value).sum() >= (p - 0.001) * len(values) - 1


def test_approx_title_percentiles_within_tolerance(spark, data_dir):
    titles = run_sql_with_ctes(data_dir, FROM_STAGED_TITLES).dropna(
        subset=["vote_average", "popularity"]
    )
    result = queries.approx_title_percentiles(spark, data_dir).toPandas()
    assert sorted(result.content_id) == sorted(titles.id)
    for _, group in result.groupby("content_type"):
        for measure, name in (("vote_average", "rating"), ("popularity", "popularity")):
            fraction_above = (
                group[measure].rank(method="min", ascending=False) - 1
            ) / len(group)
            assert (group[f"{name}_standing"] - fraction_above).abs().max() <= 0.01
            by_value = group.groupby(measure)[f"{name}_standing"]
            assert (
                by_value.nunique().max() == 1
                and by_value.first().is_monotonic_decreasing
            )


def test_approx_frequent_titles_within_tolerance(spark, data_dir):
    result = queries.approx_frequent_titles(spark, data_dir).toPandas()
    for _, records in run_sql_with_ctes(data_dir, FROM_RECORDS_WITH_ID).groupby(
        ["content_type", "feed"]
    ):
        counts = records.id.value_counts()
        n_rows = len(records)
        actual = filter_by_feed(result, records.iloc[0]).set_index("id")
        assert set(counts.index[counts >= 0.01 * n_rows]) <= set(actual.index)
        assert (counts[actual.index] >= 0.005 * n_rows).all() and (
            actual.n_rows == n_rows
        ).all()
        assert (
            actual.approx_count - counts[actual.index]
        ).abs().max() <= 0.005 * n_rows


def test_stratified_sample_meets_quotas_regardless_of_row_order(spark, data_dir):
    titles = run_sql_with_ctes(data_dir, "FROM titles")
    sample_df = queries.review_sample(spark, data_dir)
    sample_pdf = sample_df.toPandas()
    for stratum in (
        titles[["content_type", "original_language"]].drop_duplicates().to_numpy()
    ):
        population = filter_by_language(titles, *stratum)
        sampled = filter_by_language(sample_pdf, *stratum)
        k = math.ceil(len(population) / 20)
        assert list(sampled.sort_values("content_id").draw) == list(range(1, k + 1))
        assert len(set(sampled.content_id) & set(population.id)) == k
        assert set(sampled.weight) == {len(population) / k}
        assert (
            abs((sampled.content_id <= population.id.median()).sum() - k / 2)
            <= 2.5 * k**0.5 + 1
        )

    reordered_df = (
        Capture(spark, data_dir).catalogue().orderBy(F.rand(1)).repartition(3)
    )
    assert set(stratified_sample(exclude_duplicate_ids(reordered_df)).collect()) == set(
        sample_df.collect()
    )


def test_similar_titles_approximate_exact_top_five(spark, data_dir):
    titles = run_sql_with_ctes(data_dir, f"{FROM_STAGED_TITLES} AND vote_average >= 7")
    words = {
        (row.content_type, row.id): set(
            regex.findall(r"\p{L}{4,}", (row.overview or "").lower())
        )
        for row in titles.itertuples()
    }

    def compute_jaccard(left, right) -> float:
        return len(words[left] & words[right]) / (len(words[left] | words[right]) or 1)

    def get_top_five_scores(key) -> list[float]:
        candidates = (other for other in words if other != key and other[0] == key[0])
        return sorted(compute_jaccard(key, other) for other in candidates)[-5:]

    result = queries.similar_titles(spark, data_dir).toPandas()
    for key, matches in result.groupby(["content_type", "content_id"]):
        matches = matches.sort_values(
            ["similarity", "similar_id"], ascending=[False, True]
        )
        assert (
            list(matches.place)
            == [1, 2, 3, 4, 5][: len(set(matches.similar_id) - {key[1]})]
        )
        assert list(matches.similarity) == [
            compute_jaccard(key, (key[0], id)) for id in matches.similar_id
        ]
    assert result.similarity.min() > 0
    assert result.similarity.sum() >= 0.95 * sum(
        sum(get_top_five_scores(key)) for key in words
    )


def test_adjusted_ratings_match_ridge_regression_solution(spark, data_dir):
    ratings = run_sql_with_ctes(
        data_dir,
        """SELECT content_type, original_language, vote_average::DOUBLE AS rating,
                  (year(release_date) // 10 * 10)::VARCHAR AS decade
           FROM staged WHERE vote_average BETWEEN 0 AND 10""",
    ).dropna()
    design_matrix = pd.get_dummies(
        ratings.drop(columns="rating"), prefix_sep="=", dtype=float
    )
    mean = ratings.rating.mean()
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(normal_matrix, design_matrix.T @ (ratings.rating - mean))
    result = queries.adjusted_ratings(spark, data_dir).collect()
    assert {f"{row.factor}={row.level}": row[2:] for row in result} == {
        level: (design_matrix[level].sum(), pytest.approx(mean + effect, abs=1e-9))
        for level, effect in zip(design_matrix.columns, effects, strict=True)
    }
