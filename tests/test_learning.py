"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from reelmart.learning import features, forecasts, gaps, queries, segments, topics
from reelmart.learning.bags import hash_char_ngrams
from reelmart.learning.languages import impute_languages
from reelmart.models.silver import clean_daily_records
from reelmart.models.staging import exclude_duplicate_ids
from reelmart.session import create_local_df
from reelmart.sources.capture import Capture
from tests import made_up
from tests.comparing import run_sql_with_ctes

TITLES_SQL = "SELECT *, id AS content_id FROM titles"


def join_with_ground_truth(
    result_df, data_dir: str, sql: str = TITLES_SQL
) -> pd.DataFrame:
    """Join predictions to the ground truth returned by ``sql``, asserting a one-to-one match."""
    predictions = result_df.toPandas()
    ground_truth = run_sql_with_ctes(data_dir, sql)
    joined = predictions.merge(ground_truth, validate="1:1")
    assert len(joined) == len(predictions) == len(ground_truth)
    return joined


def rms(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    u_statistic = scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * n_negative)


def assert_split_roles(
    pdf: pd.DataFrame, is_labelled: pd.Series, unlabelled_role: str
) -> None:
    split = np.where(pdf.content_id % 5 == 0, "test", "train")
    assert list(pdf.role) == list(np.where(is_labelled, split, unlabelled_role))


def test_rating_prediction_beats_mean_baseline(spark, sample_dir):
    pdf = join_with_ground_truth(
        queries.rating_prediction(spark, sample_dir), sample_dir
    )
    assert_split_roles(
        pdf, (pdf.vote_count >= 10) & pdf.vote_average.between(0, 10), "unrated"
    )
    test = pdf[pdf.role == "test"]
    mean = pdf.vote_average[pdf.role == "train"].mean()
    assert rms(test.predicted_rating - test.vote_average) < 0.8 * rms(
        mean - test.vote_average
    )


def test_iterative_solver_converges_to_ridge_optimum(spark):
    rng = np.random.default_rng(0)
    # Mimic word frequencies: a few common features and many rare ones.
    points = (rng.random((400, 300)) < 1 / np.arange(2, 302)).astype(float)
    labels = points @ rng.normal(size=300) + rng.normal(size=400)
    samples = zip(points.tolist(), labels.tolist(), strict=True)
    df = create_local_df(spark, samples, "point array<double>, label double")
    df = df.withColumn("features", array_to_vector("point"))
    exact, iterative = (
        features.with_ridge_prediction(df, 400, 20, 0.0, solver)
        .select("estimate")
        .toPandas()
        .estimate
        for solver in ("normal", "l-bfgs")
    )
    assert rms(iterative - exact) < 0.001


def test_language_imputation_beats_majority_class_baseline(spark, sample_dir):
    pdf = join_with_ground_truth(
        queries.language_imputation(spark, sample_dir), sample_dir
    )
    assert_split_roles(
        pdf, pdf.original_language.str.fullmatch("[a-z]{2}", na=False), "unknown"
    )
    test = pdf[pdf.role == "test"]
    accuracy = (test.predicted_language == test.original_language).mean()
    assert accuracy > (test.original_language == "en").mean() + 0.4


def test_adult_flag_prediction_meets_auc_threshold(spark, sample_dir):
    pdf = join_with_ground_truth(
        queries.adult_flag_prediction(spark, sample_dir), sample_dir
    )
    assert_split_roles(pdf, pdf.adult.isin([0, 1]), "unlabelled")
    test = pdf[pdf.role == "test"]
    assert compute_roc_auc(test.adult_score, test.adult == 1) > 0.9
    texts = [pdf.title.fillna(""), pdf.overview.fillna("")]
    assert pdf.groupby(texts).adult_score.nunique().max() == 1


@pytest.mark.parametrize(
    "model, label, altered, in_range",
    [
        (
            gaps.predict_ratings,
            "vote_average",
            "10 - vote_average",
            lambda x: 0 <= x <= 10,
        ),
        (gaps.score_adult, "adult", "1 - adult", lambda x: 0 <= x <= 1),
        (
            impute_languages,
            "original_language",
            "reverse(original_language)",
            "en fr".count,
        ),
    ],
    ids=["rating", "adult", "language"],
)
def test_holdout_labels_do_not_leak(
    spark, awkward_dir, model, label, altered, in_range
):
    titles_df = exclude_duplicate_ids(Capture(spark, awkward_dir).catalogue())
    predictions = sorted(model(titles_df).collect())
    assert len(predictions) == titles_df.count() and all(
        in_range(row[-1]) for row in predictions
    )
    relabelled_df = titles_df.withColumn(
        label, F.expr(f"IF(id % 5 = 0, {altered}, {label})")
    )
    assert sorted(model(relabelled_df).collect()) == predictions


@pytest.mark.parametrize(
    "query",
    [
        queries.rating_prediction,
        queries.language_imputation,
        queries.adult_flag_prediction,
        queries.title_segments,
        queries.popularity_forecast,
        queries.chart_exit_prediction,
    ],
)
def test_models_handle_single_title(spark, tmp_path, query):
    days = [date(2026, 4, 27) + timedelta(days=n) for n in range(5)]
    capture_dir = made_up.write_capture(
        tmp_path,
        warehouse_movies=[made_up.title(1, adult=0)],
        movie_records=[made_up.record(n, 1, day) for n, day in enumerate(days)],
    )
    result = query(spark, capture_dir).toPandas()
    assert len(result) and result.notna().all(axis=None)


def test_popularity_forecast_beats_last_value_baseline(spark, sample_dir):
    pdf = join_with_ground_truth(
        queries.popularity_forecast(spark, sample_dir),
        sample_dir,
        """SELECT c.content_type, c.id, c.ingest_date + 1 AS forecast_date,
                  c.popularity AS last_popularity, n.popularity AS actual
           FROM clean c LEFT JOIN clean n ON n.popularity > 0
               AND (n.content_type, n.id, n.ingest_date) = (c.content_type, c.id, c.ingest_date + 1)
           WHERE c.popularity > 0 AND c.ingest_date >= DATE '2026-04-29'""",
    )
    baseline_error = rms(np.log(pdf.last_popularity / pdf.actual))
    assert rms(np.log(pdf.predicted_popularity / pdf.actual)) < 0.9 * baseline_error


def test_chart_exit_prediction_meets_auc_threshold(spark, sample_dir):
    pdf = join_with_ground_truth(
        queries.chart_exit_prediction(spark, sample_dir),
        sample_dir,
        """WITH listed AS (
               SELECT DISTINCT content_type, id, ingest_date FROM records
               WHERE feed = 'popular' AND id IS NOT NULL AND ingest_date >= DATE '2026-04-30'
           )
           SELECT *, (content_type, id, ingest_date + 1) NOT IN (FROM listed) AS exits,
                  (content_type, ingest_date + 1) IN (SELECT * EXCLUDE (id) FROM listed) AS known
           FROM listed""",
    )
    assert compute_roc_auc(pdf.exit_probability[pdf.known], pdf.exits[pdf.known]) > 0.8


@pytest.mark.parametrize(
    "model",
    [
        forecasts.predict_exits,
        lambda df, cutoff: forecasts.forecast_popularity(
            clean_daily_records(df), cutoff
        ),
    ],
    ids=["exits", "popularity"],
)
def test_future_records_do_not_leak_into_earlier_predictions(spark, awkward_dir, model):
    records_df = Capture(spark, awkward_dir).records()
    cutoff = date(2026, 4, 30)
    cutoff_preds = set(
        model(records_df.filter(F.col("ingest_date") <= cutoff), cutoff).collect()
    )
    full_preds = set(model(records_df, cutoff).collect())
    assert (
        cutoff_preds
        and cutoff_preds < full_preds
        and all(row[-1] >= 0 for row in full_preds)
    )


def test_segments_are_compact_and_converged(spark, data_dir):
    where_clause = (
        "WHERE vote_count >= 10 AND vote_average BETWEEN 0 AND 10 AND popularity >= 0"
    )
    pdf = join_with_ground_truth(
        queries.title_segments(spark, data_dir),
        data_dir,
        f"{TITLES_SQL} {where_clause}",
    )
    points = np.c_[pdf.vote_average, np.log(pdf.vote_count), np.log1p(pdf.popularity)]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(1, 9))
    centroids = pd.DataFrame(points).groupby(pdf.segment).mean().to_numpy()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment - 1]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("n_points", [3, 8])
def test_few_distinct_points_get_separate_segments(spark, n_points):
    rating = F.least(F.col("id"), F.lit(n_points - 1)) ** 6 / 20_000
    constants = {
        "content_type": F.lit("movie"),
        "vote_count": F.lit(10),
        "popularity": F.lit(0.1),
    }
    df = spark.range(500).withColumns({"vote_average": rating, **constants})
    assert {row.segment for row in segments.segment(df).collect()} == {
        *range(1, n_points + 1)
    }


def test_char_ngrams_do_not_cross_text_boundaries():
    def tokenize(*texts: str | None) -> list[list[int]]:
        row_ids, hashes = np.hstack(
            [bags[:2] for bags in hash_char_ngrams(pa.array(texts, pa.string()), 20)]
        )
        return [list(hashes[row_ids == i]) for i in range(len(texts))]

    texts = ["été", None, "", "🎬", "ab"]
    assert tokenize(*texts) == [tokenize(text)[0] for text in texts]
    assert [len(tokens) for tokens in tokenize(*texts)] == [
        3 + 3 + 2 + 1,
        0,
        0,
        1 + 1,
        2 + 2 + 1,
    ]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = np.random.default_rng(1)
    topic_vocabs = [
        "navire phare marée voile port tempête".split(),
        "enquête juge alibi témoin indice crime".split(),
        "orbite sonde navette étoile fusée comète".split(),
    ]
    overviews = [
        " ".join(["dans", *rng.choice(topic_vocabs[n % 3], 4, False)])
        for n in range(300)
    ]
    rows = [
        ("movie", n, text) for n, text in enumerate([*overviews, None, "", "dans zzzz"])
    ]
    titles_df = create_local_df(
        spark, rows, "content_type string, id long, overview string"
    )
    tagged_rows = sorted(
        topics.tag_topics(titles_df, n_topics=6, max_share=0.5).collect()
    )
    assert [row[2:] for row in tagged_rows[300:]] == [(None, None, None)] * 3
    for row in tagged_rows[:300]:
        assert row.topic_words.split(", ")[0] in topic_vocabs[row.content_id % 3]


def test_no_topics_assigned_without_informative_words(spark, awkward_dir):
    tagged_df = queries.overview_topics(spark, awkward_dir)
    pdf = join_with_ground_truth(tagged_df, awkward_dir)
    assert pdf[["topic", "topic_words", "weight"]].isna().all(axis=None)


def test_sample_topics_are_balanced_and_match_overviews(spark, sample_dir):
    tagged_df = queries.overview_topics(spark, sample_dir)
    sql = (
        "SELECT content_type, id AS content_id, lower(overview) AS overview FROM titles"
    )
    pdf = join_with_ground_truth(tagged_df, sample_dir, sql)
    long_overviews = pdf[pdf.overview.str.len() > 40]
    assert long_overviews.topic.notna().mean() > 0.99
    shares = long_overviews.topic.value_counts(normalize=True)
    assert len(shares) >= 8 and shares.max() < 0.3
    with_topic = long_overviews.dropna()
    pairs = zip(
        with_topic.topic_words.str.split(", "), with_topic.overview, strict=True
    )
    assert np.mean([any(word in text for word in words) for words, text in pairs]) > 0.7


def test_rare_word_affects_prediction(spark):
    rng = np.random.default_rng(1)
    common_words = ["".join(rng.choice(list("abcdefgh"), 7)) for _ in range(1500)]
    base_rows = [
        (n, " ".join(rng.choice(common_words, 20)), rng.normal(5), 0)
        for n in range(3000)
    ]
    rare_rows = [(5 * n + 3001, "zanzibar", 10.0, 1) for n in range(6)]
    test_rows = [(5000, "zanzibar", 5.0, 0), (5005, "unheard", 5.0, 0)]
    titles_df = create_local_df(
        spark,
        base_rows + rare_rows + test_rows,
        "id long, overview string, vote_average double, adult int",
    ).selectExpr(
        "*",
        "'movie' content_type",
        "'' title",
        "50 vote_count",
        "1F popularity",
        "'fr' original_language",
        "DATE '2020-01-01' release_date",
    )
    for model, margin in ((gaps.predict_ratings, 0.5), (gaps.score_adult, 0.2)):
        rare_pred, unseen_pred = sorted(
            model(titles_df).filter("content_id >= 5000").collect()
        )
        assert rare_pred[-1] > unseen_pred[-1] + margin


def test_segmentation_raises_when_not_converged(spark, awkward_dir):
    titles_df = exclude_duplicate_ids(Capture(spark, awkward_dir).catalogue())
    with pytest.raises(RuntimeError, match="not settled"):
        segments.segment(titles_df, tolerance=-1, max_steps=1)
