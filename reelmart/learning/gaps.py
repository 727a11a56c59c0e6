"""Impute missing ratings and adult flags in the catalogue."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import RATING_SCALE
from reelmart.functions.dates import decade_of
from reelmart.functions.values import words
from reelmart.learning import features
from reelmart.models.silver import min_votes_condition
from reelmart.operators.skew import lookup_join
from reelmart.session import checkpoint_with_metric

_METADATA_HASH_BUCKETS = 2**11


def _tokenize_title_and_overview() -> Column:
    return words(F.concat_ws(" ", "title", "overview"))


def predict_ratings(titles: DataFrame, word_places: int = 2**14) -> DataFrame:
    """Predict a rating for every title from its text, type, language, decade and popularity.

    All words are hashed into ``word_places`` buckets, with no vocabulary cutoff. Metadata uses a
    separate feature space to avoid hash collisions with words.
    """
    low, high = RATING_SCALE
    is_rated = F.expr(min_votes_condition()) & F.col("vote_average").between(low, high)
    metadata_tokens = F.array(
        F.concat_ws("=", F.lit("#type"), "content_type"),
        F.concat_ws("=", F.lit("#language"), "original_language"),
        F.concat_ws("=", F.lit("#decade"), decade_of(F.col("release_date"))),
    )
    split_df = features.with_train_test_split(titles, is_rated, "unrated").select(
        *features.KEY,
        features.train_label(F.col("vote_average")),
        metadata_tokens.alias("facts"),
        _tokenize_title_and_overview().alias("words"),
        F.log1p(F.greatest("popularity", F.lit(0))).alias("attention"),
        F.col("popularity").isNull().alias("attention_unknown"),
    )
    hashed_df = features.with_hashed_features(
        split_df, "words", "word_vector", word_places
    )
    hashed_df = features.with_hashed_features(
        hashed_df, "facts", "fact_vector", _METADATA_HASH_BUCKETS
    )
    input_cols = ["word_vector", "fact_vector", "attention", "attention_unknown"]
    assembled_df = VectorAssembler(inputCols=input_cols, outputCol="named").transform(
        hashed_df
    )
    # Drop the assembler's feature names, which would be serialized with every task of every iteration.
    feature_vector = F.col("named").alias("features", metadata={})
    features_df, n_labelled = checkpoint_with_metric(
        assembled_df.select(*features.KEY, "label", feature_vector), F.count("label")
    )
    predictions_df = features.with_ridge_prediction(
        features_df, n_labelled, 20, (low + high) / 2, "l-bfgs"
    )
    # Ratings have three decimals; rounding also masks floating-point noise from summation order.
    clipped_rating = F.round(
        F.least(F.greatest("estimate", F.lit(low)), F.lit(high)), 3
    )
    return predictions_df.select(
        *features.KEY, clipped_rating.alias("predicted_rating")
    )


def score_adult(
    titles: DataFrame, min_titles: int = 5, shrinkage: float = 10
) -> DataFrame:
    """Estimate each title's adult-content probability from its text; only films are labelled.

    Uses naive Bayes, which trains in one pass. A word's weight is its shift in log odds, smoothed
    towards zero with ``shrinkage`` pseudo-counts at the prior rate. The words of a synopsis are
    not independent, so the summed weights are divided by the square root of their count.
    """
    tokenized_df, prior = checkpoint_with_metric(
        features.with_train_test_split(
            titles, F.col("adult").isin(0, 1), "unlabelled"
        ).select(
            *features.KEY,
            features.train_label(F.col("adult")),
            _tokenize_title_and_overview().alias("tokens"),
        ),
        (F.count_if(F.col("label") == 1) + 0.5) / (F.count("label") + 1),
    )
    words_df = tokenized_df.withColumn("word", F.explode_outer("tokens")).withColumn(
        "word", F.xxhash64("word")
    )
    smoothed_rate = (F.sum("label") + shrinkage * prior) / (F.count("*") + shrinkage)
    prior_log_odds = math.log(prior / (1 - prior))
    # Cast to decimal so the sum does not depend on aggregation order.
    word_weight = (F.log(smoothed_rate / (1 - smoothed_rate)) - prior_log_odds).cast(
        "decimal(8,5)"
    )
    vocab_df = (
        words_df.dropna(subset="label")
        .groupBy("word")
        .agg(F.count("*").alias("n_titles"), word_weight.alias("evidence"))
        .filter(F.col("n_titles") >= min_titles)
        .drop("n_titles")
    )
    log_odds = prior_log_odds + F.zeroifnull(
        F.try_divide(F.sum("evidence"), F.sqrt(F.count("evidence")))
    )
    return (
        lookup_join(words_df, vocab_df, ["word"], "left")
        .groupBy(*features.KEY)
        .agg((1 / (1 + F.exp(-log_odds))).alias("adult_score"))
    )
