"""Predict a title's original language from character n-grams with multinomial naive Bayes.

Training takes one pass: each task counts n-grams per language and Spark sums the partial counts.
The model has one row per language code (at most 676) and a fixed number of hashed features,
regardless of catalogue size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.values import is_language_code
from reelmart.learning import features
from reelmart.learning.bags import hash_char_ngrams, counts_to_record_batch
from reelmart.session import checkpoint_with_metric


def impute_languages(
    titles: DataFrame, bits: int = 14, smoothing: float = 0.02
) -> DataFrame:
    """Predict every title's original language, training on titles with a valid language code."""
    language = F.col("original_language")
    split_df, distinct_labels = checkpoint_with_metric(
        features.with_train_test_split(
            titles, is_language_code(language), "unknown"
        ).select(
            *features.KEY,
            features.train_label(language),
            _title_with_translation_markers().alias("text"),
        ),
        F.concat_ws(" ", F.collect_set("label")),
    )
    codes = sorted(distinct_labels.split())
    if not codes:
        return split_df.select(
            *features.KEY, F.lit(None).cast("string").alias("predicted_language")
        )

    counts = _count_features(
        split_df.dropna(subset="label").select("label", "text"), codes, bits
    )
    log_priors = np.log(counts[:, -1])
    smoothed_counts = counts[:, :-1] + smoothing
    log_probs = np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))

    @F.arrow_udf("string")
    def predict_language(texts: pa.Array) -> pa.Array:
        log_likelihoods = sum(
            ngrams.scores(log_probs) for ngrams in hash_char_ngrams(texts, bits)
        )
        return pa.array(codes).take((log_priors + log_likelihoods).argmax(axis=1))

    return split_df.select(
        *features.KEY, predict_language("text").alias("predicted_language")
    )


def _title_with_translation_markers() -> Column:
    """Wrap the normalized original title in markers indicating whether it was translated.

    Titles are in the feed's language, so a match with the original title is a useful feature.
    """
    original_title = F.nullif(F.lower(F.trim("original_title")), F.lit(""))
    marker = F.when(original_title == F.lower(F.trim("title")), "\n").otherwise(" ")
    return F.concat(marker, original_title, marker)


def _count_features(train_df: DataFrame, codes: Sequence[str], bits: int) -> np.ndarray:
    """Count hashed features per language; the last column holds the language's title count."""
    shape = (len(codes), 2**bits + 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            label_indices = pc.index_in(batch["label"], pa.array(codes)).to_numpy()
            counts[:, -1] += np.bincount(label_indices, minlength=len(codes))
            for ngrams in hash_char_ngrams(batch["text"], bits):
                np.add.at(counts, (label_indices[ngrams.rows], ngrams.tokens), 1)
        yield counts_to_record_batch(counts, ["row", "column", "n"])

    partial_counts_df = train_df.mapInArrow(
        count_partition, "row bigint, column bigint, n bigint"
    )
    totals_df = partial_counts_df.groupBy("row", "column").agg(
        F.sum("n").alias("value")
    )
    return features.collect_matrix(totals_df, shape)
