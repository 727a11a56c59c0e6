"""Ratings adjusted for low vote counts and for catalogue composition."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import RATING_SCALE
from reelmart.functions.dates import decade_of
from reelmart.functions.values import map_lookup
from reelmart.operators.ordering import middle_values
from reelmart.session import cut_lineage, create_local_df

_EFFECT_SCHEMA = "factor string, level string, n_titles bigint, adjusted_rating double"


def _filter_valid_ratings(staged_df: DataFrame) -> DataFrame:
    return staged_df.filter(F.col("vote_average").between(*RATING_SCALE))


def compute_weighted_ratings(titles_df: DataFrame) -> DataFrame:
    """Shrink each rating towards its type's mean, with the median vote count as prior weight."""
    rated_df = cut_lineage(
        _filter_valid_ratings(titles_df).select(
            "content_type", "content_id", "vote_average", "vote_count"
        )
    )
    vote_histogram_df = rated_df.groupBy("content_type", "vote_count").count()
    medians_df = middle_values(
        vote_histogram_df, ["content_type"], "vote_count", "count"
    )
    means_df = rated_df.groupBy("content_type").agg(
        F.avg("vote_average").alias("type_mean")
    )
    votes = F.col("vote_count").cast("double")
    prior_votes = F.col("low_middle")
    weighted_rating = (
        votes * F.col("vote_average") + prior_votes * F.col("type_mean")
    ) / (votes + prior_votes)
    type_priors_df = F.broadcast(medians_df.join(means_df, "content_type"))
    return rated_df.join(type_priors_df, "content_type").select(
        *rated_df.columns,
        prior_votes.alias("prior_votes"),
        weighted_rating.alias("weighted_rating"),
    )


def compute_adjusted_ratings(
    staged_df: DataFrame, l2_penalty: float = 10.0
) -> DataFrame:
    """Compute the mean rating of each type, language and decade, controlling for the other two.

    Fits an exact ridge regression with one effect per level. Language is free text and can have
    high cardinality, but each row has only one, so Spark eliminates each language from the normal
    equations independently. The reduced system (the Schur complement) has one unknown per type and
    decade. It is solved on the driver, and Spark back-substitutes to get the language effects.
    """
    cells = cut_lineage(
        _filter_valid_ratings(staged_df)
        .dropna(subset=["original_language", "release_date"])
        .groupBy(
            "original_language",
            F.concat(F.lit("content_type="), "content_type").alias("type"),
            F.concat(F.lit("decade="), decade_of(F.col("release_date"))).alias(
                "decade"
            ),
        )
        .agg(F.count("*").alias("n"), F.sum("vote_average").alias("total"))
    )
    marginals = (
        cells.groupBy("type", "decade").agg(F.sum("n"), F.sum("total")).collect()
    )
    if not marginals:
        return create_local_df(staged_df.sparkSession, [], _EFFECT_SCHEMA)

    levels = sorted({level for row in marginals for level in row[:2]})
    design = np.array(
        [[level in row[:2] for level in levels] for row in marginals], dtype=int
    )
    counts, rating_sums = (
        np.array([row[col_idx] for row in marginals]) for col_idx in (2, 3)
    )
    global_mean = float(rating_sums.sum() / counts.sum())

    language_equations_df = _build_language_equations(
        cells, levels, global_mean, l2_penalty
    )
    augmented_matrix = np.column_stack(
        [
            design.T @ (design * counts[:, None]) + l2_penalty * np.eye(len(levels)),
            design.T @ (rating_sums - global_mean * counts),
        ]
    ) - _compute_schur_correction(language_equations_df, len(levels))
    effects = np.linalg.solve(
        augmented_matrix[:, :-1], augmented_matrix[:, -1]
    ).tolist()

    level_counts = (design.T @ counts).tolist()
    type_decade_rows = [
        (*level.split("="), n_titles, global_mean + effect)
        for level, n_titles, effect in zip(levels, level_counts, effects, strict=True)
    ]
    weighted_effect_sum = F.aggregate(
        "terms",
        F.lit(0.0),
        lambda acc, term: acc + term.n * F.get(F.lit(effects), term.level),
    )
    return create_local_df(
        staged_df.sparkSession, type_decade_rows, _EFFECT_SCHEMA
    ).unionByName(
        language_equations_df.select(
            F.lit("original_language").alias("factor"),
            F.col("original_language").alias("level"),
            "n_titles",
            (
                global_mean + (F.col("surplus") - weighted_effect_sum) / F.col("pivot")
            ).alias("adjusted_rating"),
        )
    )


def _build_language_equations(
    cells: DataFrame, levels: list[str], global_mean: float, l2_penalty: float
) -> DataFrame:
    """Build one normal equation per language, with at most one term per type and decade.

    Each has the form ``pivot`` * language effect + sum(n * effect over ``terms``) = ``surplus``.
    """
    level_idx = map_lookup(
        F.col("level"), {level: idx for idx, level in enumerate(levels)}
    )

    def sum_over_decades(column: str) -> Column:
        return F.sum(F.when(F.col("level").startswith("decade="), F.col(column)))

    return (
        cells.withColumn("level", F.explode(F.array("type", "decade")))
        .groupBy("original_language", "level")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .groupBy("original_language")
        .agg(
            F.collect_list(F.struct(level_idx.alias("level"), "n")).alias("terms"),
            sum_over_decades("n").alias("n_titles"),
            (sum_over_decades("n") + l2_penalty).alias("pivot"),
            (sum_over_decades("total") - sum_over_decades("n") * global_mean).alias(
                "surplus"
            ),
        )
    )


def _compute_schur_correction(
    language_equations_df: DataFrame, n_levels: int
) -> np.ndarray:
    """Return the matrix subtracted to eliminate language effects, right-hand side column last."""
    rhs_term = F.struct(F.lit(n_levels).alias("level"), F.col("surplus").alias("n"))
    products_df = (
        language_equations_df.withColumn("row", F.explode("terms"))
        .withColumn("column", F.explode(F.concat("terms", F.array(rhs_term))))
        .groupBy("row.level", "column.level")
        .agg(F.sum(F.col("row.n") * F.col("column.n") / F.col("pivot")))
    )
    correction = np.zeros((n_levels, n_levels + 1))
    for row_idx, col_idx, value in products_df.collect():
        correction[row_idx, col_idx] = value
    return correction
