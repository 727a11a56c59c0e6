"""Deterministic stratified sampling of the catalogue for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ordering import number_rows
from reelmart.operators.skew import lookup_join


def stratified_sample(
    titles_df: DataFrame, downsample_factor: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``downsample_factor`` titles per type and language, rounded up.

    Selects the titles with the lowest hash of id and ``seed``, so the sample does not depend on
    row order or partitioning. Rows are prefiltered to about twice the sample size before sorting,
    except in strata where that would leave too few. ``weight`` is the number of titles that each
    sampled row represents.
    """
    hashed_df = titles_df.select(
        # Wrapping the join key in a struct makes the join null-safe for missing languages.
        F.struct("content_type", "original_language").alias("stratum"),
        F.col("id").alias("content_id"),
        "title",
        F.xxhash64(F.lit(seed), "content_type", "id").alias("lot"),
    )
    passes_prefilter = F.col("lot") / 2.0**64 + 0.5 < 2 / downsample_factor
    strata_df = hashed_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_size"),
        F.count_if(passes_prefilter).alias("n_shortlisted"),
    )
    sample_size = F.ceil(F.col("stratum_size") / downsample_factor)
    candidates_df = lookup_join(hashed_df, strata_df, ["stratum"]).filter(
        passes_prefilter | (F.col("n_shortlisted") < sample_size)
    )
    ranked_df = number_rows(candidates_df, ["stratum"], ["lot", "content_id"], "turn")
    sampled_df = number_rows(
        ranked_df.filter(F.col("turn") <= sample_size),
        ["stratum"],
        ["content_id"],
        "draw",
    )
    return sampled_df.select(
        "stratum.*",
        F.col("draw").cast("int"),
        "content_id",
        "title",
        "stratum_size",
        (F.col("stratum_size") / sample_size).alias("weight"),
    )
