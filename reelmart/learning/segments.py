"""Cluster titles into audience segments by rating, votes and popularity.

Standard k-means scans all titles in each of dozens of iterations. Here Spark first aggregates the
titles into a coarse grid, on which good initial centroids are cheap to compute. A few exact
iterations on Spark then refine them to convergence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import RATING_SCALE
from reelmart.models.silver import min_votes_condition
from reelmart.session import cut_lineage

_FEATURE_COLUMNS = ("rating", "votes", "attention")

# The grid has 17 cells per feature, each half a standard deviation wide; outer cells are unbounded.
_CELL_WIDTH, _OUTER_CELL = 0.5, 8


class _KMeansStep(NamedTuple):
    """Updated centroids from one k-means iteration, with convergence metrics for the prior clusters."""

    centres: np.ndarray
    share_moved: float
    all_used: bool


def segment(
    titles: DataFrame,
    k: int = 8,
    seed: int = 1,
    tolerance: float = 0.015,
    max_steps: int = 100,
) -> DataFrame:
    """Assign each rated title a k-means ``segment``, from 1 (best-rated centroid) to ``k`` (worst).

    Votes and popularity are log-transformed, and all three features are standardized. Clustering
    has converged when another iteration would reassign at most a ``tolerance`` fraction of titles.
    If that takes over ``max_steps`` iterations, raise an error rather than return a poor result.
    """
    rated_df = titles.filter(min_votes_condition()).filter(
        F.col("vote_average").between(*RATING_SCALE) & (F.col("popularity") >= 0)
    )
    points_df = _standardize(
        rated_df.select(
            "content_type",
            F.col("id").alias("content_id"),
            F.col("vote_average").cast("double").alias("rating"),
            F.log("vote_count").alias("votes"),
            F.log1p("popularity").alias("attention"),
        )
    )
    centroids = _init_centroids(points_df, k, np.random.default_rng(seed))
    step = _run_k_means_step(points_df, centroids, centroids, k)
    for _ in range(max_steps):
        next_step = _run_k_means_step(points_df, step.centres, centroids, k)
        if next_step.all_used and next_step.share_moved <= tolerance:
            break
        centroids, step = step.centres, next_step
    else:
        raise RuntimeError(f"the segments have not settled after {max_steps} steps")
    segment_ids = (np.argsort(np.argsort(-centroids[:, 0])) + 1).tolist()
    segment_id = F.get(F.lit(segment_ids), _nearest_centroid(centroids)["centre"])
    return points_df.select("content_type", "content_id", segment_id.alias("segment"))


def _standardize(df: DataFrame) -> DataFrame:
    def stddev_or_null(feature: str) -> Column:
        return F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))

    df = cut_lineage(df)
    stats = df.agg(
        *(
            F.struct(F.avg(feature), stddev_or_null(feature))
            for feature in _FEATURE_COLUMNS
        )
    ).first()
    return df.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, stats, strict=True)
        }
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``centre``)."""
    candidates = []
    for index, centroid in enumerate(centroids.tolist()):
        diffs = (
            f"({feature} - ({coord}D))"
            for feature, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(f"struct({distance} AS distance, {index} AS centre)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _centroid_agg() -> Column:
    return F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean")


def _init_centroids(
    points_df: DataFrame, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to ``k`` centroids from the best of several k-means runs on non-empty grid cells."""
    low = F.lit(-_OUTER_CELL)
    high = F.lit(_OUTER_CELL)
    cell_coords = (
        F.least(F.greatest(F.rint(F.col(c) / _CELL_WIDTH), low), high)
        for c in _FEATURE_COLUMNS
    )
    grid_df = points_df.groupBy(F.array(*cell_coords)).agg(
        _centroid_agg(), F.count("*").alias("n")
    )
    cells = sorted(grid_df.collect())
    if not cells:
        return np.zeros((1, len(_FEATURE_COLUMNS)))
    means = np.array([cell.mean for cell in cells])
    counts = np.array([cell.n for cell in cells])
    runs = (
        _weighted_k_means(means, counts, min(k, len(cells)), rng) for _ in range(10)
    )
    return min(runs, key=lambda run: run[0])[1]


def _weighted_k_means(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    n_steps: int = 50,
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(points, 1, p=weights / weights.sum())
    while len(centroids) < k:
        costs = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack([centroids, rng.choice(points, p=costs / costs.sum())])
    for _ in range(n_steps):
        membership = (
            squared_distances(centroids).argmin(axis=1) == np.arange(k)[:, None]
        ) * weights
        nonempty = membership.any(axis=1)
        centroids[nonempty] = (
            membership[nonempty]
            @ points
            / membership[nonempty].sum(axis=1, keepdims=True)
        )
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _run_k_means_step(
    points_df: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray, k: int
) -> _KMeansStep:
    """Assign titles to ``centroids`` and compare with their assignments under ``prev_centroids``.

    With few distinct points a cluster can be empty. The point farthest from its centroid then
    becomes a new centroid, provided there is a cluster that can be split.
    """
    assigned_df = points_df.withColumns(
        {
            "now": _nearest_centroid(centroids),
            "before": _nearest_centroid(prev_centroids)["centre"],
        }
    )
    clusters = sorted(
        assigned_df.groupBy("now.centre")
        .agg(
            _centroid_agg(),
            F.count("*").alias("n"),
            F.count_if(F.col("before") != F.col("now.centre")).alias("n_moved"),
            F.max("now.distance").alias("radius"),
            F.greatest(*(F.max(c) - F.min(c) for c in _FEATURE_COLUMNS)).alias("width"),
        )
        .collect()
    )
    next_centroids = [cluster.mean for cluster in clusters] or centroids.tolist()
    splittable = [cluster for cluster in clusters if cluster.width > 0]
    if len(clusters) < k and splittable:
        widest_cluster = max(splittable, key=lambda cluster: cluster.radius)
        members_df = assigned_df.filter(F.col("now.centre") == widest_cluster.centre)
        next_centroids.append(
            members_df.orderBy(F.desc("now.distance"), *_FEATURE_COLUMNS)
            .select(*_FEATURE_COLUMNS)
            .first()
        )
    n_titles = max(sum(cluster.n for cluster in clusters), 1)
    no_new_clusters = all(cluster.n_moved < cluster.n for cluster in clusters)
    return _KMeansStep(
        centres=np.array(next_centroids),
        share_moved=sum(cluster.n_moved for cluster in clusters) / n_titles,
        all_used=no_new_clusters and (len(clusters) == k or not splittable),
    )
