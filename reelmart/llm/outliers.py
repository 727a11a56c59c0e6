"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The estimate is the mean and covariance of a group's most concentrated subset, so outliers cannot
mask themselves by inflating it. It is fitted with concentration steps, or C-steps (Rousseeuw and
Van Driessen, 1999): select the points nearest to the current estimate, re-estimate, and repeat
until the determinant converges.

Each step is one aggregation over all points. Points are aggregated into narrow distance bins, so
the nearest subset comes from a few hundred rows per group and no group is ever sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.skew import lookup_join
from reelmart.session import checkpoint_with_metric

_BINS_PER_LOG_UNIT = 16

# Stop iterating once no group's log determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.02


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    log_terms = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(400)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis_distance(point: str, estimate: str, n_dims: int) -> Column:
    """Compute the squared Mahalanobis distance of an ``n_dims``-element array from an estimate."""
    deltas = [f"({point}[{i}] - {estimate}.centre[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 + (i != j)} * {estimate}.precision[{i * n_dims + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(F.expr(" + ".join(terms)))


def fit_robust_estimates(
    points: DataFrame,
    std_floors: Sequence[float],
    support: float = 0.75,
    min_points: int = 50,
) -> DataFrame:
    """Fit an ``estimate`` to the ``point`` arrays of each ``group`` with at least ``min_points``.

    The estimate is a struct of ``centre``, ``precision`` (the row-major inverse covariance) and
    ``log_det``. It uses a ``support`` fraction of the points, with a consistency correction for
    normal data. ``std_floors`` has one standard deviation per dimension. Their squares are added to
    the covariance diagonal so that a constant dimension does not produce infinite distances.

    C-steps are initialized from both the mean and the median, and the estimate with the lower
    determinant is returned.
    """
    n_dims = len(std_floors)
    scale = support / chi_square_cdf(chi_square_quantile(support, n_dims), n_dims + 2)
    moments = _moment_columns(n_dims)

    # Rounding bounds the number of distinct values that the exact median has to count.
    medians = F.array(*(F.median(F.round(F.col("point")[i], 2)) for i in range(n_dims)))
    averages = [F.avg(value).alias(name) for name, value in moments.items()]
    stats = points.groupBy("group").agg(
        F.count("*").alias("n"), medians.alias("median"), *averages
    )
    median_estimate = _build_estimate(
        F.col("median"), F.array_repeat(F.lit(0.0), n_dims**2), std_floors
    )
    candidates = F.array(_estimate_from_moments(std_floors, 1.0), median_estimate)
    initial = F.transform(candidates, lambda x: x.withField("log_det", F.lit(math.inf)))
    estimates = stats.filter(F.col("n") >= min_points).select(
        "group", initial.alias("estimates")
    )

    estimate = _estimate_from_moments(std_floors, scale).alias("estimate")
    improvement = math.inf
    while improvement > _CONVERGENCE_TOLERANCE:
        trimmed = _compute_trimmed_moments(
            lookup_join(points, estimates, ["group"]), n_dims, support
        )
        updated = trimmed.select("group", "before", estimate)
        grouped = updated.groupBy("group").agg(
            F.sort_array(F.collect_list(F.least("estimate", "before"))).alias(
                "estimates"
            ),
            F.max(F.col("before.log_det") - F.col("estimate.log_det")).alias("fall"),
        )
        estimates, improvement = checkpoint_with_metric(
            grouped, F.coalesce(F.max("fall"), F.lit(0.0))
        )
    return estimates.select("group", F.col("estimates")[0].alias("estimate"))


def _moment_columns(n_dims: int) -> dict[str, Column]:
    """Return the coordinates of ``point`` and their pairwise products, keyed by column name."""
    pairs = combinations_with_replacement(range(n_dims), 2)
    return {f"m{i}": F.expr(f"point[{i}]") for i in range(n_dims)} | {
        f"m{i}_{j}": F.expr(f"point[{i}] * point[{j}]") for i, j in pairs
    }


def _compute_trimmed_moments(
    points: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Compute the moments of the points nearest to each of a group's ``estimates``.

    The input estimate is returned as ``before``. The distance bin that crosses the ``support``
    threshold is weighted by only the fraction needed to reach it.
    """
    moments = _moment_columns(n_dims)
    exploded = points.select("group", "point", F.explode("estimates").alias("before"))
    bin_id = F.floor(
        F.log1p(squared_mahalanobis_distance("point", "before", n_dims))
        * _BINS_PER_LOG_UNIT
    )
    bins = exploded.groupBy("group", "before", bin_id.alias("ring")).agg(
        F.count("*").alias("n"),
        *(F.avg(value).alias(name) for name, value in moments.items()),
    )
    window = Window.partitionBy("group", "before")
    n_support = F.ceil(F.sum("n").over(window) * support)
    n_preceding = F.sum("n").over(window.orderBy("ring")) - F.col("n")
    bin_weight = (
        F.least(F.col("n"), F.greatest(n_support - n_preceding, F.lit(0))) / n_support
    )
    return (
        bins.repartition("group")
        .withColumn("share", bin_weight)
        .groupBy("group", "before")
        .agg(*(F.expr(f"sum(share * {name}) AS {name}") for name in moments))
    )


def _estimate_from_moments(std_floors: Sequence[float], scale: float) -> Column:
    axes = range(len(std_floors))
    terms = (f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}" for i, j in product(axes, axes))
    entries = (f"{scale!r}D * ({term})" for term in terms)
    covariance = F.expr(f"array({', '.join(entries)})")
    return _build_estimate(F.array(*(f"m{i}" for i in axes)), covariance, std_floors)


def _build_estimate(
    centre: Column, covariance: Column, std_floors: Sequence[float]
) -> Column:
    """Build an estimate by regularizing the covariance and inverting it with the sweep operator."""
    n_dims = len(std_floors)

    def sweep(state: Column, axis: Column) -> Column:
        matrix = state["matrix"]
        pivot = matrix[axis * (n_dims + 1)]

        def update_entry(value: Column, index: Column) -> Column:
            row = (index / n_dims).cast("int")
            column = index % n_dims
            cross_term = matrix[row * n_dims + axis] * matrix[axis * n_dims + column]
            return (
                F.when((row == axis) & (column == axis), -1 / pivot)
                .when((row == axis) | (column == axis), value / pivot)
                .otherwise(value - cross_term / pivot)
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(matrix, update_entry).alias("matrix"), log_det.alias("log_det")
        )

    def finish(state: Column) -> Column:
        precision = F.transform(state["matrix"], lambda value: -value).alias(
            "precision"
        )
        return F.struct(
            state["log_det"].alias("log_det"), centre.alias("centre"), precision
        )

    ridge = F.lit(
        [
            std_floors[i] ** 2 * float(i == j)
            for i, j in product(range(n_dims), repeat=2)
        ]
    )
    matrix = F.zip_with(covariance, ridge, lambda x, y: x + y)
    initial = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(n_dims - 1)), initial, sweep, finish)
