"""Corpus mixing to target weights with soft domain assignments.

A classifier gives each text a posterior over domains (soft membership), and its source counts as a
hard membership. Sampling a text at a given *rate* adds ``rate * tokens * membership`` expected
tokens to each of them. Projected gradient descent finds nonnegative rates that minimize the squared
error between these totals and the targets, weighting each error by the inverse of the available
token count.

Each step is one Spark aggregation. A text's gradient is its memberships times the step's errors, so
rates are never stored: any task can recompute one by replaying the short error history. Per-source
errors stay in a DataFrame that is joined to the texts, so there can be any number of sources.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import deterministic_uniform, with_struct_fields
from reelmart.llm.domains import DomainClassifier
from reelmart.operators.rows import unused_column_name
from reelmart.operators.skew import lookup_join
from reelmart.session import checkpoint_with_metric, create_local_df, store

# A mapping from name to weight, or a function of two columns: the name and its available tokens.
Weights = Mapping[str, float] | Callable[[Column, Column], Column]


def temperature_weights(exponent: float, without: Sequence[str] = ()) -> Weights:
    """Return weights proportional to ``tokens**exponent``: 1 preserves the mix, 0 is uniform."""
    return lambda name, n_tokens: F.when(name.isin(list(without)), 0).otherwise(
        n_tokens**exponent
    )


@dataclass(frozen=True)
class MixTargets:
    """Target composition of the mixed corpus.

    ``domains`` allocates all tokens; a domain without a weight has a target of 0. ``sources``
    reallocates tokens among the sources that have a weight and leaves the rest unconstrained.
    Weights are relative and are ignored for names with no tokens. ``total_tokens`` defaults to the
    corpus size. Rates have no upper bound unless ``max_rate`` is set. Gradient descent stops when
    the relative error improves by less than ``tolerance``.
    """

    domains: Weights
    sources: Weights | None = None
    total_tokens: float | None = None
    max_rate: float = np.inf
    tolerance: float = 1e-3


@dataclass(frozen=True)
class SamplingRates:
    """Sampling rates, stored as a shared initial rate and a history of gradient descent updates.

    An update is an error times the step size. ``domain_moves`` has one row of updates per step.
    ``source_moves`` has the ``name`` and updates (``moves``) of each constrained source, and is
    None until the first source update.
    """

    initial: float
    highest: float
    domain_moves: np.ndarray
    source_moves: DataFrame | None = None

    def with_moves(self, df: DataFrame, source: str, name: str) -> DataFrame:
        """Add each row's source updates as column ``name``; unconstrained sources get zeros."""
        zeros = F.array_repeat(F.lit(0.0), len(self.domain_moves))
        if self.source_moves is None:
            return df.withColumn(name, zeros)
        join_key = f"{name}_source"
        keyed = df.withColumn(join_key, F.col(source).cast("string"))
        joined = lookup_join(
            keyed, self.source_moves.toDF(join_key, name), [join_key], "left"
        )
        return joined.withColumn(name, F.coalesce(name, zeros)).drop(join_key)

    def of(self, posteriors: str, source_updates: str) -> Column:
        """Compute a text's sampling rate from its domain posteriors and source updates."""
        steps = F.from_json(
            F.lit(json.dumps(self.domain_moves.tolist())), "array<array<double>>"
        )
        domains = range(self.domain_moves.shape[1])

        def combine_updates(domain_updates: Column, source_update: Column) -> Column:
            return sum(
                (F.col(posteriors)[i] * domain_updates[i] for i in domains),
                source_update,
            )

        def project(rate: Column, update: Column) -> Column:
            return F.least(
                F.greatest(rate - update, F.lit(0.0)), F.lit(float(self.highest))
            )

        return F.aggregate(
            F.zip_with(steps, source_updates, combine_updates),
            F.lit(self.initial),
            project,
        )


@dataclass(frozen=True)
class FittedMix:
    """Fitted rates. ``totals`` has the ``target`` and ``expected`` tokens by ``kind`` and ``name``.

    The two differ when the targets are infeasible, either because there are too few texts or
    because the classifier cannot separate the domains. Unconstrained sources have a null target.
    """

    classifier: DomainClassifier
    rates: SamplingRates
    totals: DataFrame
    text: str = "text"
    source: str = "source"

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        targets: MixTargets,
        text: str = "text",
        source: str = "source",
    ) -> FittedMix:
        """Fit sampling rates on all rows of ``docs``, including duplicates."""
        source_name = F.col(source).cast("string").alias("name")
        classified = docs.select(source_name, classifier.classify(text).alias("found"))
        memberships = store(classified.select("name", "found.*"), "memberships")
        return cls(
            classifier,
            *_fit_sampling_rates(memberships, classifier.domains, targets),
            text,
            source,
        )

    def assign(
        self, docs: DataFrame, id_column: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Add ``posteriors``, ``n_tokens``, the predicted ``domain``, ``rate`` and ``n_copies``.

        ``n_copies`` is the rate stochastically rounded using a hash of the seed, id and text, so it
        is the same across runs and for duplicate rows. Null ids are hashed like any other value.
        Null and empty texts get a rate of 0. If the source is null, only the domains determine the
        rate. Ties go to the first domain; ``domain`` is null if the classifier has no domains.
        """
        updates_column = unused_column_name(docs)
        with_updates = self.rates.with_moves(docs, self.source, updates_column)
        classified = with_struct_fields(
            with_updates, self.classifier.classify(self.text)
        )
        domain_names = F.lit(list(self.classifier.domains)).cast("array<string>")
        top_index = (
            F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
        )
        rate = self.rates.of("posteriors", updates_column) * F.sign("n_tokens")
        with_rate = classified.withColumns(
            {"domain": F.get(domain_names, top_index), "rate": rate}
        )
        uniform = deterministic_uniform(F.lit(seed), id_column, self.text)
        return with_rate.withColumn("n_copies", F.floor(F.col("rate") + uniform)).drop(
            updates_column
        )

    def sample(
        self, docs: DataFrame, id_column: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Repeat each row of :meth:`assign` ``n_copies`` times, numbered by ``copy``."""
        copies = F.when(F.col("n_copies") > 0, F.sequence(F.lit(1), "n_copies"))
        return self.assign(docs, id_column, seed).withColumn("copy", F.explode(copies))


def _fit_sampling_rates(
    memberships: DataFrame, domains: Sequence[str], targets: MixTargets
) -> tuple[SamplingRates, DataFrame]:
    """Fit the sampling rates and return them with the target and expected token totals.

    ``memberships`` has each text's source ``name``, ``posteriors`` and ``n_tokens``.
    """
    spark = memberships.sparkSession
    domain_exprs = [f"in_domain[{i}]" for i in range(len(domains))]
    source_tokens, (n_tokens, *domain_tokens) = _materialize_and_sum(
        _tokens_by_source(memberships, F.lit(1.0), len(domains)),
        "expected",
        *domain_exprs,
    )
    scale = (
        1.0 if targets.total_tokens is None else targets.total_tokens / max(n_tokens, 1)
    )

    domains_df = create_local_df(
        spark, zip(domains, domain_tokens, strict=True), "name string, supply double"
    )
    weighted = _with_weight(domains_df, targets.domains).withColumn(
        "weight", F.zeroifnull("weight")
    )
    domain_targets = dict(
        _allocate_targets(weighted, scale).select("name", "target").collect()
    )
    target_tokens = np.array([domain_targets[name] for name in domains])

    sources_df = source_tokens.dropna(subset="name").select(
        "name", F.col("expected").alias("supply")
    )
    weighted = _with_weight(sources_df, targets.sources or {}).filter(
        F.col("weight").isNotNull()
    )
    source_targets = _allocate_targets(weighted, scale).withColumn(
        "moves", F.array().cast("array<double>")
    )
    has_source_targets = not source_targets.isEmpty()

    # Loss curvature is at most 1 for domains and 1 for sources, so these step sizes ensure descent.
    step_size = 2 / 3 if has_source_targets else 1.0
    source_error = "(expected - target) / greatest(supply, 1)"
    updates = F.array_append("moves", step_size * F.expr(source_error)).alias("moves")
    initial_rate = float(min(scale, targets.max_rate))
    rates = SamplingRates(initial_rate, targets.max_rate, np.empty((0, len(domains))))
    expected_df = _tokens_by_source(memberships, F.lit(initial_rate), len(domains))
    prev_error = np.inf
    while True:
        source_totals, (source_loss, *expected) = _materialize_and_sum(
            expected_df.join(source_targets, "name", "left"),
            f"pow({source_error}, 2) * supply",
            *domain_exprs,
        )
        errors = (expected - target_tokens) / np.maximum(domain_tokens, 1)
        error = np.sqrt(
            (errors**2 @ domain_tokens + source_loss) / max(n_tokens, 1)
        ) / max(scale, 1e-12)
        if error < targets.tolerance or prev_error - error < targets.tolerance:
            break
        source_targets = source_totals.dropna(subset="target").select(
            "name", "supply", "target", updates
        )
        rates = replace(
            rates,
            domain_moves=np.vstack([rates.domain_moves, step_size * errors]),
            source_moves=(
                source_targets.select("name", "moves") if has_source_targets else None
            ),
        )
        with_updates = rates.with_moves(memberships, "name", "moves")
        expected_df = _tokens_by_source(
            with_updates, rates.of("posteriors", "moves"), len(domains)
        )
        prev_error = error

    domain_rows = zip(
        ["domain"] * len(domains),
        domains,
        target_tokens.tolist(),
        expected,
        strict=True,
    )
    totals = create_local_df(
        spark, domain_rows, "kind string, name string, target double, expected double"
    )
    return rates, totals.union(
        source_totals.select(F.lit("source"), "name", "target", "expected")
    )


def _tokens_by_source(
    memberships: DataFrame, rate: Column, n_domains: int
) -> DataFrame:
    """Sum each source's tokens at ``rate``: total (``expected``) and per domain (``in_domain``)."""
    doc_tokens = memberships.select(
        "name", "posteriors", (rate * F.col("n_tokens")).alias("n")
    )
    sums = ", ".join(f"sum(n * posteriors[{i}])" for i in range(n_domains))
    in_domain = F.expr(f"CAST(array({sums}) AS array<double>) AS in_domain")
    return doc_tokens.groupBy("name").agg(F.sum("n").alias("expected"), in_domain)


def _materialize_and_sum(df: DataFrame, *exprs: str) -> tuple[DataFrame, list[float]]:
    """Checkpoint ``df`` and sum each SQL expression over it in the same pass."""
    sums = ", ".join(f"coalesce(sum({expr}), 0D)" for expr in exprs)
    return checkpoint_with_metric(df, F.expr(f"array({sums})"))


def _with_weight(names: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column based on ``name`` and ``supply``; null where no weight is given."""
    if callable(weights):
        return names.withColumn(
            "weight", weights(F.col("name"), F.col("supply")).cast("double")
        )
    weights_df = create_local_df(
        names.sparkSession, weights.items(), "name string, weight double"
    )
    return names.join(weights_df, "name", "left")


def _allocate_targets(names: DataFrame, scale: float) -> DataFrame:
    """Allocate ``target`` tokens by weight, or by available tokens if no weight is positive."""
    weight = F.when(F.col("supply") >= 1, F.col("weight")).otherwise(0.0)
    n_tokens, total_weight, min_weight = names.agg(
        F.sum("supply"), F.sum(weight), F.min(weight)
    ).first()
    if total_weight is not None and (min_weight < 0 or not np.isfinite(total_weight)):
        raise ValueError("weights must be finite and not negative")
    target = weight * (n_tokens / total_weight) if total_weight else F.col("supply")
    return names.select("name", "supply", (scale * target).alias("target"))
