"""Quality rules that adapt to each language and source, using only DataFrame operations.

Two fixed rules reject texts that are too short or too repetitive. The remaining texts are
summarized by a few statistics and rejected if they are outliers for their language and source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import let
from reelmart.llm.outliers import (
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from reelmart.operators.skew import lookup_join
from reelmart.session import store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3

# Feature expressions, transformed to be roughly normal, and their standard deviation floors. Most
# texts have no repetition, which leaves no variance to estimate. The last two floors are just large
# enough to allow one isolated repeat: one line in three, or one trigram in fifty words.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.06,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and for outlier detection.

    ``tail`` is the fraction of texts that would be rejected if the features were normally
    distributed. A (language, source) group with fewer than ``min_group_texts`` distinct texts falls
    back to the language-level estimate. If the language also has too few, only fixed rules apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    min_group_texts: int = 50


DEFAULT_RULES = QualityRules()


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with word, character, line and repetition counts.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines and ``n_dup_lines``
    those that duplicate an earlier one. ``n_repeat_words`` counts the words covered by any repeated
    trigram, compared by 64-bit hash. ``n_capitals`` counts A to Z. All counts are 0 for a null
    text.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
            "marks": F.regexp_replace(text, rf"[^{_SYMBOLS}A-Z]+", ""),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.length(F.regexp_replace("marks", "[A-Z]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.length(F.regexp_replace("marks", "[^A-Z]+", "")),
    }
    stats = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return stats.drop("text", "words", "lines", "marks")


def evaluate_quality_rules(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
    id_column: str = "doc_id",
    language: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return each row's id, :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the Mahalanobis distance from the robust estimate for the row's language and
    source. It is null if there is no estimate or the row fails the fixed rules, as null and empty
    texts do. A null language or source is grouped like any other value. Each text is read once,
    without truncation. Every row is returned regardless of its id, but texts are deduplicated
    before fitting so that heavily duplicated texts cannot skew the estimates.
    """
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.col(language).alias("language"),
        F.col(source).alias("source"),
        F.xxhash64(text).alias("text_hash"),
        F.col(text).alias("text"),
    )
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats = (
        store(text_statistics(texts), "text-statistics")
        .withColumn("base_failed", too_short | repetitive)
        .withColumn("point", F.when(_is_measurable(), F.array(*map(F.expr, FEATURES))))
    )
    group_keys = {"own": _group(pooled=False), "pooled": _group(pooled=True)}
    measurable = stats.filter(_is_measurable()).select(
        "language", "source", "text_hash", "point"
    )
    points = store(measurable.distinct().drop("text_hash"), "text-points").select(
        F.explode(F.array(*group_keys.values())).alias("group"), "point"
    )
    estimates = fit_robust_estimates(
        points, list(FEATURES.values()), min_points=rules.min_group_texts
    )
    for name, group_key in group_keys.items():
        renamed_estimates = estimates.withColumnRenamed("estimate", name)
        stats = lookup_join(
            stats.withColumn("group", group_key), renamed_estimates, ["group"], "left"
        )

    cutoff = chi_square_quantile(1 - rules.tail, len(FEATURES)) ** 0.5
    is_inlier = F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    return (
        stats.withColumn("estimate", F.coalesce(*group_keys))
        .withColumn(
            "distance",
            F.sqrt(squared_mahalanobis_distance("point", "estimate", len(FEATURES))),
        )
        .withColumn("kept", ~F.col("base_failed") & is_inlier)
        .drop(
            "group", "language", "source", "text_hash", "point", "estimate", *group_keys
        )
        .withColumnRenamed("id", id_column)
    )


def _is_measurable() -> Column:
    return ~F.col("base_failed") & (F.col("n_words") > 0)


def _group(pooled: bool) -> Column:
    """Build a grouping key from language and source, or from language alone if ``pooled``."""
    return F.to_json(
        F.struct("language", F.lit(True).alias("pooled") if pooled else "source")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    The n-grams are sorted within each row, which keeps the cost near linear for very long texts.
    """

    def hash_ngram(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(_WINDOW_WORDS))
        return F.struct(F.xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda total, n: total + n)

    last_start = F.size(words) - _WINDOW_WORDS
    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), last_start), hash_ngram)
    )
    return F.when(
        last_start > 0,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
