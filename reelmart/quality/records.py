"""Audits of ingested records: rows that cleaning rejects and invalid values that it misses."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.catalogue import (
    CONTENT_TYPES,
    MAX_TEXT_CHARS,
    MIN_VOTES,
    RATING_SCALE,
    Thresholds,
)
from reelmart.functions.dates import to_iso_date
from reelmart.functions.values import is_language_code, map_lookup
from reelmart.models.marts import is_well_rated
from reelmart.models.silver import (
    DEDUP_ORDER,
    HAS_ID_AND_TITLE,
    TITLE_DAY_KEY,
    is_usable,
)
from reelmart.operators.rows import first_by, first_per_key
from reelmart.operators.skew import TASK_BYTES, lookup_join, apply_per_key
from reelmart.session import cut_lineage, create_local_df

# Declared widths, in bytes, of the external warehouse's text columns.
COLUMN_WIDTHS = {
    "title": 500,
    "original_title": 500,
    "overview": 5000,
    "original_language": 10,
}

# Duplicates of a title conflict if they differ in any of these columns.
_VARIANT_COLUMNS = ("title", "vote_average", "vote_count", "popularity")

# Hot-key rows compress well, so shuffle size underestimates them, and a task sorts them twice.
_HOT_KEY_TASK_BYTES = TASK_BYTES // 4


def with_reject_reason(records: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return each record once, with the ``reason`` cleaning rejects it, or null if it is clean.

    For duplicates, ``winner_record_id`` identifies the record that was kept instead.
    """
    duplicate_of = F.when(
        F.col("id").isNotNull(), F.nullif("winner_record_id", "record_id")
    )
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(duplicate_of.isNotNull(), "duplicate")
        .when(F.col("title").isNull(), "null_title")
        .when(F.col("vote_count").isNull(), "null_votes")
        .when(F.col("vote_count") < min_votes, "few_votes")
    )
    with_winner = apply_per_key(
        records,
        TITLE_DAY_KEY,
        _survivors_by_window,
        _survivors_by_lookup,
        task_bytes=TASK_BYTES,
    )
    return with_winner.withColumns({"reason": reason, "winner_record_id": duplicate_of})


def _survivors_by_window(records: DataFrame) -> DataFrame:
    """Drop redelivered rows and add the id of the first record per title and day, in one sort."""
    window = Window.partitionBy(*TITLE_DAY_KEY).orderBy(*DEDUP_ORDER)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new_cols = {
        "winner_record_id": F.first("record_id").over(running_window),
        "_repeat": F.col("record_id").eqNullSafe(F.lag("record_id").over(window)),
    }
    return records.withColumns(new_cols).filter(~F.col("_repeat")).drop("_repeat")


def _survivors_by_lookup(records: DataFrame) -> DataFrame:
    """Like :func:`_survivors_by_window`, but use a join for hot keys too large for one task."""
    # Checkpoint because three steps read these records, and selecting them takes a full scan.
    records = cut_lineage(records)
    winners = first_per_key(records, TITLE_DAY_KEY, DEDUP_ORDER).select(
        *TITLE_DAY_KEY, F.col("record_id").alias("winner_record_id")
    )
    record_key = ["record_id", "content_type"]
    deduplicate = partial(first_per_key, keys=record_key, order=["landed_at"])
    deduplicated = apply_per_key(
        records, record_key, deduplicate, task_bytes=TASK_BYTES
    )
    return lookup_join(deduplicated, winners, TITLE_DAY_KEY, "left")


def compute_load_funnel(
    records: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count the rows left after each stage from ingestion to ranking, per content type and day."""
    filter_cols = ("title", "vote_count", "vote_average")
    # Only the title's presence matters, so replace it with a flag to avoid shuffling the text.
    flagged = records.withColumn("title", F.when(F.col("title").isNotNull(), True))
    per_id = (
        flagged.groupBy(*TITLE_DAY_KEY, *DEDUP_ORDER, *filter_cols)
        .count()
        .groupBy(*TITLE_DAY_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_records"),
            first_by(DEDUP_ORDER, *filter_cols).alias("first"),
        )
        .select("*", "first.*")
    )
    usable = is_usable(thresholds.min_votes)
    return per_id.groupBy("content_type", "ingest_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_records").alias("n_records"),
        F.count("id").alias("n_ids"),
        F.count_if(F.expr(HAS_ID_AND_TITLE)).alias("n_titled"),
        F.count_if(usable).alias("n_silver"),
        F.count_if(usable & is_well_rated(thresholds.min_rating)).alias("n_ranked"),
    )


def find_conflicting_duplicates(
    records: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Find titles whose same-day duplicates conflict; ``lost`` if only a dropped one was usable."""
    usable = is_usable(min_votes)

    def summarize_variants(variants: DataFrame) -> DataFrame:
        return variants.groupBy(*TITLE_DAY_KEY).agg(
            F.sum("n_copies").alias("n_copies"),
            F.count_if("new_variant").alias("n_variants"),
            F.min("vote_count").alias("min_votes"),
            F.max("vote_count").alias("max_votes"),
            F.min("place")["record_id"].alias("kept_record_id"),
            (F.bool_or(usable) & ~F.min_by(usable, "place")).alias("lost"),
        )

    titles = apply_per_key(
        records.filter(F.col("id").isNotNull()),
        TITLE_DAY_KEY,
        lambda regular_rows: summarize_variants(_variants_by_window(regular_rows)),
        lambda hot_key_rows: summarize_variants(_variants_by_grouping(hot_key_rows)),
    )
    key_cols = ("content_type", "ingest_date", "id")
    return titles.filter(F.col("n_variants") > 1).select(
        *key_cols, *titles.drop(*key_cols).columns
    )


def _variants_by_window(records: DataFrame) -> DataFrame:
    """Flag the first row of each variant and of each record within it, in one sort."""
    window = Window.partitionBy(*TITLE_DAY_KEY).orderBy(*_VARIANT_COLUMNS, "record_id")

    def differs_from_previous(*columns: str) -> Column:
        return reduce(
            or_, (~F.col(name).eqNullSafe(F.lag(name).over(window)) for name in columns)
        )

    # Include the id so that a title's first row is flagged even if all variant columns are null.
    is_new_variant = differs_from_previous("id", *_VARIANT_COLUMNS)
    is_new_record = (is_new_variant | differs_from_previous("record_id")) & F.col(
        "record_id"
    ).isNotNull()
    flagged = records.withColumns(
        {"n_copies": is_new_record.cast("long"), "new_variant": is_new_variant}
    )
    return flagged.withColumn("place", F.struct(*DEDUP_ORDER))


def _variants_by_grouping(records: DataFrame) -> DataFrame:
    """Aggregate to one row per variant, for hot keys too large to window in one task."""
    projected = cut_lineage(
        records.select(*TITLE_DAY_KEY, *_VARIANT_COLUMNS, *DEDUP_ORDER)
    )
    deduplicate = partial(
        first_per_key,
        keys=["record_id", *TITLE_DAY_KEY, *_VARIANT_COLUMNS],
        order=DEDUP_ORDER,
    )
    deduplicated = apply_per_key(
        projected, ["record_id"], deduplicate, task_bytes=_HOT_KEY_TASK_BYTES
    )
    return deduplicated.groupBy(*TITLE_DAY_KEY, *_VARIANT_COLUMNS).agg(
        F.count("record_id").alias("n_copies"),
        F.min(F.struct(*DEDUP_ORDER)).alias("place"),
        F.lit(True).alias("new_variant"),
    )


def value_rules() -> dict[str, Column]:
    """Return validation conditions by rule name. Each evaluates to null when its column is null."""
    release_date = F.col("release_date")
    return {
        "rating_range": F.col("vote_average").between(*RATING_SCALE),
        "votes_not_negative": F.col("vote_count") >= 0,
        "popularity_not_negative": F.col("popularity") >= 0,
        "title_not_blank": F.trim("title") != "",
        "date_readable": F.when(
            release_date.isNotNull(), to_iso_date(release_date).isNotNull()
        ),
        "language_code": is_language_code(F.col("original_language")),
    }


def check_values(
    records: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count checked and failed records per content type, day and rule, with the first failure."""
    rules = rules or value_rules()
    evaluated = records.select(
        "record_id",
        "content_type",
        "ingest_date",
        *(condition.alias(name) for name, condition in rules.items()),
    ).distinct()
    results = (
        F.struct(
            F.lit(name).alias("rule"),
            F.count(name).alias("n_checked"),
            F.count_if(~F.col(name)).alias("failures"),
            F.min(F.when(~F.col(name), F.col("record_id"))).alias("first_record_id"),
        )
        for name in rules
    )
    return (
        evaluated.groupBy("content_type", "ingest_date")
        .agg(F.array(*results).alias("results"))
        .select("content_type", "ingest_date", F.inline("results"))
    )


def audit_widths(
    records: DataFrame,
    widths: Mapping[str, int] = COLUMN_WIDTHS,
    max_chars: int = MAX_TEXT_CHARS,
) -> DataFrame:
    """Count values a load will truncate, and those still too wide, per content type and column.

    A load truncates by characters but the warehouse counts bytes, so multibyte text can overflow.
    Strings are measured during the scan; only their lengths are shuffled.
    """
    size_cols = (
        F.struct(
            F.length(name).alias("chars"),
            F.octet_length(name).alias("bytes"),
            (F.octet_length(F.substring(name, 1, max_chars)) > width).alias("too_wide"),
        ).alias(name)
        for name, width in widths.items()
    )
    all_content_types = create_local_df(
        records.sparkSession,
        [[content.name] for content in CONTENT_TYPES],
        "content_type string",
    )
    sizes = (
        records.select("record_id", "content_type", "id", *size_cols)
        .distinct()
        .unionByName(all_content_types, allowMissingColumns=True)
        .unpivot(["content_type", "id"], list(widths), "column_name", "size")
        .withColumn("width", map_lookup(F.col("column_name"), widths))
    )
    return sizes.groupBy("content_type", "column_name", "width").agg(
        F.count("size.chars").alias("n_values"),
        F.max("size.chars").alias("max_chars"),
        F.max("size.bytes").alias("max_bytes"),
        F.count_if(F.col("size.chars") > max_chars).alias("n_cut"),
        F.count_if("size.too_wide").alias("n_too_wide"),
        F.count_distinct(F.when(F.col("size.too_wide"), F.col("id"))).alias(
            "n_ids_too_wide"
        ),
    )
