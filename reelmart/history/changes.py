"""SCD Type 2 title versions and a change data feed between snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.history.snapshots import title_days, with_adjacent_dates
from reelmart.models.silver import TITLE_KEY
from reelmart.session import cut_lineage
from reelmart.sources.partitioned import DailyTable
from reelmart.sources.warehouse import Namespace

VERSIONS_TABLE = "title_versions"
VERSIONED_COLUMNS = ("title", "release_date", "original_language")
WATCHED_COLUMNS = ("title", "vote_average", "vote_count", "original_language")

_DAILY_FOLDER = "title_days"


def versions(snapshots_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each title's name, release date and language.

    Absence from a snapshot does not close a version. ``last_seen`` is its latest snapshot date.
    """
    window = title_days()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Compare columns individually to avoid shuffling an extra struct of the same values.
    change_flags = (
        ~F.col(name).eqNullSafe(F.lag(name).over(window)) for name in VERSIONED_COLUMNS
    )
    version_starts_df = snapshots_df.select(
        *TITLE_KEY,
        *VERSIONED_COLUMNS,
        "ingest_date",
        reduce(or_, change_flags).alias("differs"),
        F.row_number().over(window).alias("day_no"),
        F.lag("ingest_date").over(window).alias("previous_date"),
        F.count("*").over(full_window).alias("last_day_no"),
        F.min("ingest_date").over(full_window).alias("first_date"),
        F.max("ingest_date").over(full_window).alias("last_date"),
    ).filter((F.col("day_no") == 1) | F.col("differs"))

    next_day_no = F.coalesce(F.lead("day_no").over(window), F.col("last_day_no") + 1)
    n_days = next_day_no - F.col("day_no")
    # A null ingest date sorts first; that version is valid from its first non-null date.
    valid_from = F.coalesce("ingest_date", F.when(n_days > 1, F.col("first_date")))
    valid_to = F.lead("ingest_date").over(window)
    closed_last_seen = F.lead("previous_date").over(window)
    return version_starts_df.select(
        "content_type",
        "id",
        F.row_number().over(window).alias("version"),
        *VERSIONED_COLUMNS,
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        n_days.alias("n_days"),
        F.when(valid_to.isNull(), F.col("last_date"))
        .otherwise(closed_last_seen)
        .alias("last_seen"),
    )


def update_versions(namespace: Namespace, snapshots_df: DataFrame) -> DataFrame:
    """Merge snapshots, in any date order, into the versions table and return the updated table.

    Daily values are stored alongside the versions. Incoming rows replace stored rows with the same
    content type and date, and titles in either set are rebuilt from their full history. The update
    is idempotent, and late or corrected snapshots give the same result as a full rebuild.
    """
    incoming_df = cut_lineage(
        snapshots_df.select(*TITLE_KEY, *VERSIONED_COLUMNS, "ingest_date")
    )
    daily_table = DailyTable(
        namespace.spark, f"{namespace.location}/{_DAILY_FOLDER}", incoming_df.schema
    )
    days = [day for (day,) in incoming_df.select("ingest_date").distinct().collect()]
    keys_df = incoming_df.select("content_type", "ingest_date").distinct()
    existing_df = daily_table.read().filter(F.col("ingest_date").isin(days))
    daily_table.replace_days(
        incoming_df.unionByName(
            existing_df.join(F.broadcast(keys_df), keys_df.columns, "anti")
        )
    )

    if not namespace.current_folder(VERSIONS_TABLE):
        namespace.replace(VERSIONS_TABLE, versions(daily_table.read()))
    elif days:
        # Use versions overlapping the incoming dates to find titles removed by a correction.
        versions_df = namespace.snapshot(VERSIONS_TABLE)
        overlaps = (F.col("valid_from") <= max(days)) & (
            F.col("last_seen") >= min(days)
        )
        affected_df = (
            incoming_df.select(*TITLE_KEY)
            .union(versions_df.filter(overlaps).select(*TITLE_KEY))
            .distinct()
        )
        rebuilt_df = versions(
            daily_table.read().join(affected_df, list(TITLE_KEY), "semi")
        )
        unaffected_df = versions_df.join(affected_df, list(TITLE_KEY), "anti")
        namespace.replace(VERSIONS_TABLE, rebuilt_df.unionByName(unaffected_df))
    return namespace.read(VERSIONS_TABLE)


def build_change_feed(
    snapshots_df: DataFrame, watched_columns: Sequence[str] = WATCHED_COLUMNS
) -> DataFrame:
    """Return the titles ``added``, ``removed`` or ``changed`` between consecutive snapshots.

    A single window covers all dates: ``lag`` detects added and changed titles, and ``lead``
    detects titles missing from the next snapshot.
    """
    daily_df = with_adjacent_dates(
        cut_lineage(snapshots_df.select(*TITLE_KEY, "ingest_date", *watched_columns))
    )
    window = title_days()
    changed_columns = (
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(window)), name)
        for name in watched_columns
    )
    diff_df = daily_df.withColumns(
        {
            "was_there": F.lag("day_no").over(window).eqNullSafe(F.col("day_no") - 1),
            "stays": F.lead("day_no").over(window).eqNullSafe(F.col("day_no") + 1),
            "differing": F.concat_ws(",", *changed_columns),
        }
    )
    in_previous = F.col("was_there")
    upsert_event = F.struct(
        "ingest_date",
        "previous_date",
        F.when(~in_previous, "added")
        .when(F.col("differing") != "", "changed")
        .alias("change"),
        F.when(in_previous, F.col("differing")).alias("changed_columns"),
    )
    delete_event = F.struct(
        F.col("next_date").alias("ingest_date"),
        F.col("ingest_date").alias("previous_date"),
        F.when(~F.col("stays"), "removed").alias("change"),
        F.lit(None).cast("string").alias("changed_columns"),
    )
    return (
        diff_df.select(*TITLE_KEY, F.inline(F.array(upsert_event, delete_event)))
        .dropna(subset=["ingest_date", "previous_date", "change"])
        .select(
            "content_type",
            "ingest_date",
            "id",
            "previous_date",
            "change",
            "changed_columns",
        )
    )
