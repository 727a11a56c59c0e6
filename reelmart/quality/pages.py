"""Checks that bronze pages are present, can be parsed and match the expected schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.catalogue import CONTENT_TYPES, MOVIE, SERIES, Feed
from reelmart.functions.dates import days_late
from reelmart.functions.pages import is_json_object, page_size, parse_json_strict
from reelmart.functions.values import map_lookup, to_integer
from reelmart.models.pages import SNAPSHOT_KEY, parse_bodies, select_pages

# A record is invalid if it is missing any of these fields.
REQUIRED_FIELDS = {
    MOVIE.name: ("title", "vote_average", "popularity"),
    SERIES.name: ("name",),
}

# Maps Spark variant type names to JSON types. All unlisted types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def count_page_violations(pages: DataFrame) -> DataFrame:
    """Count corrupt pages, empty pages and records missing a required field, per feed and day."""

    def is_missing_required_field(record: Column) -> Column:
        checks_by_type = (
            F.when(
                F.col("content_type") == content_type,
                F.array_contains(
                    F.array(*(record[field].isNull() for field in fields)), True
                ),
            )
            for content_type, fields in REQUIRED_FIELDS.items()
        )
        return F.coalesce(*checks_by_type)

    parsed = parse_bodies(pages, sorted(set().union(*REQUIRED_FIELDS.values())))
    per_page = parsed.select(
        *SNAPSHOT_KEY,
        "is_object",
        page_size(F.col("results")).alias("size"),
        page_size(F.filter("results", is_missing_required_field)).alias("n_bad"),
    )
    return (
        per_page.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(~F.col("is_object")).alias("n_corrupt"),
            F.count_if(F.col("is_object") & (F.col("size") == 0)).alias(
                "n_without_results"
            ),
            F.sum("size").alias("n_records"),
            F.sum("n_bad").alias("n_bad_records"),
        )
        .withColumn(
            "passed", F.expr("n_corrupt + n_without_results + n_bad_records = 0")
        )
    )


def profile_field_types(pages: DataFrame) -> DataFrame:
    """Count records per feed, day, field and JSON type. Missing declared fields are ``absent``.

    A feed has few distinct record schemas, so records are first counted by schema and only those
    schemas are exploded into fields.
    """
    body = F.col("body")
    records = F.when(
        is_json_object(body),
        F.try_variant_get(
            F.try_parse_json(body), "$.results", "array<map<string,variant>>"
        ),
    )
    value_types = F.transform(
        F.map_values("record"),
        lambda value: F.substring_index(F.schema_of_variant(value), "<", 1),
    )
    schema_counts = (
        pages.select(*SNAPSHOT_KEY, F.explode(records).alias("record"))
        .filter(F.col("record").isNotNull())
        .groupBy(
            *SNAPSHOT_KEY,
            F.map_keys("record").alias("sent"),
            value_types.alias("kinds"),
        )
        .agg(F.count("*").alias("n_records"))
    )
    declared_fields = map_lookup(
        F.col("content_type"), {c.name: list(c.fields.values()) for c in CONTENT_TYPES}
    )
    fields = F.concat("sent", F.array_except(declared_fields, "sent"))
    json_type = F.when(F.col("place") >= F.size("sent"), "absent").otherwise(
        F.coalesce(
            map_lookup(F.get("kinds", F.col("place")), _JSON_TYPES), F.lit("number")
        )
    )
    return (
        schema_counts.select("*", F.posexplode(fields).alias("place", "field"))
        .groupBy(*SNAPSHOT_KEY, "field", json_type.alias("json_type"))
        .agg(F.sum("n_records").alias("n_records"))
        .withColumn("declared", F.array_contains(declared_fields, F.col("field")))
    )


def coverage(pages: DataFrame) -> DataFrame:
    """Compare the stored pages with the totals the service reported in them, per feed and day.

    ``drift`` is how much the reported record total changed during the crawl. If it is not 0,
    pagination shifted between requests, and titles may have been skipped or fetched twice.
    """
    envelope_schema = (
        StructType().add("total_pages", "string").add("total_results", "string")
    )
    total_pages, total_results = (
        to_integer(F.col(f"envelope.{name}")) for name in envelope_schema.names
    )
    return (
        pages.withColumn(
            "envelope",
            F.explode(F.array(parse_json_strict(F.col("body"), envelope_schema))),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("envelope").alias("n_readable_pages"),
            F.max(total_pages).alias("announced_pages"),
            F.max(total_results).alias("announced_results"),
            F.try_subtract(F.max(total_results), F.min(total_results)).alias("drift"),
        )
        .withColumn("coverage", F.try_divide("n_readable_pages", "announced_pages"))
    )


def check_completeness(
    objects: DataFrame, feeds: Sequence[Feed], first_day: date, last_day: date
) -> DataFrame:
    """Report missing and late pages per feed and day, using only object keys and write times.

    Covers every scheduled day from ``first_day`` to ``last_day``, plus any other day with a page.
    """
    # The first missing page is page 1 or follows a stored page, so each page also emits page + 1.
    candidates = select_pages(objects, feeds).select(
        "feed_key",
        "ingest_date",
        F.explode(F.array(F.lit(1), "page", F.col("page") + 1)).alias("number"),
        F.col("page").alias("named_by"),
        (days_late(F.col("written_at"), F.col("ingest_date")) > 0).alias("late"),
    )
    is_source_page = F.col("number") == F.col("named_by")
    page_status = candidates.groupBy("feed_key", "ingest_date", "number").agg(
        F.bool_or(is_source_page).alias("stored"),
        F.bool_or(is_source_page & F.col("late")).alias("late"),
    )
    snapshots = page_status.groupBy("feed_key", "ingest_date").agg(
        F.struct(
            F.count_if("stored").alias("n_pages"),
            F.max(F.when(F.col("stored"), F.col("number"))).alias("last_page"),
            F.min(F.when(~F.col("stored"), F.col("number"))).alias("first_free"),
            F.count_if("late").alias("n_late"),
        ).alias("found")
    )
    scheduled_days = objects.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("ingest_date")
    )
    map_entry = F.when(F.col("feed_key").isNotNull(), F.struct("feed_key", "found"))
    per_feed_day = (
        snapshots.unionByName(scheduled_days, allowMissingColumns=True)
        .groupBy("ingest_date")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_feed"))
        .withColumn("feed_key", F.explode(F.lit([feed.feed_key for feed in feeds])))
        .withColumn("found", F.try_element_at("by_feed", F.col("feed_key")))
        .select("feed_key", "ingest_date", "found.*")
        .fillna(0, ["n_pages", "last_page", "n_late"])
    )
    n_missing = F.col("last_page") - F.col("n_pages")
    return per_feed_day.select(
        "feed_key",
        "ingest_date",
        "n_pages",
        "last_page",
        n_missing.alias("n_missing"),
        F.when(n_missing > 0, F.col("first_free")).alias("first_missing"),
        "n_late",
        F.when(F.col("n_pages") == 0, "absent")
        .when(n_missing > 0, "gaps")
        .when(F.col("n_late") > 0, "late")
        .otherwise("complete")
        .alias("status"),
    )
