"""Decode stored JSON pages into flat records, and encode records back into pages."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.catalogue import CONTENT_TYPES, FEEDS, TITLE_COLUMNS, ContentType, Feed
from reelmart.functions.dates import to_iso_date
from reelmart.functions.pages import (
    PAGE_NAME_PATTERN,
    in_folders,
    is_json_object,
    parse_results_lenient,
    serialize_page,
    build_results_schema,
    parse_json_strict,
)
from reelmart.functions.values import map_lookup, cast_json_value, to_flag
from reelmart.operators.rows import first_per_key
from reelmart.operators.skew import TASK_BYTES, apply_per_key

SNAPSHOT_KEY = ("content_type", "feed", "ingest_date")


def in_snapshots(feeds: Sequence[Feed], ingest_date: date) -> Column:
    """Check whether an object is in one of the feeds' folders for ``ingest_date``."""
    return in_folders(feed.folder(ingest_date) for feed in feeds)


def select_pages(objects_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Select objects whose key exactly matches ``PREFIX/DATE/page_N.json`` for one of the feeds.

    Derives ``feed_key``, ``content_type``, ``feed``, ``ingest_date`` and ``page`` from the key.
    """
    prefixes = "|".join(re.escape(feed.prefix) for feed in feeds)
    pattern = f"^({prefixes})/([^/]+)/{PAGE_NAME_PATTERN}"
    prefix, date_str, page = (
        F.regexp_extract("object_key", pattern, group) for group in (1, 2, 3)
    )
    feed_columns = {
        name: map_lookup(prefix, {feed.prefix: getattr(feed, name) for feed in feeds})
        for name in ("feed_key", "content_type", "feed")
    }
    feed_objects_df = objects_df.filter(in_folders(feed.prefix for feed in feeds))
    return feed_objects_df.withColumns(
        {
            **feed_columns,
            "ingest_date": to_iso_date(date_str),
            "page": page.try_cast("int"),
        }
    ).filter(F.col("ingest_date").isNotNull())


def parse_bodies(pages_df: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Add ``is_object`` and ``results``, whose records contain the given ``fields`` as strings.

    ``results`` is null unless the body is a single valid JSON object with a results array;
    non-object elements are null. Pages that match the schema are parsed once, skipping other
    fields. Only pages that do not match fall back to the slower variant parser.
    """
    results_schema = build_results_schema(fields)
    body = F.col("body")
    strict_result = F.col("_regular")
    # Wrap the parse in a generator so the optimizer cannot inline it into downstream filters.
    parse_expr = F.explode(
        F.array(parse_json_strict(body, StructType().add("results", results_schema)))
    )
    is_object = strict_result.isNotNull() | is_json_object(body)
    results = F.when(strict_result.isNotNull(), strict_result["results"]).when(
        is_object, parse_results_lenient(body, results_schema)
    )
    return (
        pages_df.withColumn("_regular", parse_expr)
        .withColumns({"is_object": is_object, "results": results})
        .drop("_regular")
    )


def explode_results(parsed_df: DataFrame) -> DataFrame:
    """Explode ``results`` into one ``record`` per row, with its zero-based position ``pos``."""
    exploded_df = parsed_df.select("*", F.posexplode("results").alias("pos", "record"))
    return exploded_df.drop("body", "is_object", "results")


def get_feed_fields(
    columns: Iterable[str] = TITLE_COLUMNS,
    content_types: Sequence[ContentType] = CONTENT_TYPES,
) -> list[str]:
    """Return the distinct source field names for title ``columns`` across ``content_types``."""
    source_fields = (
        content_type.fields.get(column)
        for column in columns
        for content_type in content_types
    )
    return list(dict.fromkeys(filter(None, source_fields)))


def get_raw_field(
    column: str, content_types: Sequence[ContentType] = CONTENT_TYPES
) -> Column:
    """Read a title column's raw string from ``record``, using the field name for the row's type."""
    if all(content_type.fields.get(column) == column for content_type in content_types):
        return F.col(f"record.{column}")
    values_by_type = (
        F.when(
            F.col("content_type") == content_type.name,
            F.col(f"record.{content_type.fields[column]}"),
        )
        for content_type in content_types
        if column in content_type.fields
    )
    return F.coalesce(*values_by_type, F.lit(None).cast("string"))


def cast_records(
    exploded_df: DataFrame,
    columns: Iterable[str] = TITLE_COLUMNS,
    content_types: Sequence[ContentType] = CONTENT_TYPES,
) -> DataFrame:
    """Replace ``record`` with typed title columns. Missing or malformed fields become null."""

    def cast_field(column: str) -> Column:
        raw_value = get_raw_field(column, content_types)
        return (
            to_flag(raw_value)
            if column == "adult"
            else cast_json_value(raw_value, TITLE_COLUMNS[column])
        )

    return exploded_df.withColumns(
        {column: cast_field(column) for column in columns}
    ).drop("record")


def decode(
    pages_df: DataFrame,
    columns: Iterable[str] = TITLE_COLUMNS,
    content_types: Sequence[ContentType] = CONTENT_TYPES,
) -> DataFrame:
    """Decode ``pages_df`` into one typed row per record, with the page's columns and ``pos``.

    Request only the ``columns`` you need, as the parser skips all other fields.
    """
    parsed_df = parse_bodies(pages_df, get_feed_fields(columns, content_types))
    return cast_records(explode_results(parsed_df), columns, content_types)


def encode(raw_df: DataFrame, content_type: ContentType) -> DataFrame:
    """Rebuild the source JSON pages from one content type's records, to restore or replay bronze.

    If a page was fetched twice, the latest record at each position is kept. Deduplication runs
    before the aggregation, so a group is never larger than the resulting page.
    """
    page_key = ["page", "ingest_date", "feed"]
    indexed_record = F.struct(
        "pos", F.struct(*content_type.fields.values()).alias("record")
    )
    ids = F.col("results.id").cast("array<string>")

    def aggregate_results(records_df: DataFrame) -> DataFrame:
        latest_df = first_per_key(records_df, [*page_key, "pos"], [F.desc("record_id")])
        sorted_records = F.sort_array(F.collect_list(indexed_record))
        return latest_df.groupBy(*page_key).agg(
            sorted_records["record"].alias("results")
        )

    return apply_per_key(
        raw_df, page_key, aggregate_results, task_bytes=TASK_BYTES
    ).select(
        F.lit(content_type.name).alias("content_type"),
        "feed",
        "ingest_date",
        "page",
        F.size("results").alias("n_results"),
        F.array_join(ids, ",", "null").alias("ids"),
        serialize_page(F.col("page"), F.col("results")).alias("body"),
    )
