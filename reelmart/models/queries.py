"""Run each transformation in isolation on a capture, to inspect one step of the daily run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.catalogue import (
    CONTENT_TYPES,
    FEEDS,
    LOCALE,
    MAX_TEXT_CHARS,
    MOVIE,
    SERIES,
    TITLE_COLUMNS,
    ContentType,
)
from reelmart.functions import pages as page_functions
from reelmart.functions.dates import to_iso_date
from reelmart.functions.values import map_lookup, percent_of, to_flag
from reelmart.models import marts, pages, silver, staging
from reelmart.operators.rows import first_per_key, union_all, truncate_string_columns
from reelmart.sources.capture import RUN_DATE, Capture

_POSITION_COLUMNS = (*pages.SNAPSHOT_KEY, "page", "pos")
_RECORD_SUMMARY_COLUMNS = ("content_type", "record_id", "id", "title", "vote_count")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.select_pages(Capture(spark, data_dir).objects())


def _read_movie_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = [feed for feed in FEEDS if feed.content_type == MOVIE.name]
    return pages.select_pages(Capture(spark, data_dir).objects(), feeds)


def _read_staged_content(
    spark: SparkSession, data_dir: str, content_type: ContentType
) -> DataFrame:
    view_df = Capture(spark, data_dir).silver(content_type).filter(silver.is_usable())
    return staging.to_content_schema(
        view_df.withColumnRenamed("id", content_type.view_key), content_type
    )


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all of bronze into flat, typed records with their feed, date, page and position."""
    return pages.decode(_read_pages(spark, data_dir)).select(
        *_POSITION_COLUMNS, *TITLE_COLUMNS
    )


def encode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild JSON pages from the flat records, preserving accents and nulls."""
    capture = Capture(spark, data_dir)
    return union_all(
        pages.encode(capture.delivered(content_type), content_type)
        for content_type in CONTENT_TYPES
    )


def snapshot_select(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Select the pages of one day's snapshot, using a key filter pushed down to the scan."""
    snapshot_df = _read_pages(spark, data_dir).filter(
        pages.in_snapshots(FEEDS, run_date)
    )
    return snapshot_df.select("object_key", *pages.SNAPSHOT_KEY, "page")


def page_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request and bronze object key for each logged response from a known feed."""
    capture = Capture(spark, data_dir)
    endpoint, page = F.col("endpoint"), F.col("page")
    prefix = map_lookup(
        endpoint, {feed.endpoint: feed.prefix for feed in capture.feeds()}
    )
    responses_df = capture.responses().filter(
        prefix.isNotNull() & (F.col("locale") == LOCALE)
    )
    return responses_df.select(
        "response_id",
        page_functions.build_page_request(endpoint, LOCALE, page).alias("request"),
        page_functions.build_page_key(prefix, F.col("run_date"), page).alias(
            "object_key"
        ),
    )


def page_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records on each stored page, returning 0 if it has no results array."""
    size = page_functions.page_size(F.col("results"))
    return pages.parse_bodies(_read_pages(spark, data_dir)).select(
        "object_key", size.alias("n_results")
    )


def explode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's results into one row per element, with its raw title."""
    parsed_df = pages.parse_bodies(
        _read_pages(spark, data_dir), pages.get_feed_fields(["title"])
    )
    return pages.explode_results(parsed_df).select(
        "object_key",
        "pos",
        F.col("record").isNotNull().alias("is_object"),
        pages.get_raw_field("title").alias("title"),
    )


def project_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every stored movie record to the declared schema, dropping undeclared fields."""
    decoded_df = pages.decode(_read_movie_pages(spark, data_dir), MOVIE.fields, [MOVIE])
    return decoded_df.select("object_key", "pos", *MOVIE.fields)


def flag_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adult flag of every stored movie record, both raw and as 0 or 1."""
    records_df = pages.explode_results(
        pages.parse_bodies(_read_movie_pages(spark, data_dir), ["adult"])
    )
    raw_flag = F.col("record.adult")
    return records_df.select(
        "object_key", "pos", raw_flag.alias("sent"), to_flag(raw_flag).alias("adult")
    )


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record's release date, both raw and parsed (null if invalid)."""
    records_df = Capture(spark, data_dir).records()
    raw_date = F.col("release_date")
    return records_df.select(
        "content_type",
        "record_id",
        raw_date.alias("sent"),
        to_iso_date(raw_date).alias("release_date"),
    )


def harmonize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the series columns to match the movie table."""
    renamed_df = silver.harmonize_columns(
        Capture(spark, data_dir).delivered(SERIES), SERIES
    )
    return renamed_df.select("record_id", *SERIES.fields)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of both movie feeds in feed order, keeping duplicates."""
    objects_df = Capture(spark, data_dir).objects()
    return union_all(
        pages.decode(pages.select_pages(objects_df, [feed]), ["id", "title"], [MOVIE])
        for feed in FEEDS
        if feed.content_type == MOVIE.name
    ).select(*_POSITION_COLUMNS, "id", "title")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per title and day, before any filtering."""
    deduplicated_df = first_per_key(
        Capture(spark, data_dir).records(), silver.TITLE_DAY_KEY, silver.DEDUP_ORDER
    )
    return deduplicated_df.select(
        "content_type", "ingest_date", "id", *silver.DEDUP_ORDER
    )


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-null id and title."""
    return (
        Capture(spark, data_dir)
        .records()
        .filter(silver.HAS_ID_AND_TITLE)
        .select(*_RECORD_SUMMARY_COLUMNS)
    )


def min_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that meet silver's minimum vote count."""
    return (
        Capture(spark, data_dir)
        .records()
        .filter(silver.min_votes_condition())
        .select(*_RECORD_SUMMARY_COLUMNS)
    )


def stamp_provenance(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add the content type and load date to every record, as a run would."""
    capture = Capture(spark, data_dir)
    return union_all(
        silver.add_load_metadata(
            capture.delivered(content_type).select("record_id", "id"),
            content_type,
            run_date,
        )
        for content_type in CONTENT_TYPES
    )


def truncate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver movie table with strings truncated to the load's maximum length."""
    return truncate_string_columns(
        Capture(spark, data_dir).silver(MOVIE), MAX_TEXT_CHARS
    )


def conform_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged movies to the schema shared by the marts."""
    return _read_staged_content(spark, data_dir, MOVIE)


def union_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged movies and series, keeping both if a movie and a series share an id."""
    return union_all(
        _read_staged_content(spark, data_dir, content_type)
        for content_type in CONTENT_TYPES
    )


def min_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged titles that meet the ranking's minimum rating."""
    return union_content(spark, data_dir).filter(marts.is_well_rated())


def rank_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every staged title within its content type, with no rating threshold."""
    return marts.rank_by_type(union_content(spark, data_dir))


def order_top_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking mart in display order, without publishing it."""
    return marts.sort_ranking(marts.ranking(union_content(spark, data_dir)))


def count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged movies per language."""
    return marts.count_by_language(_read_staged_content(spark, data_dir, MOVIE))


def union_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the language counts for movies and series."""
    return union_all(
        marts.count_by_language(_read_staged_content(spark, data_dir, c))
        for c in CONTENT_TYPES
    )


def share_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's count, its content type's total and the unrounded share."""
    totals_df = union_aggregates(spark, data_dir).withColumn(
        "type_total", marts.type_total()
    )
    return totals_df.withColumn("share", F.col("nb_contenus") / F.col("type_total"))


def round_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's unrounded share and the rounded percentage shown in the mart."""
    percent = percent_of(F.col("nb_contenus"), F.col("type_total"))
    return share_of_type(spark, data_dir).withColumn("pct_du_catalogue", percent)


def order_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language mart in display order, without publishing it."""
    return marts.sort_languages(marts.languages(union_content(spark, data_dir)))
