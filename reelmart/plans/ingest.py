"""Ingest feeds into the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import Feed
from reelmart.functions.pages import page_size
from reelmart.models.pages import parse_bodies
from reelmart.plans.outcome import Outcome
from reelmart.session import create_local_df
from reelmart.sources.archive import PageArchive
from reelmart.sources.bronze import Bronze
from reelmart.sources.feeds import PagedFeeds


def with_page_size(pages: DataFrame) -> DataFrame:
    """Add ``n_results``, the length of each page's results array."""
    parsed = parse_bodies(pages).withColumn("n_results", page_size(F.col("results")))
    return parsed.drop("is_object", "results")


def feed_totals(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Count pages, records and failed pages per feed, including empty feeds and a ``total`` row.

    ``pages`` has the columns ``feed_key``, ``n_results`` and the boolean ``stored``.
    """
    all_feeds = create_local_df(
        pages.sparkSession, [[f.feed_key] for f in feeds], "feed_key string"
    )
    return (
        pages.unionByName(all_feeds, allowMissingColumns=True)
        .rollup("feed_key")
        .agg(
            F.count_if("stored").alias("n_pages"),
            F.coalesce(F.sum("n_results"), F.lit(0)).alias("n_results"),
            F.count_if(~F.col("stored")).alias("n_failed_pages"),
        )
        .fillna({"feed_key": "total"})
    )


def ingest(source: PagedFeeds, store: Bronze, run_date: date) -> Outcome:
    """Write all pages for a run date to bronze and report the counts per feed.

    A rerun overwrites the same pages and leaves others unchanged. A page without a usable response
    marks the result as failed, but all other pages are still written.
    """
    pages = source.pages(run_date).select("feed_key", "object_key", "n_results", "body")
    write_results = store.put(pages.withColumn("stored", F.col("body").isNotNull()))
    return Outcome(
        feed_totals(write_results, source.feeds), F.col("n_failed_pages") > 0
    )


def land_history(source: PagedFeeds, store: PageArchive) -> DataFrame:
    """Ingest all runs in a response log and list the resulting stored pages.

    Replaying the runs in order would leave each key with its latest usable response, so only that
    response is written. ``n_writes`` counts the writes a full replay would have made for the key.
    """
    usable_pages = source.pages().filter(F.col("body").isNotNull())
    write_results = store.put(
        usable_pages.select(
            "object_key", "response_id", F.col("n_usable").alias("n_writes"), "body"
        )
    )
    stored_pages = with_page_size(store.table.read())
    return write_results.join(
        stored_pages.select("object_key", "n_results"), "object_key"
    )
