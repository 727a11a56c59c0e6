"""Paginated feed source with one row per page, read live or from a response log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.catalogue import FEEDS, LOCALE, Feed
from reelmart.functions.pages import (
    is_json_object,
    build_page_key,
    build_page_request,
    page_size,
)
from reelmart.functions.values import map_lookup
from reelmart.models.pages import parse_bodies
from reelmart.operators.rows import first_per_key, union_all
from reelmart.session import cut_lineage
from reelmart.sources.service import RESPONSE_SCHEMA, fetch_responses


def is_usable_response() -> Column:
    """Check that a response has status 200 and a single valid JSON object as body. Never null."""
    return F.col("http_status").eqNullSafe(200) & is_json_object(F.col("body"))


@dataclass(frozen=True)
class PagedFeeds:
    """Reads the pages of the given feeds for one locale.

    ``location`` is either a URL template with ``{page}`` (see ``service.FeedServiceSource``) or the
    path of a Parquet response log. If ``max_pages`` is unset, a log is read in full and a live
    crawl fetches as many pages as the service reports in ``total_pages``.
    """

    spark: SparkSession
    location: str
    feeds: Sequence[Feed] = FEEDS
    locale: str = LOCALE
    max_pages: int | None = None

    def responses(self, run_date: date | None = None) -> DataFrame:
        """Return all responses for these pages, across all logged runs if ``run_date`` is unset."""
        endpoints = [feed.endpoint for feed in self.feeds]
        if "{page}" in self.location:
            if run_date is None:
                raise ValueError("a live crawl needs a run date")
            return self._crawl(endpoints, run_date)
        predicate = F.col("endpoint").isin(endpoints) & (F.col("locale") == self.locale)
        if run_date is not None:
            predicate &= F.col("run_date") == run_date
        if self.max_pages is not None:
            predicate &= F.col("page") <= self.max_pages
        return (
            self.spark.read.schema(RESPONSE_SCHEMA)
            .parquet(self.location)
            .filter(predicate)
        )

    def pages(self, run_date: date | None = None) -> DataFrame:
        """Return one row per feed, run date and requested page.

        ``body``, ``response_id`` and ``n_results`` come from the latest usable response (null if
        there is none), so a failed rerun never masks an earlier success. ``n_attempts`` counts all
        responses and ``n_usable`` counts the usable ones.
        """
        responses_df = self.responses(run_date)
        page_keys = ["page", "run_date", "endpoint"]
        is_usable = F.col("http_status").eqNullSafe(200) & F.col("is_object")
        n_results = page_size(F.col("results")).alias("n_results")
        candidate = F.when(
            is_usable, F.struct("fetched_at", "response_id", n_results, "body")
        )
        candidates_df = parse_bodies(responses_df).select(
            *page_keys, candidate.alias("latest")
        )
        newest_first = [
            F.desc_nulls_last(f"latest.{key}") for key in ("fetched_at", "response_id")
        ]
        # Count on narrow rows so only the best body per page is shuffled, and only once.
        counts_df = (
            responses_df.groupBy(*page_keys, "response_id")
            .agg(F.bool_or(is_usable_response()).alias("usable"))
            .groupBy(*page_keys)
            .agg(
                F.count("*").alias("n_attempts"), F.count_if("usable").alias("n_usable")
            )
        )
        return (
            first_per_key(candidates_df, page_keys, newest_first)
            .join(counts_df, page_keys, "left")
            .select(
                self._setting("feed_key"),
                self._setting("content_type"),
                self._setting("feed"),
                "run_date",
                "page",
                build_page_request(F.col("endpoint"), self.locale, F.col("page")).alias(
                    "request"
                ),
                build_page_key(
                    self._setting("prefix"), F.col("run_date"), F.col("page")
                ).alias("object_key"),
                "n_attempts",
                "n_usable",
                "latest.response_id",
                "latest.n_results",
                "latest.body",
            )
        )

    def _crawl(self, endpoints: Sequence[str], run_date: date) -> DataFrame:
        """Fetch the initial pages, then paginate until no endpoint's ``total_pages`` increases."""
        initial_pages = range(1, 2 if self.max_pages is None else self.max_pages + 1)
        pending, log_dfs = dict.fromkeys(endpoints, initial_pages), []
        while not log_dfs or any(pending.values()):
            log_df = fetch_responses(
                self.spark, self.location, pending, run_date, self.locale
            )
            log_dfs.append(cut_lineage(log_df))
            totals = _get_total_pages(log_dfs[-1]) if self.max_pages is None else {}
            if len(log_dfs) == 1 and None in totals.values():
                raise ValueError(
                    f"a feed does not say how long it is; set max_pages: {totals}"
                )
            pending = {
                endpoint: range(
                    fetched.stop, max(fetched.stop, (totals.get(endpoint) or 0) + 1)
                )
                for endpoint, fetched in pending.items()
            }
        return union_all(log_dfs)

    def _setting(self, name: str) -> Column:
        by_endpoint = {feed.endpoint: getattr(feed, name) for feed in self.feeds}
        return map_lookup(F.col("endpoint"), by_endpoint).alias(name)


def _get_total_pages(responses_df: DataFrame) -> dict[str, int | None]:
    """Return the maximum ``total_pages`` for each endpoint with a usable response."""
    total_pages = F.get_json_object("body", "$.total_pages").try_cast("int")
    usable_df = responses_df.filter(is_usable_response())
    return dict(usable_df.groupBy("endpoint").agg(F.max(total_pages)).collect())
