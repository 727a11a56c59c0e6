"""Spark data source for the feed service. Executors fetch pages and log every request.

The output uses the response log schema, so live runs and log replays share all downstream steps.
The access key is read from the executors' environment and never appears in options, rows or
errors.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reelmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

RESPONSE_SCHEMA = (
    "response_id bigint, endpoint string, locale string, run_date date, page int, "
    "fetched_at timestamp, http_status int, body string"
)
ACCESS_KEY_ENV_VAR = "REELMART_ACCESS_KEY"

# Retry on no response (None), timeouts, rate limiting and transient server errors.
_RETRYABLE_STATUSES = {None, 408, 429, 500, 502, 503, 504}


@dataclass
class _PageRange(InputPartition):
    endpoint_no: int
    pages: range


class FeedServiceSource(DataSource):
    """The ``feed_service`` data source, which returns one row per page request.

    Options:

    - ``url``: a template with ``{endpoint}`` and ``{page}``, and optionally ``{locale}`` and
      ``{access_key}``;
    - ``endpoints`` (a JSON list), ``locale``, ``run_date`` and ``max_pages``: what to fetch;
    - ``after_pages`` (0): the number of pages to skip. Like ``max_pages``, it accepts a number or a
      JSON list with one number per endpoint;
    - ``pages_per_task`` (50), ``attempts`` (3), ``backoff_seconds`` (1, doubling after each retry)
      and ``timeout_seconds`` (30).
    """

    @classmethod
    def name(cls) -> str:
        return "feed_service"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _FeedServiceReader(self.options)


class _FeedServiceReader(DataSourceReader):
    def __init__(self, options) -> None:
        self.url = options["url"]
        self.endpoints = json.loads(options["endpoints"])
        self.locale = options["locale"]
        self.run_date = date.fromisoformat(options["run_date"])
        self.max_pages = self._per_endpoint(options["max_pages"])
        self.after_pages = self._per_endpoint(options.get("after_pages", "0"))
        self.pages_per_task = int(options.get("pages_per_task", 50))
        self.attempts = int(options.get("attempts", 3))
        self.backoff_seconds = float(options.get("backoff_seconds", 1))
        self.timeout_seconds = float(options.get("timeout_seconds", 30))

    def _per_endpoint(self, option: str) -> list[int]:
        parsed = json.loads(option)
        return parsed if isinstance(parsed, list) else [parsed] * len(self.endpoints)

    def partitions(self) -> list[_PageRange]:
        page_bounds = zip(self.after_pages, self.max_pages, strict=True)
        return [
            _PageRange(
                endpoint_no, range(start + 1, min(start + self.pages_per_task, end) + 1)
            )
            for endpoint_no, (offset, end) in enumerate(page_bounds)
            for start in range(offset, end, self.pages_per_task)
        ]

    def read(self, partition: _PageRange) -> Iterator[tuple]:
        endpoint = self.endpoints[partition.endpoint_no]
        for page in partition.pages:
            base_id = (
                page * len(self.endpoints) + partition.endpoint_no
            ) * self.attempts
            for attempt in range(self.attempts):
                if attempt:
                    time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
                status, body = self._get(endpoint, page)
                request = (
                    base_id + attempt,
                    endpoint,
                    self.locale,
                    self.run_date,
                    page,
                )
                yield (*request, datetime.now(timezone.utc), status, body)
                if not _is_retryable(status, body):
                    break

    def _get(self, endpoint: str, page: int) -> tuple[int | None, str | None]:
        """Fetch a page's status and body. Request errors are caught to avoid leaking the URL."""
        key = (
            quote(os.environ[ACCESS_KEY_ENV_VAR], safe="")
            if "{access_key}" in self.url
            else ""
        )
        url = self.url.format(
            endpoint=endpoint, locale=self.locale, page=page, access_key=key
        )
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status or 200, response.read().decode("utf-8")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, ValueError):
            return None, None


def _is_retryable(status: int | None, body: str | None) -> bool:
    """Return whether to retry a request. Even a 200 response can have a truncated or HTML body."""
    if status != 200:
        return status in _RETRYABLE_STATUSES
    try:
        return not isinstance(json.loads(body), dict)
    except ValueError:
        return True


def fetch_responses(
    spark: SparkSession,
    url: str,
    pages: Mapping[str, range],
    run_date: date,
    locale: str,
    **options: float,
) -> DataFrame:
    """Return the response log for each endpoint's ``pages``. Every Spark action refetches them."""
    if not any(pages.values()):
        raise ValueError("a crawl needs at least one page")
    spark.dataSource.register(FeedServiceSource)
    return spark.read.load(
        format=FeedServiceSource.name(),
        url=url,
        endpoints=json.dumps(list(pages)),
        run_date=run_date.isoformat(),
        locale=locale,
        after_pages=json.dumps([page_range.start - 1 for page_range in pages.values()]),
        max_pages=json.dumps([page_range.stop - 1 for page_range in pages.values()]),
        **options,
    )
