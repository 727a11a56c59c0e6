"""Registry of streaming jobs and the capture tables they read."""

from __future__ import annotations

from collections.abc import Callable

from reelmart.sources.capture import Capture
from reelmart.streaming.alerts import FeedMatch, NewTitles, RatingCrossings
from reelmart.streaming.catalogue import LanguageShare, SilverUpsert, TopContent
from reelmart.streaming.intake import PageIngest, RecordDedup
from reelmart.streaming.job import StreamJob
from reelmart.streaming.monitoring import FeedHealth, FetchSessions

# Each factory takes a capture and the root directory for the job's tables and checkpoint.
STREAM_JOBS: dict[str, Callable[[Capture, str], StreamJob]] = {
    "page_ingest": lambda data, root: PageIngest(data.objects(stream=True), root),
    "record_dedup": lambda data, root: RecordDedup(data.records(stream=True), root),
    "silver_upsert": lambda data, root: SilverUpsert(data.records(stream=True), root),
    "top_content": lambda data, root: TopContent(data.records(stream=True), root),
    "language_share": lambda data, root: LanguageShare(data.records(stream=True), root),
    "feed_health": lambda data, root: FeedHealth(data.records(stream=True), root),
    "feed_match": lambda data, root: FeedMatch(data.records(stream=True), root),
    "fetch_sessions": lambda data, root: FetchSessions(
        data.responses(stream=True), root
    ),
    "rating_crossings": lambda data, root: RatingCrossings(
        data.records(stream=True), root
    ),
    "new_titles": lambda data, root: NewTitles(
        data.records(stream=True), root, data.catalogue()
    ),
}
