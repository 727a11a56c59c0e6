"""Streaming feed monitoring: unusable record rates and request sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reelmart.catalogue import MIN_VOTES
from reelmart.functions.dates import days_late
from reelmart.models.silver import is_usable
from reelmart.streaming.job import StreamJob, UpsertJob, deduplicate_stream
from reelmart.streaming.sinks import BatchTable


class FeedHealth(UpsertJob):
    """Counts each feed's rows in sliding windows; alerts if over ``max_percent`` are unusable."""

    def __init__(
        self,
        records: DataFrame,
        root: str,
        window: str = "1 hour",
        slide: str = "15 minutes",
        max_percent: int = 20,
        min_votes: int = MIN_VOTES,
    ) -> None:
        n_rows = F.count("*")
        n_unusable = F.count_if(~is_usable(min_votes))
        is_late = days_late(F.col("landed_at"), F.col("ingest_date")) > 0
        window_start = F.window("landed_at", window, slide)["start"].alias(
            "window_start"
        )
        metrics = records.groupBy("content_type", "feed", window_start).agg(
            n_rows.alias("n_rows"),
            n_unusable.alias("n_unusable"),
            F.count_if(is_late).alias("n_late"),
            (n_unusable * 100 > n_rows * max_percent).alias("alert"),
        )
        super().__init__(metrics, root, ["window_start", "content_type", "feed"])


class FetchSessions(StreamJob):
    """Sessionizes each endpoint's requests; a session ends after inactivity longer than ``gap``.

    There are few endpoints, so a session window would be heavily skewed. Requests in the same time
    bucket of length ``gap`` always share a session, so each batch is pre-aggregated by bucket. Only
    the buckets and stored sessions, a few hundred a day at most, are then merged.
    """

    def __init__(
        self, responses: DataFrame, root: str, gap: timedelta = timedelta(minutes=5)
    ) -> None:
        requests = responses.select(
            "response_id", "endpoint", "fetched_at", "page", "http_status"
        )
        single_request_sessions = deduplicate_stream(requests, ["response_id"]).select(
            "endpoint",
            F.col("fetched_at").alias("started_at"),
            F.col("fetched_at").alias("ended_at"),
            F.lit(1).cast("bigint").alias("n_requests"),
            (~F.col("http_status").eqNullSafe(200)).cast("bigint").alias("n_errors"),
            F.col("page").alias("first_page"),
            F.col("page").alias("last_page"),
        )
        super().__init__(single_request_sessions, root)
        self.gap_micros = gap // timedelta(microseconds=1)
        self.sessions = BatchTable(
            self.spark, f"{root}/sessions", single_request_sessions.schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        time_bucket = F.floor(F.unix_micros("started_at") / self.gap_micros)
        buckets = self._combine(batch_df.groupBy("endpoint", time_bucket.alias("part")))
        intervals = buckets.unionByName(self.sessions.last(before=batch_id))
        window = Window.partitionBy("endpoint").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("started_at") - F.unix_micros(previous_end)
        sessionized = intervals.withColumn(
            "starts", idle_micros > self.gap_micros
        ).withColumn("part", F.count_if("starts").over(window))
        self.sessions.write(
            batch_id, self._combine(sessionized.groupBy("endpoint", "part"))
        )

    def result(self) -> DataFrame:
        return self.sessions.last()

    @staticmethod
    def _combine(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_errors").alias("n_errors"),
            F.min("first_page").alias("first_page"),
            F.max("last_page").alias("last_page"),
        ).drop("part")
