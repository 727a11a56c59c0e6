"""Feed health checks: request failures and daily volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import cut_lineage
from reelmart.sources.feeds import is_usable_response


def summarize_fetch_reliability(responses: DataFrame) -> DataFrame:
    """Summarize request failures, retry outcomes and recovery time per endpoint, locale and run."""
    run_key = ("endpoint", "locale", "run_date")
    usable = F.col("usable")
    fetched_micros = F.unix_micros("fetched_at")
    per_page = (
        responses.withColumn("usable", is_usable_response())
        .select("response_id", *run_key, "page", "fetched_at", "usable")
        .distinct()
        .groupBy("page", *run_key)
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(~usable).alias("n_failed"),
            F.min_by(usable, F.struct("fetched_at", "response_id")).alias(
                "first_usable"
            ),
            (F.min(F.when(usable, fetched_micros)) - F.min(fetched_micros)).alias(
                "wait_micros"
            ),
        )
    )
    recovery_micros = F.when(~F.col("first_usable"), F.col("wait_micros"))
    return per_page.groupBy(*run_key).agg(
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_failed").alias("n_failed"),
        F.count("*").alias("n_pages"),
        F.count(recovery_micros).alias("n_recovered"),
        F.count_if(F.col("wait_micros").isNull()).alias("n_lost"),
        (F.avg(recovery_micros) / 1e6).alias("mean_recovery_seconds"),
    )


def detect_volume_anomalies(
    records: DataFrame, baseline_days: int = 7, low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Compare each feed's record count on every calendar day with the median of the preceding days.

    A day is flagged if its count is below ``low`` or above ``high`` times that median.
    """
    feed_cols = ["content_type", "feed"]
    daily_counts = cut_lineage(
        records.groupBy(*feed_cols, "ingest_date").agg(
            F.count_distinct("record_id").alias("n_records")
        )
    )
    all_days = daily_counts.select(
        F.sequence(F.min("ingest_date"), F.max("ingest_date"))
    ).scalar()
    date_spine = (
        daily_counts.select(*feed_cols)
        .distinct()
        .withColumn("days", all_days)
        .select(*feed_cols, F.explode("days").alias("ingest_date"))
    )
    baseline_window = (
        Window.partitionBy(*feed_cols)
        .orderBy("ingest_date")
        .rowsBetween(-baseline_days, -1)
    )
    volumes = F.sort_array(F.collect_list("n_records").over(baseline_window))
    n_records = F.col("n_records")
    baseline = F.col("baseline")
    return (
        date_spine.join(daily_counts, [*feed_cols, "ingest_date"], "left")
        .fillna(0, ["n_records"])
        .withColumn(
            "baseline",
            F.when(
                F.size(volumes) == baseline_days, F.get(volumes, baseline_days // 2)
            ),
        )
        .withColumn(
            "status",
            F.when(n_records == 0, "missing")
            .when(baseline.isNull(), "unknown")
            .when(n_records < baseline * low, "low")
            .when(n_records > baseline * high, "high")
            .otherwise("normal"),
        )
    )
