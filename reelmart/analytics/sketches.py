"""Approximate aggregates. Each task shuffles one bounded-size sketch per group instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructType

from reelmart.history.snapshots import trailing_days_window
from reelmart.session import cut_lineage
from reelmart.sources.partitioned import DailyTable

_FEED_KEYS = ("content_type", "feed")

# A theta sketch keeps the 2**14 lowest id hashes. It is exact up to that cardinality, has a
# standard error of 0.8% above it, and is unaffected by duplicates or row order.
_LOG2_NOMINAL_ENTRIES = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000

_REACH_SCHEMA = (
    StructType()
    .add("content_type", StringType())
    .add("feed", StringType())
    .add("ingest_date", DateType())
    .add("sketch", BinaryType())
)


def _drop_null_ids(records_df: DataFrame) -> DataFrame:
    return records_df.filter(F.col("id").isNotNull())


def _id_sketch() -> Column:
    return F.theta_sketch_agg("id", _LOG2_NOMINAL_ENTRIES).alias("sketch")


def _merged() -> Column:
    return F.theta_union_agg("sketch", _LOG2_NOMINAL_ENTRIES)


def estimate_distinct_titles(records_df: DataFrame) -> DataFrame:
    """Estimate all-time distinct titles by content type and language, with a total per type."""
    content_type = F.col("content_type")
    language = F.col("original_language")
    return (
        _drop_null_ids(records_df)
        .groupBy(content_type, language)
        .agg(F.count("*").alias("n_rows"), _id_sketch())
        .groupingSets(
            [[content_type, language], [content_type]], content_type, language
        )
        .agg(
            (F.grouping(language) == 1).alias("is_total"),
            F.sum("n_rows").alias("n_rows"),
            F.theta_sketch_estimate(_merged()).alias("approx_titles"),
        )
        .select(
            "content_type", "is_total", "original_language", "n_rows", "approx_titles"
        )
    )


class ReachSketchStore:
    """Stores one id sketch per feed and day, queryable after the source records are deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DailyTable(spark, path, _REACH_SCHEMA)

    def summarize(self, records_df: DataFrame) -> None:
        """Merge ``records_df`` into the stored sketches by feed and day.

        The merge is idempotent and accepts partial days, such as one type or late-arriving data.
        """
        daily_df = (
            _drop_null_ids(records_df)
            .groupBy(*_FEED_KEYS, "ingest_date")
            .agg(_id_sketch())
        )
        if self.table.exists():
            daily_df = cut_lineage(daily_df)
            affected_days = [
                day for (day,) in daily_df.select("ingest_date").distinct().collect()
            ]
            combined_df = daily_df.unionByName(
                self.table.read().filter(F.col("ingest_date").isin(affected_days))
            )
            daily_df = combined_df.groupBy(*_FEED_KEYS, "ingest_date").agg(
                _merged().alias("sketch")
            )
        self.table.replace_days(daily_df)

    def reach(self) -> DataFrame:
        """Estimate daily, trailing seven-day and cumulative distinct titles for each feed."""
        cumulative_window = Window.partitionBy(*_FEED_KEYS).orderBy(
            F.unix_date("ingest_date")
        )
        return self.table.read().select(
            *_FEED_KEYS,
            "ingest_date",
            F.theta_sketch_estimate("sketch").alias("titles_day"),
            F.theta_sketch_estimate(
                _merged().over(trailing_days_window(6, 0, _FEED_KEYS))
            ).alias("titles_week"),
            F.theta_sketch_estimate(_merged().over(cumulative_window)).alias(
                "titles_to_date"
            ),
        )


def estimate_score_quantiles(
    records_df: DataFrame,
    measures: Sequence[str] = ("vote_average", "vote_count", "popularity"),
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of each measure per feed, to help choose thresholds."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_values"),
            F.percentile_approx(
                F.col(measure).cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("values"),
        )
        for measure in measures
    )
    percentile = F.get(F.lit(list(percentiles)), F.col("place"))
    return (
        records_df.groupBy(*_FEED_KEYS)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*_FEED_KEYS, F.inline("summaries"))
        .select("*", F.posexplode("values").alias("place", "value"))
        .select(
            *_FEED_KEYS, "measure", percentile.alias("percent"), "n_values", "value"
        )
    )


def estimate_percentile_ranks(titles_df: DataFrame, log2_buckets: int = 8) -> DataFrame:
    """Estimate, per staged title, the share of same-type titles with higher rating or popularity.

    Splits each content type into ``2**log2_buckets`` equal-frequency buckets and assigns titles to
    them by binary search, which avoids sorting the titles.
    """
    measures = {"vote_average": "rating_standing", "popularity": "popularity_standing"}
    scores_df = cut_lineage(
        titles_df.select("content_type", "content_id", *measures).dropna()
    )
    n_buckets = 2**log2_buckets
    probabilities = F.expr(
        f"array({', '.join(f'{n / n_buckets}D' for n in range(1, n_buckets))})"
    )
    boundary_cols = (
        F.percentile_approx(measure, probabilities, _QUANTILE_ACCURACY).alias(
            f"{measure}_cuts"
        )
        for measure in measures
    )
    type_boundaries_df = scores_df.groupBy("content_type").agg(*boundary_cols)
    bucketed_df = scores_df.join(F.broadcast(type_boundaries_df), "content_type")
    for measure, output_col in measures.items():
        bucketed_df = bucketed_df.withColumn("band", F.lit(0))
        for step in (2**power for power in reversed(range(log2_buckets))):
            bucket_expr = (
                f"band + IF({measure}_cuts[band + {step - 1}] <= {measure}, {step}, 0)"
            )
            bucketed_df = bucketed_df.withColumn("band", F.expr(bucket_expr))
        bucketed_df = bucketed_df.withColumn(
            output_col, (n_buckets - 1 - F.col("band")) / n_buckets
        )
    return bucketed_df.select(*scores_df.columns, *measures.values())


def find_frequent_titles(records_df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find ids whose share of a feed's rows is at least ``min_support``, and none below half that.

    The sketch is sized to keep the estimation error under a tenth of ``min_support``.
    """
    cutoff = 0.75 * min_support
    top_k = F.expr(
        f"approx_top_k(id, {round(2 / min_support)}, {round(40 / min_support)})"
    )
    return (
        _drop_null_ids(records_df)
        .groupBy(*_FEED_KEYS)
        .agg(F.count("*").alias("n_rows"), top_k.alias("top"))
        .select("*", F.inline("top").alias("id", "approx_count"))
        .filter(F.col("approx_count") >= F.col("n_rows") * cutoff)
        .select(*_FEED_KEYS, "id", "n_rows", "approx_count")
    )
