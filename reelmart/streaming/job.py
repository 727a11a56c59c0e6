"""Base classes for starting, stopping and resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.streaming.sinks import UpsertTable

# State grows with the catalogue, so keep it on disk in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that apply a stream of ``updates`` to tables under ``root``.

    The checkpoint is also stored under ``root``, so a new job with the same root resumes from it.
    """

    def __init__(self, updates: DataFrame, root: str) -> None:
        self.spark = updates.sparkSession
        self.updates = updates
        self.root = root

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of updates. Spark may replay the same batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output from its stored tables."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background, for example with ``processingTime="5 minutes"``."""
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.apply)
        )
        with _temporary_conf_defaults(self.spark, _STATE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return :meth:`result`."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into one keyed table."""

    def __init__(
        self, updates: DataFrame, root: str, keys: Sequence[str], **options
    ) -> None:
        super().__init__(updates, root)
        self.table = UpsertTable(
            self.spark, f"{root}/table", updates.schema, keys, **options
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears. The state holds keys only.

    A streaming ``dropDuplicates`` shuffles all duplicates of a row to one task. To limit skew, each
    task first deduplicates within each Arrow batch, which shrinks a hot key roughly a thousandfold.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys. A query copies the config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
