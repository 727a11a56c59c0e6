"""Idempotent Parquet sinks for streaming jobs. Replaying a batch leaves the tables unchanged."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.ordering import range_sort
from reelmart.sources.versions import VersionedDirectory

_METADATA_SCHEMA = "_batch bigint, _gone boolean, _part int"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}
_MAX_LOOKUP_KEYS = 20_000


class BatchTable:
    """A table versioned by batch. Read all batches for an append table, the last for a snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        options: Mapping | None = None,
    ) -> None:
        self.versions = VersionedDirectory(spark, path)
        self.schema = schema
        self.options = options or {}

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if self.versions.committed([batch_id]):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            df.write.save(format="noop", mode="append")
        else:
            self.versions.write(batch_id, df.select(*self.schema.names), **self.options)
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.versions.read(self.schema, batch_ids)

    def last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, optionally ``before`` a given one; empty if there is none."""
        latest_id = self.versions.latest(before)
        return self.read([] if latest_id is None else [latest_id])


class UpsertTable:
    """A merge-on-read table in which each batch replaces the rows for the keys it contains.

    Each batch is written as a delta, and reads resolve each key to its latest batch. Every
    ``fold_every`` batches, the deltas are compacted into one set of files. The base is rewritten
    only once the deltas reach half its size.

    Files are sorted by a hash of ``lookup_keys`` (all keys by default) and use small Parquet pages,
    so looking up a few keys reads only a few pages regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_every: int = 20,
        lookup_keys: Sequence[str] = (),
    ) -> None:
        self.columns = schema.names
        self.keys = list(keys)
        self.lookup_keys = list(lookup_keys or keys)
        self.fold_every = fold_every
        storage_schema = StructType([*schema, *StructType.fromDDL(_METADATA_SCHEMA)])
        self._changes, self._merged, self._folded = (
            BatchTable(spark, f"{path}/{name}", storage_schema, _SMALL_PAGE_OPTIONS)
            for name in ("changes", "merged", "folded")
        )

    def upsert(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert a batch and return its stored rows.

        Existing rows for the keys in ``cleared`` are deleted even if ``df`` does not replace them.
        """
        changes = df.withColumn("_gone", F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self.keys, F.lit(True).alias("_gone"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        metadata_cols = {
            "_batch": F.lit(batch_id).cast("bigint"),
            "_part": self._part(),
        }
        sorted_changes = changes.withColumns(metadata_cols).sortWithinPartitions(
            "_part"
        )
        stored = self._changes.write(batch_id, sorted_changes)
        if (batch_id + 1) % self.fold_every == 0:
            self._fold(batch_id)
        return stored.filter(~F.col("_gone")).select(*self.columns)

    def has_batches(self) -> bool:
        """Return whether any batch has been committed."""
        return self._changes.versions.latest() is not None

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot from ``before`` a given batch.

        ``only`` must contain the lookup key columns and restricts the read to matching rows.
        """
        layers = self._layers(before)
        df = layers.base.unionByName(layers.changes)
        if only is not None and layers.n_sets:
            df = df.filter(self._may_hold(only)).join(only, self.lookup_keys, "semi")
        current = self._newest(df) if layers.n_sets > 1 else df
        return current.filter(~F.col("_gone")).select(*self.columns)

    def _part(self) -> Column:
        return F.xxhash64(*self.lookup_keys).bitwiseAND(2**31 - 1).cast("int")

    def _may_hold(self, keys_df: DataFrame) -> Column:
        """Build a pushdown predicate for page skipping; always true if there are too many keys."""
        hashes = keys_df.select(self._part()).limit(_MAX_LOOKUP_KEYS + 1).collect()
        if len(hashes) > _MAX_LOOKUP_KEYS:
            return F.lit(True)
        return F.expr(
            f"_part IN ({', '.join(str(key_hash) for (key_hash,) in hashes) or 'NULL'})"
        )

    def _layers(self, before: int | None) -> _BaseAndDeltas:
        base_id, merged_id, latest_id = (
            -1 if (batch_id := table.versions.latest(before)) is None else batch_id
            for table in (self._folded, self._merged, self._changes)
        )
        delta_ids = range(max(base_id, merged_id) + 1, latest_id + 1)
        deltas = self._changes.read(delta_ids)
        if merged_id > base_id:
            deltas = deltas.unionByName(self._merged.read([merged_id]))
        base = self._folded.read([base_id]) if base_id >= 0 else deltas.limit(0)
        return _BaseAndDeltas(
            base, deltas, len(delta_ids) + (merged_id > base_id) + (base_id >= 0)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter(F.col("_age") == 1)

    def _fold(self, batch_id: int) -> None:
        base, deltas, _ = self._layers(batch_id + 1)
        if 2 * deltas.count() < base.count():
            self._merged.write(batch_id, range_sort(self._newest(deltas), ["_part"]))
        else:
            compacted = self._newest(base.unionByName(deltas)).filter(~F.col("_gone"))
            self._folded.write(batch_id, range_sort(compacted, ["_part"]))


class _BaseAndDeltas(NamedTuple):
    """The last full snapshot, the deltas written since, and the total number of file sets."""

    base: DataFrame
    changes: DataFrame
    n_sets: int
