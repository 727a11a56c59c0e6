"""Quarantine records rejected during cleaning instead of silently dropping them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import MIN_VOTES
from reelmart.quality.records import with_reject_reason
from reelmart.sources.versions import VersionedDirectory


class QuarantineSplit(NamedTuple):
    """The stored clean and quarantine tables. Every record is in exactly one."""

    clean: DataFrame
    quarantine: DataFrame


def split_and_quarantine(
    records: DataFrame, path: str, min_votes: int = MIN_VOTES
) -> QuarantineSplit:
    """Write clean and rejected records, with all columns, to a new version under ``path``.

    A single write produces the ``table=clean`` and ``table=quarantine`` partitions, so the two are
    always consistent.
    """
    target_table = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    classified = with_reject_reason(records, min_votes).withColumn(
        "table", target_table
    )
    version_path = VersionedDirectory(records.sparkSession, path).append(
        classified, partitionBy="table"
    )
    stored = records.sparkSession.read.schema(classified.schema).parquet(version_path)
    return QuarantineSplit(
        clean=stored.filter(F.col("table") == "clean").select(*records.columns),
        quarantine=stored.filter(F.col("table") == "quarantine").drop("table"),
    )
