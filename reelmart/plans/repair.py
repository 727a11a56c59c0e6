"""Repair silver tables that violate the quality rules, quarantining every removed row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reelmart.catalogue import CONTENT_TYPES, ContentType, Thresholds
from reelmart.models.silver import HAS_ID_AND_TITLE, with_content_type
from reelmart.operators.rows import first_per_key, find_duplicate_keys, union_all
from reelmart.operators.skew import lookup_join
from reelmart.plans import modelling
from reelmart.plans.outcome import Outcome
from reelmart.session import run_concurrently
from reelmart.sources.versions import VersionedDirectory
from reelmart.sources.warehouse import Warehouse

KEPT = "kept"

_RECENCY_COLUMNS = ("ingested_at", "vote_count")


def classify_rows(df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column to a silver table, which must be read directly from its files.

    Rows with a null id or title are marked ``null_id`` or ``null_title``. Of the remaining rows,
    one per id is ``kept``, chosen by latest load, then highest vote count, then lowest column
    values. Exact duplicates of that row are marked ``repeat`` and the rest ``superseded``. Only
    rows with duplicate ids are sorted; file path and row index break ties between identical rows.
    """
    columns = df.columns
    indexed = df.withColumn(
        "place", F.struct("_metadata.file_path", "_metadata.row_index")
    )
    valid = indexed.filter(HAS_ID_AND_TITLE)
    duplicates = lookup_join(valid, find_duplicate_keys(valid, ["id"]), ["id"], "semi")
    sort_order = [
        *map(F.desc_nulls_last, _RECENCY_COLUMNS),
        *map(F.asc_nulls_last, columns),
        "place",
    ]
    retained = first_per_key(duplicates, ["id"], sort_order).select(
        "id", F.col("place").alias("kept_place"), F.struct(*columns).alias("kept_row")
    )
    outcome = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("title").isNull(), "null_title")
        .when(F.coalesce("kept_place", "place") == F.col("place"), KEPT)
        .when(F.col("kept_row") == F.struct(*columns), "repeat")
        .otherwise("superseded")
    )
    return lookup_join(indexed, retained, ["id"], "left").select(
        *columns, outcome.alias("outcome")
    )


@dataclass(frozen=True)
class SilverRepair:
    """Deduplicates a warehouse's silver tables by id and quarantines duplicate and invalid rows."""

    warehouse: Warehouse
    thresholds: Thresholds = Thresholds()

    def run(self) -> Outcome:
        """Repair both tables, rebuild the marts and evaluate the quality rules.

        Tables with no rows to remove are not rewritten, so the repair is idempotent.
        """
        self.warehouse.silver.open()
        run_concurrently(self.warehouse.spark, self._repair, CONTENT_TYPES)
        modelling.build_models(self.warehouse, thresholds=self.thresholds)
        return modelling.check_silver(self.warehouse)

    def quarantine(self, content: ContentType) -> DataFrame:
        """Read all rows quarantined from a table, with their original columns and ``outcome``."""
        schema = StructType([*content.silver_schema]).add("outcome", StringType())
        return self._removals(content).read(schema)

    def accounts(self) -> DataFrame:
        """Return the retained and quarantined rows of both tables, tagged with ``content_type``."""
        return union_all(
            with_content_type(df, content)
            for content in CONTENT_TYPES
            for df in (
                self.warehouse.silver.read(content.table).withColumn(
                    "outcome", F.lit(KEPT)
                ),
                self.quarantine(content),
            )
        )

    def _removals(self, content: ContentType) -> VersionedDirectory:
        return VersionedDirectory(
            self.warehouse.spark, f"{self.warehouse.root}/quarantine/{content.table}"
        )

    def _repair(self, content: ContentType) -> None:
        silver = self.warehouse.silver
        is_kept = F.col("outcome") == KEPT
        classified = classify_rows(silver.snapshot(content.table))
        if classified.filter(~is_kept).isEmpty():
            return
        # Write the quarantine first so an interruption cannot lose rows. It is keyed by the
        # table's version number, so a retry does not create duplicates.
        self._removals(content).write(
            silver.version(content.table), classified.filter(~is_kept)
        )
        silver.replace(content.table, classified.filter(is_kept).drop("outcome"))
