"""Readers for a capture: a folder of Parquet tables holding the input of each pipeline stage.

All named queries read from a capture. It contains these tables:

- ``feeds``: the feed configuration;
- ``genres``: the genre name lookup;
- ``feed_responses``: the feed service's response log;
- ``bronze_pages``: the bronze store, one row per object;
- ``movie_records``, ``series_records``: raw records, typed but not cleaned;
- ``warehouse_movies``, ``warehouse_series``: the silver tables.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reelmart.catalogue import CONTENT_TYPES, TITLE_COLUMNS, ContentType, Feed
from reelmart.models.silver import harmonize_columns, with_content_type
from reelmart.operators.rows import union_all
from reelmart.sources.bronze import OBJECT_SCHEMA
from reelmart.sources.service import RESPONSE_SCHEMA
from reelmart.sources.warehouse import Warehouse

# Default run date and schedule start date for the named queries.
RUN_DATE = date(2026, 5, 6)
SCHEDULE_START = date(2026, 5, 1)

_DELIVERY_COLUMNS = {
    "record_id": LongType(),
    "feed": StringType(),
    "ingest_date": DateType(),
    "page": IntegerType(),
    "pos": IntegerType(),
    "landed_at": TimestampType(),
}
_DELIVERED_TYPES = {
    **TITLE_COLUMNS,
    "release_date": StringType(),
    "adult": BooleanType(),
}


def record_schema(content: ContentType) -> StructType:
    """Build the raw record schema for a content type, using its source field names."""
    source_types = {
        field: _DELIVERED_TYPES[column] for column, field in content.fields.items()
    }
    return StructType(
        [StructField(*item) for item in {**_DELIVERY_COLUMNS, **source_types}.items()]
    )


@dataclass(frozen=True)
class Capture:
    """Reads the tables of a capture with their declared schemas.

    Each table is stored in ``folder`` as ``NAME.parquet``, either a single file or a directory.
    Streaming reads pick up new files in micro-batches of about ``max_batch_bytes``, so a job
    processing a large backlog commits its progress incrementally.
    """

    spark: SparkSession
    folder: str
    max_batch_bytes: int = 256 * 2**30

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def feeds(self) -> list[Feed]:
        """Collect the feed configuration, which has only a few rows regardless of data volume."""
        schema = ", ".join(f"{field.name} string" for field in fields(Feed))
        return [Feed(*row) for row in sorted(self._read("feeds", schema).collect())]

    def genres(self) -> DataFrame:
        """Read the service's genre name lookup table."""
        return self._read("genres", "genre_id bigint, name string")

    def responses(self, stream: bool = False) -> DataFrame:
        """Read the response log, with one row per request."""
        return self._read("feed_responses", RESPONSE_SCHEMA, stream)

    def objects(self, stream: bool = False) -> DataFrame:
        """Read one row per bronze object, including non-page objects."""
        return self._read("bronze_pages", OBJECT_SCHEMA, stream)

    def delivered(self, content: ContentType, stream: bool = False) -> DataFrame:
        """Read the raw records of a content type, using its source field names."""
        return self._read(f"{content.name}_records", record_schema(content), stream)

    def records(self, stream: bool = False) -> DataFrame:
        """Union movie and series records with harmonized column names and a ``content_type``."""
        return union_all(
            harmonize_columns(self.delivered(content, stream), content)
            for content in CONTENT_TYPES
        )

    def silver(self, content: ContentType) -> DataFrame:
        """Read the silver table of a content type as stored."""
        return self._read(f"warehouse_{content.folder}", content.silver_schema)

    def silver_tables(self) -> dict[str, DataFrame]:
        """Return both silver tables, keyed by table name."""
        return {content.table: self.silver(content) for content in CONTENT_TYPES}

    def catalogue(self) -> DataFrame:
        """Union both silver tables, with ``content_type`` identifying each row's source table."""
        return union_all(
            with_content_type(self.silver(content), content)
            for content in CONTENT_TYPES
        )

    def warehouse(self) -> Warehouse:
        """Create a scratch warehouse and register the capture's silver tables without copying."""
        warehouse = Warehouse.scratch(self.spark)
        for content in CONTENT_TYPES:
            location = self.path(f"warehouse_{content.folder}")
            warehouse.silver.attach(content.table, location, content.silver_schema)
        return warehouse

    def _read(
        self, table: str, schema: StructType | str, stream: bool = False
    ) -> DataFrame:
        if not stream:
            return self.spark.read.schema(schema).parquet(self.path(table))
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        # A file stream requires a directory or glob; the braces turn a single file into a glob.
        return reader.schema(schema).parquet(f"{self.folder}/{{{table}.parquet}}")
