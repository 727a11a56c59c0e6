"""The warehouse: silver tables, staging views and marts registered in the Spark catalog."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.ordering import range_sort
from reelmart.session import scratch_path
from reelmart.sources import files
from reelmart.sources.declared import SILVER, NamespaceSpec
from reelmart.sources.versions import VersionedDirectory

# Silver tables are sorted by these columns so that filters on them can skip files.
SILVER_SORT_KEYS = ("release_date", "vote_average")
ROWS_PER_FILE = 2_000_000


class LoadTarget(Protocol):
    """A destination for table loads: a :class:`Namespace` or a schema accessed over JDBC."""

    def replace(self, table: str, df: DataFrame) -> int:
        """Atomically overwrite a table and return the number of rows written."""


@dataclass(frozen=True)
class Namespace:
    """A catalog schema whose tables are Parquet folders under ``location``.

    The descriptions in ``declared`` are stored as catalog comments on the schema and its tables.
    """

    spark: SparkSession
    name: str
    location: str
    sort_keys: Sequence[str] = ()
    rows_per_file: int = ROWS_PER_FILE
    declared: NamespaceSpec = NamespaceSpec()

    def open(self) -> Namespace:
        """If the schema is missing, create it and register existing tables under ``location``.

        This lets a new process resume from a previous run, even without a persistent metastore.
        """
        if self.spark.catalog.databaseExists(self.name):
            db_path = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
            if files.qualified(self.spark, db_path) != files.qualified(
                self.spark, self.location
            ):
                raise ValueError(
                    f"the schema {self.name} already belongs to {db_path}; use a prefix"
                )
            return self
        ddl = f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION :path"
        self._run(ddl, self.location, self.declared.description)
        for table in self._written_tables():
            if current_path := self.current_folder(table):
                self.attach(
                    table, current_path, self.spark.read.parquet(current_path).schema
                )
        return self

    def qualified(self, table: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self.name}.{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.qualified(table))

    def snapshot(self, table: str) -> DataFrame:
        """Read a table's current version. Unlike :meth:`read`, it is unaffected by overwrites."""
        return self.spark.read.schema(self.read(table).schema).parquet(
            self._attached_path(table)
        )

    def current_folder(self, table: str) -> str | None:
        """Return the folder of a table's latest committed version, if any."""
        versions = self._versions(table)
        latest = versions.latest()
        return None if latest is None else versions.committed([latest])[latest]

    def version(self, table: str) -> int:
        """Return the version a table points to, or 0 for externally attached data."""
        versions = {
            path: version for version, path in self._versions(table).committed().items()
        }
        return versions.get(self._attached_path(table), 0)

    def description(self, table: str) -> str | None:
        """Return the catalog comment of a table or view."""
        return self._details(table).get("comment")

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or failed writes that no table references."""
        return [
            folder
            for table in self._written_tables()
            for folder in self._versions(table).superseded()
            # A load interrupted right after its write leaves the table on an older version.
            if folder != self._attached_path(table)
        ]

    def replace(self, table: str, df: DataFrame) -> int:
        """Write ``df`` as a new version, then point the table at it.

        A failed write leaves the table unchanged, and ``df`` may be derived from the table itself.
        Returns the row count observed during the write.
        """
        if self.sort_keys:
            df = range_sort(
                df, [F.asc_nulls_last(key) for key in self.sort_keys], ties=True
            )
        observation = Observation()
        folder = self._versions(table).append(
            df.observe(observation, F.count("*").alias("n_rows")),
            maxRecordsPerFile=self.rows_per_file,
        )
        self.attach(table, folder, df.schema)
        return observation.get["n_rows"]

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Register the Parquet data at ``path`` as an external table without modifying it."""
        name = self.qualified(table)
        if not files.exists(self.spark, path):
            # A missing path would appear as an empty table and pass every data quality rule.
            raise FileNotFoundError(f"no data for {name} at {path}")
        if self.spark.catalog.tableExists(name):
            if self.read(table).schema.simpleString() == schema.simpleString():
                self._run(f"ALTER TABLE {name} SET LOCATION :path", path)
                return
            self.drop(table)
        table_schema = StructType()
        specs = self.declared.columns(table)
        for field in schema.toNullable():
            metadata = (
                {"comment": specs[field.name].description}
                if field.name in specs
                else {}
            )
            table_schema.add(field.name, field.dataType, metadata=metadata)
        ddl = (
            f"CREATE TABLE {name} ({table_schema.toDDL()}) USING parquet LOCATION :path"
        )
        self._run(ddl, path, self.declared.tables[table].description if specs else "")

    def drop(self, table: str) -> None:
        """Drop a table from the catalog if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def publish_view(self, view: str, query: str) -> None:
        """Create or replace a view. It is not materialized, so it reflects source table changes."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def _written_tables(self) -> list[str]:
        return [
            posixpath.basename(p)
            for p in files.glob_paths(self.spark, f"{self.location}/*")
        ]

    def _details(self, table: str) -> dict:
        [details] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
        ).first()
        return json.loads(details)

    def _attached_path(self, table: str) -> str:
        return files.qualified(self.spark, self._details(table)["location"])

    def _versions(self, table: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.location}/{table}")

    def _run(self, statement: str, path: str, comment: str = "") -> None:
        sql_args = {"path": files.qualified(self.spark, path), "comment": comment}
        self.spark.sql(
            f"{statement} COMMENT :comment" if comment else statement, args=sql_args
        )


@dataclass(frozen=True)
class Warehouse:
    """Silver, staging and mart layers under ``root``. ``prefix`` avoids catalog name collisions."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}_"
        )

    @cached_property
    def silver(self) -> Namespace:
        """The cleaned movie and series tables."""
        return self._layer("silver", sort_keys=SILVER_SORT_KEYS, declared=SILVER)

    @cached_property
    def staging(self) -> Namespace:
        """The views that expose silver tables to downstream models."""
        return self._layer("staging")

    @cached_property
    def mart(self) -> Namespace:
        """The tables that dashboards read."""
        return self._layer("mart")

    def _layer(self, name: str, **settings) -> Namespace:
        return Namespace(
            self.spark, self.prefix + name, f"{self.root}/{name}", **settings
        ).open()
