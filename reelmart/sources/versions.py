"""Versioned Parquet directories for atomic, exactly-once writes."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.sources import files


@dataclass(frozen=True)
class VersionedDirectory:
    """Manages ``v<number>-<attempt>`` folders under ``path``.

    Each attempt writes to its own folder and is committed only once Spark's ``_SUCCESS`` marker
    exists, so failed writes have no effect and readers are isolated from writers. This class never
    deletes data; :meth:`superseded` lists the folders that the storage owner may clean up.
    """

    spark: SparkSession
    path: str

    def committed(self, versions: Iterable[int] | None = None) -> dict[int, str]:
        """Map committed versions to folders, ascending and optionally limited to ``versions``."""
        pattern = (
            "*"
            if versions is None
            else "{" + ",".join(f"{n:09d}" for n in versions) + "}"
        )
        folders: dict[int, str] = {}
        for marker in files.glob_paths(
            self.spark, f"{self.path}/v{pattern}-*/_SUCCESS"
        ):
            folder = posixpath.dirname(marker)
            folders.setdefault(_parse_version_number(folder), folder)
        return folders

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below ``before``, if given), or ``None``."""
        for folder in files.glob_paths(
            self.spark, f"{self.path}/v*-*", descending=True
        ):
            in_range = before is None or _parse_version_number(folder) < before
            if in_range and files.exists(self.spark, f"{folder}/_SUCCESS"):
                return _parse_version_number(folder)
        return None

    def superseded(self) -> list[str]:
        """List folders, committed or not, with a version below the latest committed one."""
        latest = self.latest() or 0
        folders = files.glob_paths(self.spark, f"{self.path}/v*-*")
        return [folder for folder in folders if _parse_version_number(folder) < latest]

    def write(self, version: int, df: DataFrame, **options: object) -> str:
        """Write a version and return its folder. ``options`` are passed to the Parquet writer."""
        folder = f"{self.path}/v{version:09d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(folder, format="parquet", **options)
        return folder

    def append(self, df: DataFrame, **options: object) -> str:
        """Write the next version and return its folder."""
        return self.write((self.latest() or 0) + 1, df, **options)

    def read(
        self, schema: StructType, versions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read all committed versions, or only those in ``versions``. Empty if none match."""
        return self.spark.read.schema(schema).parquet(
            *self.committed(versions).values()
        )


def _parse_version_number(folder: str) -> int:
    return int(posixpath.basename(folder)[1:].partition("-")[0])
