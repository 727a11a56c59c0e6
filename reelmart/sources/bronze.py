"""Bronze storage: raw pages stored as ``PREFIX/yyyy-MM-dd/page_N.json`` under a common root."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.pages import PAGE_NAME_PATTERN, in_folders
from reelmart.operators.rows import union_all
from reelmart.session import (
    checkpoint_with_metric,
    cut_lineage,
    scratch_path,
    create_local_df,
    get_parallelism,
)
from reelmart.sources import files
from reelmart.sources.objects import ENTRY_SCHEMA, ObjectStoreTasks

OBJECT_SCHEMA = "object_key string, written_at timestamp, body string"

# Target bounds on the bytes read per task. Below the minimum, a task is not worth its overhead.
_MAX_TASK_BYTES = 64 * 2**20
_MIN_TASK_BYTES = 2**20


class Snapshot(NamedTuple):
    """Page objects from snapshot folders, including empty pages, and the page count per folder."""

    pages: DataFrame
    n_pages: dict[str, int]


class Bronze(Protocol):
    """Page storage interface, implemented by :class:`BronzeStore` and ``archive.PageArchive``."""

    spark: SparkSession
    root: str

    def put(self, objects_df: DataFrame) -> DataFrame:
        """Store each non-null ``body`` under its ``object_key`` and return the other columns."""

    def snapshot(self, folders: Sequence[str]) -> Snapshot:
        """List and count the pages in the given snapshot folders. Bodies are read lazily."""


def filter_snapshot_pages(objects_df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Filter objects to the pages in the given snapshot folders."""
    is_page = F.col("object_key").rlike(
        f"^({'|'.join(map(re.escape, folders))})/{PAGE_NAME_PATTERN}"
    )
    return objects_df.filter(in_folders(folders) & is_page)


def count_by_folder(folders: Sequence[str]) -> list[Column]:
    """Return one aggregate expression per folder that counts its objects."""
    return [F.count_if(in_folders([folder])) for folder in folders]


class BronzeStore:
    """Stores one file per object under ``root`` on a shared disk, HDFS or an object store.

    Tasks list, read and write files through PyArrow, using the credentials available on the
    executors. The constructor rejects a root that PyArrow cannot open, before any task starts.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        is_remote = re.match(r"\w+://\w", root)
        self.root = root.rstrip("/") if is_remote else files.qualified(spark, root)
        self._tasks = ObjectStoreTasks.at(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> BronzeStore:
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "bronze"))

    def put(self, objects_df: DataFrame) -> DataFrame:
        """Store each ``body`` under its unique ``object_key``, overwriting any existing object.

        Each object is written atomically, so a task can safely fail or be retried at any point.
        Null bodies are not written. Returns the input rows without the ``body`` column.
        """
        return cut_lineage(
            objects_df.mapInArrow(self._tasks.write, objects_df.drop("body").schema)
        )

    def restore(self, objects_df: DataFrame, folders: Sequence[str]) -> None:
        """Restore the original page files of the given snapshot folders from ``objects_df``."""
        self.put(
            filter_snapshot_pages(objects_df, folders).select("object_key", "body")
        )

    def snapshot(self, folders: Sequence[str]) -> Snapshot:
        """List and count page files in a single pass, with one task per snapshot folder.

        Each multi-line file becomes one row with its full text as ``body``, which ``models.pages``
        parses with the declared schema. Nothing outside the folders is listed or opened.
        """
        metrics = F.array(F.zeroifnull(F.sum("n_bytes")), *count_by_folder(folders))
        pages_df = filter_snapshot_pages(
            self._inside(self._as_entries(folders)), folders
        )
        listing_df, metrics_json = checkpoint_with_metric(pages_df, F.to_json(metrics))
        n_bytes, *counts = json.loads(metrics_json)
        return Snapshot(
            self._read(listing_df, n_bytes), dict(zip(folders, counts, strict=True))
        )

    def list_objects(self, folders: Sequence[str]) -> DataFrame:
        """Return ``object_key``, ``written_at`` and ``n_bytes`` for all objects under ``folders``.

        Traverses the tree breadth-first, distributing each level's folders across tasks.
        """
        is_folder = F.col("n_bytes").isNull()
        level_dfs = []
        pending_df = self._as_entries(folders)
        n_pending = 1
        while n_pending:
            level_df, n_pending = checkpoint_with_metric(
                self._inside(pending_df), F.count_if(is_folder)
            )
            level_dfs.append(level_df.filter(~is_folder))
            n_tasks = min(n_pending + 1, get_parallelism(self.spark))
            pending_df = level_df.filter(is_folder).repartition(n_tasks, "object_key")
        return union_all(level_dfs)

    def read_listed(self, listing_df: DataFrame) -> DataFrame:
        """Read the objects referenced by materialized rows from :meth:`list_objects`."""
        return self._read(listing_df, listing_df.agg(F.sum("n_bytes")).first()[0] or 0)

    def read_objects(self, folders: Sequence[str]) -> DataFrame:
        """Recursively read all objects under ``folders``, including empty and non-page objects."""
        return self.read_listed(self.list_objects(folders))

    def _as_entries(self, folders: Sequence[str]) -> DataFrame:
        return create_local_df(
            self.spark, [[folder] for folder in folders], "object_key string"
        )

    def _inside(self, folders_df: DataFrame) -> DataFrame:
        return folders_df.mapInArrow(self._tasks.list_folders, ENTRY_SCHEMA)

    def _read(self, listing_df: DataFrame, n_bytes: int) -> DataFrame:
        target_partitions = min(get_parallelism(self.spark), n_bytes // _MIN_TASK_BYTES)
        return (
            listing_df.select("object_key", "written_at")
            .repartition(
                max(target_partitions, n_bytes // _MAX_TASK_BYTES + 1), "object_key"
            )
            .mapInArrow(
                self._tasks.read, "object_key string, written_at timestamp, body binary"
            )
            .withColumn("body", F.col("body").cast("string"))
        )
