"""Spark session setup and helpers for scratch storage, checkpoints, broadcasts and concurrency."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_BYTES = 32 * 2**20

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates more classes than the default cache size of 100, and stages share many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("reelmart")
    builder = builder.config(map={**SESSION_DEFAULTS, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="reelmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/reelmart/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning in later steps.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` with :func:`cut_lineage` and aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed = cut_lineage(df.observe(observation, metric.alias("value")))
    return checkpointed, observation.get["value"]


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory bytes of ``df``. It is null for empty input."""
    variable_sizes = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    return F.sum(sum(variable_sizes, F.lit(16 * len(df.columns))))


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` with :func:`cut_lineage` and estimate its in-memory size in bytes."""
    checkpointed, n_bytes = checkpoint_with_metric(df, estimate_size_bytes(df))
    return checkpointed, n_bytes or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and, if it fits ``max_bytes``, add a broadcast hint to avoid a shuffle."""
    checkpointed, n_bytes = checkpoint_with_size(df)
    return F.broadcast(checkpointed) if n_bytes <= max_bytes else checkpointed


def get_parallelism(spark: SparkSession) -> int:
    """Return a large stage's task count: the shuffle partition count, but at least one per core."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def register_pickle_by_value(module: str) -> None:
    """Pickle a module's functions by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small report or config DataFrame as a local relation, needing no Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, to make use of otherwise idle task slots."""
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
