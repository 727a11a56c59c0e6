"""Detect hot keys and process their rows separately to mitigate skew in joins and transforms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.operators.rows import unused_column_name
from reelmart.session import (
    MAX_BROADCAST_BYTES,
    estimate_size_bytes,
    checkpoint_with_metric,
    checkpoint_with_size,
    cut_lineage,
    get_parallelism,
)

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000
TASK_BYTES = 64 * 2**20

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 20

Job = Callable[[DataFrame], DataFrame]


class HotKeys:
    """The keys of a table that have more than about ``min_rows`` rows.

    They are estimated from a sample, so detection shuffles very little data. Only the hashes of
    the ``MAX_HOT_KEYS`` most frequent keys are kept, which bounds the broadcast size. The estimate
    only affects how rows are routed through a job, never the job's result.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
    ) -> None:
        # Null keys are hashed too, so skew on nulls is also detected.
        self._key = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        top_keys = (
            rows.sample(fraction, seed=0)
            .groupBy(self._key.alias("_hot_key"))
            .count()
            .filter(F.col("count") > min_rows * fraction)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        self._listed, self._count = checkpoint_with_metric(
            top_keys.select("_hot_key"), F.count("*")
        )

    def __len__(self) -> int:
        return self._count

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that flags rows with a hot key, without a shuffle."""
        hash_col = unused_column_name(rows, "_listed")
        hot_keys = F.broadcast(self._listed.toDF(hash_col))
        joined = rows.join(hot_keys, self._key == F.col(hash_col), "left")
        return joined.withColumn(flag_col, F.col(hash_col).isNotNull()).drop(hash_col)


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    job: Job,
    hot_job: Job | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
    task_bytes: int | None = None,
) -> DataFrame:
    """Apply a ``job`` that processes each key independently, shuffling most rows only once.

    A skew-safe job aggregates in several stages, each with its own shuffle. Normal keys do not
    need that: once repartitioned by key, all stages run without further shuffles. Only hot-key
    rows incur the shuffles of ``job``, or go through ``hot_job`` if one is given.

    Adaptive query execution sizes tasks by compressed bytes, so highly compressible data can put
    too many rows in one task. With ``task_bytes``, normal keys get enough partitions that each
    takes at most about that much memory. The size of ``rows`` is estimated in the same pass that
    detects hot keys.
    """
    if task_bytes is None:
        hot_keys = HotKeys(rows, keys, hot_key_rows)
        repartition_args = keys
    else:
        hot_keys, n_bytes = _estimate_hot_keys_and_size(rows, keys, hot_key_rows)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        repartition_args = [max(n_cores, n_bytes // task_bytes + 1), *keys]

    if not hot_keys:
        return job(rows.repartition(*repartition_args))
    flagged = hot_keys.mark(rows, "_hot")
    normal_df, hot_df = (
        flagged.filter(F.col("_hot") == is_hot).drop("_hot") for is_hot in (False, True)
    )
    return job(normal_df.repartition(*repartition_args)).unionByName(
        (hot_job or job)(hot_df)
    )


def _estimate_hot_keys_and_size(
    rows: DataFrame, keys: Sequence[str], hot_key_rows: int
) -> tuple[HotKeys, int]:
    """Estimate the hot keys of ``rows`` and its in-memory size in bytes in a single pass."""
    observation = Observation()
    min_samples = min(_SAMPLES_PER_HOT_KEY, hot_key_rows)
    observed = rows.observe(observation, estimate_size_bytes(rows).alias("n_bytes"))
    # Checkpoint before counting, because Spark drops metrics observed upstream of an empty shuffle.
    sample = cut_lineage(
        observed.select(*keys).sample(min_samples / hot_key_rows, seed=0)
    )
    return HotKeys(sample, keys, min_samples), observation.get["n_bytes"] or 0


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a table with one row per key; ``how`` is inner, left, semi or anti.

    ``lookup`` is checkpointed and its size estimated first. If small enough it is broadcast, which
    avoids shuffling ``rows``. Otherwise :func:`salted_join` shuffles both sides. The result always
    equals ``rows.join(lookup, keys, how)``.
    """
    lookup, n_bytes = checkpoint_with_size(lookup)
    if n_bytes <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, hot_key_rows)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run a shuffle join that salts hot keys to distribute their ``rows`` across many tasks.

    A hot key's ``lookup`` rows are replicated for every salt value, so they must be few. ``rows``
    is read twice: once to detect the hot keys and once for the join.
    """
    keys = list(keys)
    hot_keys = HotKeys(rows, keys, hot_key_rows)
    if not hot_keys:
        return rows.join(lookup, keys, how)

    is_hot = unused_column_name(rows, "_hot")
    salt = unused_column_name(rows, "_salt")
    n_salts = F.when(F.col(is_hot), 4 * get_parallelism(rows.sparkSession)).otherwise(1)
    salted = hot_keys.mark(rows, is_hot).withColumn(
        salt, F.spark_partition_id() % n_salts
    )
    salt_values = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = hot_keys.mark(lookup, is_hot).withColumn(salt, salt_values)
    return (
        salted.drop(is_hot).join(replicated.drop(is_hot), [*keys, salt], how).drop(salt)
    )
