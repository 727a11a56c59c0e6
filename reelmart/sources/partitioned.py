"""A date-partitioned Parquet table whose partitions can be read and overwritten independently."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.rows import conform_to_schema
from reelmart.sources import files


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table at ``path`` with the given ``schema``, partitioned by ``day_column``.

    Each file is sorted by ``sort_keys``. A row group is the smallest unit that a scan can skip or
    assign to a task.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "ingest_date"
    sort_keys: Sequence[str] = ()
    row_group_bytes: int = 128 * 2**20

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table (empty before the first write). Filtering on the day prunes partitions."""
        paths = [self.path] if self.exists() else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> set[date]:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``days``.

        Spark commits the partitions only after all tasks succeed. Rebalancing writes a small
        partition as one file and splits a large one across tasks. Returns the dates that received
        rows.
        """
        observation = Observation()
        (
            conform_to_schema(df, self.schema)
            .hint("rebalance", self.day_column)
            .observe(
                observation, F.collect_set(self.day_column).cast("string").alias("days")
            )
            .sortWithinPartitions(self.day_column, *self.sort_keys)
            .write.option("partitionOverwriteMode", "dynamic")
            .option("parquet.block.size", self.row_group_bytes)
            .parquet(self.path, mode="overwrite", partitionBy=self.day_column)
        )
        days_csv = observation.get["days"].strip("[]")
        written_days = {date.fromisoformat(day) for day in days_csv.split(", ") if day}
        empty_df = conform_to_schema(df, self.schema).drop(self.day_column).limit(0)
        for day in set(days) - written_days:
            empty_df.write.parquet(
                f"{self.path}/{self.day_column}={day}", mode="overwrite"
            )
        return written_days
