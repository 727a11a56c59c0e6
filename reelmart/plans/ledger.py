"""Persistent audit log of a job's stage attempts, by run date."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources import files

STARTED = "started"
SUCCEEDED = "succeeded"
FAILED = "failed"
STOPPED = "stopped"

_DATASETS = (
    "array<struct<name string, columns array<string>, n_rows bigint, location string>>"
)
ENTRY_SCHEMA = (
    "run_date date, entry_no int, stage string, attempt int, status string, "
    f"recorded_at timestamp, detail string, inputs {_DATASETS}, outputs {_DATASETS}"
)


@dataclass(frozen=True)
class DatasetMetadata:
    """Metadata for an input or output dataset of a stage."""

    name: str
    columns: Sequence[str]
    n_rows: int | None = None
    location: str | None = None


@dataclass(frozen=True)
class StageResult:
    """The inputs, outputs and optional detail message of a stage attempt."""

    inputs: Sequence[DatasetMetadata] = ()
    outputs: Sequence[DatasetMetadata] = ()
    detail: str | None = None


def ending_of(stage: Callable[[], StageResult]) -> tuple[StageResult, Exception | None]:
    """Run a stage and return the result to log along with the exception it raised, if any."""
    try:
        return stage(), None
    except Exception as error:
        return (
            StageResult(detail=f"{type(error).__name__}: {error}".partition("\n")[0]),
            error,
        )


@dataclass(frozen=True)
class Ledger:
    """Append-only log of stage attempts: one JSON file per entry, one directory per run date."""

    spark: SparkSession
    path: str

    def record(
        self,
        run_date: date,
        stage: str,
        status: str,
        result: StageResult = StageResult(),
    ) -> None:
        """Append an entry. Entries that follow a stage's start share its attempt number."""
        existing_paths = self._entry_paths(run_date)
        name_parts = (posixpath.basename(path).split(".") for path in existing_paths)
        statuses = [*(parts[2] for parts in name_parts if parts[1] == stage), status]
        entry = {
            "run_date": run_date.isoformat(),
            "entry_no": len(existing_paths) + 1,
            "stage": stage,
            "attempt": statuses.count(STARTED) or len(statuses),
            "status": status,
            "recorded_at": datetime.now(timezone.utc).isoformat(),
            **asdict(result),
        }
        file_name = f"{entry['entry_no']:06d}.{stage}.{status}.json"
        files.write_text_atomic(
            self.spark, f"{self.path}/{run_date}/{file_name}", json.dumps(entry)
        )

    def entries(self, run_date: date) -> list[dict]:
        """Return the entries for a run date, oldest first."""
        return [
            json.loads(files.read_text(self.spark, p))
            for p in self._entry_paths(run_date)
        ]

    def table(self) -> DataFrame:
        """Read the entries for all run dates as a DataFrame."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.json(
            paths, ENTRY_SCHEMA, recursiveFileLookup=True, pathGlobFilter="*.json"
        )

    def _entry_paths(self, run_date: date) -> list[str]:
        return list(files.glob_paths(self.spark, f"{self.path}/{run_date}/*.json"))
