"""Result and error types for reporting job failures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


class DataError(RuntimeError):
    """A non-retryable error: the job would fail again on the same data."""


@dataclass(frozen=True)
class Outcome:
    """A job's small report DataFrame and the predicate that identifies its failing rows.

    The report is available whether or not the job failed.
    """

    report: DataFrame
    failed_where: Column

    @property
    def ok(self) -> bool:
        """True if no report row matches the failure predicate."""
        return self.report.filter(self.failed_where).isEmpty()

    def raise_on_failure(self) -> None:
        """Raise a :class:`DataError` listing the failing rows, if there are any."""
        failed_rows = [
            row.asDict() for row in self.report.filter(self.failed_where).collect()
        ]
        if failed_rows:
            raise DataError(f"failed: {failed_rows}")
