"""The daily pipeline: ingest feeds to bronze, load silver, build views and marts, run checks."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from reelmart.catalogue import CONTENT_TYPES, ContentType, Thresholds
from reelmart.models.staging import VIEW_COLUMNS
from reelmart.plans import modelling
from reelmart.plans.ingest import ingest
from reelmart.plans.ledger import (
    FAILED,
    STOPPED,
    SUCCEEDED,
    DatasetMetadata,
    StageResult,
    Ledger,
    ending_of,
)
from reelmart.plans.load import SilverLoad
from reelmart.plans.outcome import DataError
from reelmart.quality.rules import SILVER_RULES, Rule
from reelmart.session import run_concurrently
from reelmart.sources.bronze import Bronze
from reelmart.sources.feeds import PagedFeeds
from reelmart.sources.jdbc import JdbcSchema
from reelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOAD_STAGES = {f"load_{content.folder}": content for content in CONTENT_TYPES}

# Execution order of the stages. The two loads are independent and run concurrently.
STEPS = {"ingest": 1, **dict.fromkeys(_LOAD_STAGES, 2), "models": 3, "checks": 4}


def get_run_ledger(warehouse: Warehouse) -> Ledger:
    """Return the ledger of a warehouse's daily runs."""
    return Ledger(warehouse.spark, f"{warehouse.root}/runs")


def read_lineage_entries(warehouse: Warehouse) -> DataFrame:
    """Read the ledger entries for all of a warehouse's pipeline stages and model builds."""
    return (
        get_run_ledger(warehouse)
        .table()
        .unionByName(modelling.get_model_ledger(warehouse).table())
    )


@dataclass(frozen=True)
class DailyRun:
    """Runs all stages for a fixed ``run_date``, even if execution crosses midnight.

    A failed stage is retried up to ``retries`` times. Pages that could not be fetched are recorded
    in the ledger and fail the run only with ``require_all_pages``; a feed with no pages always
    fails it before silver is modified.

    If ``database`` is set, silver is stored there: the loads write to it, and the models are built
    from its contents after loading.
    """

    source: PagedFeeds
    store: Bronze
    warehouse: Warehouse
    run_date: date
    thresholds: Thresholds = Thresholds()
    rules: Sequence[Rule] = SILVER_RULES
    require_all_pages: bool = False
    retries: int = 1
    retry_delay_seconds: float = 300
    database: JdbcSchema | None = None

    @property
    def ledger(self) -> Ledger:
        """The ledger that records each stage attempt."""
        return get_run_ledger(self.warehouse)

    @property
    def stages(self) -> dict[str, Callable[[], StageResult]]:
        """The stages by name, in execution order."""
        loads = {
            stage: partial(self._load, content)
            for stage, content in _LOAD_STAGES.items()
        }
        return {
            "ingest": self._ingest,
            **loads,
            "models": self._model,
            "checks": self._check,
        }

    def run(self, stop_after: str | None = None, resume: bool = True) -> list[str]:
        """Run the pending stages and return their names.

        An incomplete run for this date resumes where it stopped, unless ``resume`` is false. A
        completed run restarts from the beginning. ``stop_after`` names the last stage to run.
        """
        if stop_after is not None and stop_after not in self.stages:
            raise ValueError(
                f"unknown stage {stop_after!r}; choose from {list(self.stages)}"
            )
        names = list(self.stages)
        end = names.index(stop_after) + 1 if stop_after else len(names)
        completed = self._finished() if resume else set()
        pending = [name for name in names[:end] if name not in completed]
        # Open silver up front, so that the two concurrent loads do not race to open it.
        self.warehouse.silver.open()
        for _, concurrent_stages in groupby(pending, STEPS.get):
            self._attempt(list(concurrent_stages))
        if pending and end < len(names):
            self.ledger.record(self.run_date, names[end], STOPPED)
        return pending

    def _finished(self) -> set[str]:
        """Return the stages of an incomplete run whose outputs are still valid."""
        completed: dict[str, dict] = {}

        def invalidate(stage: str) -> None:
            for name, step in STEPS.items():
                if name == stage or step > STEPS[stage]:
                    completed.pop(name, None)

        for entry in self.ledger.entries(self.run_date):
            invalidate(entry["stage"])
            if entry["status"] == SUCCEEDED:
                completed[entry["stage"]] = entry
        if len(completed) == len(STEPS):
            return set()
        for stage, content in _LOAD_STAGES.items():
            if stage in completed and completed[stage]["outputs"][0][
                "location"
            ] != self._location(content):
                invalidate(stage)
        return set(completed)

    def _attempt(self, names: list[str]) -> None:
        """Run stages concurrently, record each outcome, and retry those that failed."""
        for retries_left in range(self.retries, -1, -1):
            outcomes = run_concurrently(
                self.warehouse.spark, ending_of, [self.stages[n] for n in names]
            )
            errors: dict[str, Exception] = {}
            for name, (result, error) in zip(names, outcomes, strict=True):
                status = FAILED if error else SUCCEEDED
                self.ledger.record(self.run_date, name, status, result)
                log.info("%s: %s %s: %s", self.run_date, name, status, result.detail)
                if error:
                    errors[name] = error
            if not errors:
                return
            for error in errors.values():
                if isinstance(error, DataError) or not retries_left:
                    raise error
            names = list(errors)
            log.warning(
                "%s: retrying %s in %s s",
                self.run_date,
                names,
                self.retry_delay_seconds,
            )
            time.sleep(self.retry_delay_seconds)

    def _silver_load(self) -> SilverLoad:
        target = self.database or self.warehouse.silver
        return SilverLoad(
            self.store, target, self.run_date, self.source.feeds, self.thresholds
        )

    def _location(self, content: ContentType) -> str | None:
        if self.database:
            return f"jdbc:{self.database.schema}.{content.table}"
        return self.warehouse.silver.current_folder(content.table)

    def _bronze(
        self, folder: str, columns: Sequence[str], n_rows: int | None = None
    ) -> DatasetMetadata:
        return DatasetMetadata(
            f"bronze:{folder}", columns, n_rows, f"{self.store.root}/{folder}"
        )

    def _ingest(self) -> StageResult:
        result = ingest(self.source, self.store, self.run_date)
        if self.require_all_pages:
            result.raise_on_failure()
        counts = {row.feed_key: row for row in result.report.collect()}
        if any(row.n_pages == 0 for row in counts.values()):
            # An earlier run for this date may already have stored the missing pages.
            for content in CONTENT_TYPES:
                self._silver_load().require_pages(content)
        feeds = self.source.feeds
        return StageResult(
            inputs=[
                DatasetMetadata(f"feed:{feed.endpoint}", ["body"]) for feed in feeds
            ],
            outputs=[
                self._bronze(
                    feed.folder(self.run_date), ["body"], counts[feed.feed_key].n_pages
                )
                for feed in feeds
            ],
            detail="; ".join(
                f"{key}: {row.n_results} records, {row.n_pages} pages, {row.n_failed_pages} failed"
                for key, row in sorted(counts.items())
            ),
        )

    def _load(self, content: ContentType) -> StageResult:
        load, table = self._silver_load(), content.table
        [counts] = load.run([content])
        fields = [f"body.results.{field}" for field in content.fields.values()]
        columns = content.silver_schema.names
        location = self._location(content)
        return StageResult(
            inputs=[
                self._bronze(snapshot, fields) for snapshot in load.folders(content)
            ],
            outputs=[
                DatasetMetadata(f"silver:{table}", columns, counts.nb_lignes, location)
            ],
            detail=f"{counts.nb_lignes} rows from {counts.n_records} records",
        )

    def _model(self) -> StageResult:
        if self.database:
            modelling.mirror_silver(self.database, self.warehouse)
        models = modelling.build_with_lineage(
            self.warehouse, self.run_date, self.thresholds
        )
        return StageResult(
            inputs=[
                DatasetMetadata(f"silver:{c.table}", ["id", *VIEW_COLUMNS])
                for c in CONTENT_TYPES
            ],
            outputs=models,
            detail="; ".join(f"{model.name}: {model.n_rows} rows" for model in models),
        )

    def _check(self) -> StageResult:
        modelling.check_silver(self.warehouse, self.rules).raise_on_failure()
        checked_cols = {
            table: sorted({rule.column for rule in self.rules if rule.table == table})
            for table in sorted({rule.table for rule in self.rules})
        }
        return StageResult(
            inputs=[
                DatasetMetadata(f"silver:{table}", columns)
                for table, columns in checked_cols.items()
            ],
            detail=f"{len(self.rules)} rules passed",
        )
