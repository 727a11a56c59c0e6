"""Build the staging views and marts from silver, then run the data quality rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.catalogue import CONTENT_TYPES, ContentType, Thresholds
from reelmart.models import marts
from reelmart.models.staging import VIEW_COLUMNS, to_content_schema, build_view_query
from reelmart.operators.rows import union_all
from reelmart.plans.ledger import (
    FAILED,
    STARTED,
    SUCCEEDED,
    DatasetMetadata,
    StageResult,
    Ledger,
    ending_of,
)
from reelmart.plans.outcome import Outcome
from reelmart.plans.tables import SILVER_TABLES, overwrite_tables
from reelmart.quality.rules import SILVER_RULES, Rule, evaluate_rules
from reelmart.session import cut_lineage, run_concurrently, create_local_df
from reelmart.sources.jdbc import JdbcSchema
from reelmart.sources.warehouse import Warehouse

VIEWS = tuple(content.table for content in CONTENT_TYPES)
MARTS = (marts.RANKING_TABLE, marts.LANGUAGE_TABLE)


def mirror_silver(database: JdbcSchema, warehouse: Warehouse) -> None:
    """Copy the silver tables from an external database into the warehouse as model inputs.

    This reads the database once, in parallel ranges, instead of once per mart and rule.
    """
    source_dfs = {table: cut_lineage(database.read(table)) for table in SILVER_TABLES}
    overwrite_tables(warehouse.silver, source_dfs)


def publish_views(warehouse: Warehouse, thresholds: Thresholds = Thresholds()) -> None:
    """Create or replace the staging view for each silver table."""
    for content in CONTENT_TYPES:
        _publish_view(warehouse, content, thresholds)


def read_staged_content(warehouse: Warehouse) -> DataFrame:
    """Return the union of the published movie and series staging views."""
    return union_all(
        to_content_schema(warehouse.staging.read(c.table), c) for c in CONTENT_TYPES
    )


def build_models(
    warehouse: Warehouse,
    tables: Sequence[str] = MARTS,
    thresholds: Thresholds = Thresholds(),
) -> dict[str, int]:
    """Publish the views, rebuild the marts named in ``tables`` and return their row counts."""
    publish_views(warehouse, thresholds)
    warehouse.mart.open()
    build = partial(_build_mart, warehouse, thresholds=thresholds)
    return dict(
        zip(tables, run_concurrently(warehouse.spark, build, tables), strict=True)
    )


def get_model_ledger(warehouse: Warehouse) -> Ledger:
    """Return the ledger that logs the warehouse's model builds."""
    return Ledger(warehouse.spark, f"{warehouse.root}/builds")


def build_with_lineage(
    warehouse: Warehouse,
    run_date: date | None = None,
    thresholds: Thresholds = Thresholds(),
) -> list[DatasetMetadata]:
    """Build all models and return their output metadata. ``run_date`` defaults to today (UTC).

    Each build's start and end are logged to the ledger from :func:`get_model_ledger`. The entry
    for a successful build lists its input and output datasets, with their columns and row counts.
    """
    run_date = run_date or datetime.now(timezone.utc).date()
    silver = warehouse.silver
    staging = warehouse.staging
    mart = warehouse.mart
    ledger = get_model_ledger(warehouse)

    def run_and_record(
        builders: dict[str, Callable[[], StageResult]],
    ) -> list[DatasetMetadata]:
        for name in builders:
            ledger.record(run_date, name, STARTED)
        outcomes = run_concurrently(warehouse.spark, ending_of, list(builders.values()))
        for name, (result, error) in zip(builders, outcomes, strict=True):
            ledger.record(run_date, name, FAILED if error else SUCCEEDED, result)
        if errors := [error for _, error in outcomes if error]:
            raise errors[0]
        return [result.outputs[0] for result, _ in outcomes]

    def build_view(content: ContentType) -> StageResult:
        _publish_view(warehouse, content, thresholds)
        name = content.table
        silver_df = silver.read(name)
        view_df = staging.read(name)
        n_input, n_output = run_concurrently(
            warehouse.spark, lambda df: df.count(), [silver_df, view_df]
        )
        source = DatasetMetadata(f"silver:{name}", ["id", *VIEW_COLUMNS], n_input)
        return StageResult(
            [source], [DatasetMetadata(f"staging:{name}", view_df.columns, n_output)]
        )

    def build_table(name: str) -> StageResult:
        n_rows = _build_mart(warehouse, name, thresholds)
        columns = mart.read(name).columns
        location = mart.current_folder(name)
        return StageResult(
            views, [DatasetMetadata(f"mart:{name}", columns, n_rows, location)]
        )

    views = run_and_record(
        {content.table: partial(build_view, content) for content in CONTENT_TYPES}
    )
    return views + run_and_record({name: partial(build_table, name) for name in MARTS})


def _publish_view(
    warehouse: Warehouse, content: ContentType, thresholds: Thresholds
) -> None:
    query = build_view_query(
        content, warehouse.silver.qualified(content.table), thresholds.min_votes
    )
    warehouse.staging.publish_view(content.table, query)


def _build_mart(warehouse: Warehouse, name: str, thresholds: Thresholds) -> int:
    models = {
        marts.RANKING_TABLE: lambda df: marts.ranking(df, thresholds.min_rating),
        marts.LANGUAGE_TABLE: marts.languages,
    }
    return warehouse.mart.replace(name, models[name](read_staged_content(warehouse)))


def read_ranking(warehouse: Warehouse) -> DataFrame:
    """Read the ranking mart, sorted for display."""
    return marts.sort_ranking(warehouse.mart.read(marts.RANKING_TABLE))


def read_languages(warehouse: Warehouse) -> DataFrame:
    """Read the language mart, sorted for display."""
    return marts.sort_languages(warehouse.mart.read(marts.LANGUAGE_TABLE))


def check_silver(warehouse: Warehouse, rules: Sequence[Rule] = SILVER_RULES) -> Outcome:
    """Evaluate every rule on the silver tables. Any violation marks the result as failed."""
    return Outcome(evaluate_rules(rules, warehouse.silver.read), ~F.col("passed"))


def build_and_test(
    warehouse: Warehouse,
    rules: Sequence[Rule] = SILVER_RULES,
    thresholds: Thresholds = Thresholds(),
) -> Outcome:
    """Build all models, then test silver, and report one row per view, mart and rule.

    A failing rule marks the result as failed but leaves the marts published.
    """
    outputs = build_with_lineage(warehouse, thresholds=thresholds)
    node_kinds = dict.fromkeys(VIEWS, "view") | dict.fromkeys(MARTS, "table")
    build_results = create_local_df(
        warehouse.spark,
        [
            (*node, output.n_rows, "built")
            for node, output in zip(node_kinds.items(), outputs, strict=True)
        ],
        "node string, kind string, n_rows bigint, status string",
    )
    test_results = check_silver(warehouse, rules).report.select(
        F.concat_ws("_", "rule", "table_name", "column_name").alias("node"),
        F.lit("test").alias("kind"),
        F.col("failures").alias("n_rows"),
        F.when(F.col("passed"), "pass").otherwise("fail").alias("status"),
    )
    return Outcome(union_all([build_results, test_results]), F.col("status") == "fail")
