"""Run the catalogue jobs. The exit status is 1 if a job finds the data at fault."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalogue import (
    FEEDS,
    LOCALE,
    MIN_RATING,
    MIN_VOTES,
    RETENTION_DAYS,
    Thresholds,
)
from reelmart.named_queries import discover_queries
from reelmart.plans import modelling, tables
from reelmart.plans.backfill import SilverHistory
from reelmart.plans.daily import DailyRun, read_lineage_entries
from reelmart.plans.dictionary import build_data_dictionary
from reelmart.plans.housekeeping import Expiry, RetentionPolicy, compact_pages
from reelmart.plans.ingest import ingest
from reelmart.plans.lineage import build_run_events, find_upstream_datasets
from reelmart.plans.load import SilverLoad
from reelmart.plans.outcome import DataError, Outcome
from reelmart.plans.repair import SilverRepair
from reelmart.plans.restatement import RestatedHistory
from reelmart.plans.upsert import count_actions, upsert_silver
from reelmart.quality.rules import SILVER_RULES
from reelmart.session import build_session, create_local_df
from reelmart.sources.archive import PageArchive
from reelmart.sources.bronze import Bronze, BronzeStore
from reelmart.sources.capture import Capture
from reelmart.sources.feeds import PagedFeeds
from reelmart.sources.jdbc import WAREHOUSE_COLUMN_TYPES, JdbcSchema
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.intake import PageFollower
from reelmart.streaming.job import StreamJob
from reelmart.streaming.wiring import STREAM_JOBS

log = logging.getLogger("reelmart")

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | Outcome]

# Credentials come from the environment, so that they show in no command line.
_JDBC_ENV_VARS = {"user": "REELMART_JDBC_USER", "password": "REELMART_JDBC_PASSWORD"}


def _get_bronze_store(spark: SparkSession, args: Arguments) -> BronzeStore:
    return BronzeStore(spark, args.bronze or f"{args.root}/bronze")


def _get_archive(spark: SparkSession, args: Arguments) -> PageArchive:
    return PageArchive(spark, f"{args.root}/archive")


def _bronze(spark: SparkSession, args: Arguments) -> Bronze:
    return _get_archive(spark, args) if args.packed else _get_bronze_store(spark, args)


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, f"{args.root}/warehouse", args.prefix)


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = _get_warehouse(spark, args)
    warehouse.mart.open()
    # Without a lasting metastore, the views are gone in a new process.
    if not spark.catalog.tableExists(warehouse.staging.qualified(modelling.VIEWS[0])):
        modelling.publish_views(warehouse, _get_thresholds(args))
    return warehouse


def _source(spark: SparkSession, args: Arguments) -> PagedFeeds:
    return PagedFeeds(spark, args.source, FEEDS, args.locale, args.max_pages)


def _get_thresholds(args: Arguments) -> Thresholds:
    return Thresholds(args.min_votes, args.min_rating)


def _get_jdbc_schema(spark: SparkSession, args: Arguments) -> JdbcSchema:
    login = {
        key: os.environ[name]
        for key, name in _JDBC_ENV_VARS.items()
        if name in os.environ
    }
    properties = dict(setting.split("=", 1) for setting in args.jdbc_property) | login
    column_types = WAREHOUSE_COLUMN_TYPES if args.jdbc_varchar else {}
    return JdbcSchema(spark, args.jdbc_url, args.jdbc_schema, properties, column_types)


def _run_streaming_job(job: StreamJob, args: Arguments) -> DataFrame:
    if not args.every:
        return job.catch_up()
    job.start(processingTime=args.every).awaitTermination()
    return job.result()


def _setup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Drop the silver tables and create them anew, empty."""
    silver = _get_warehouse(spark, args).silver
    tables.create_tables(silver)
    return tables.row_counts(silver, tables.SILVER_TABLES)


def _ingest(spark: SparkSession, args: Arguments) -> Outcome:
    """Store the day's pages of all feeds in bronze."""
    return ingest(_source(spark, args), _bronze(spark, args), args.date)


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace both silver tables by the day's bronze pages."""
    target = (
        _get_jdbc_schema(spark, args)
        if args.jdbc_url
        else _get_warehouse(spark, args).silver
    )
    load = SilverLoad(
        _bronze(spark, args), target, args.date, thresholds=_get_thresholds(args)
    )
    return load.report(load.run())


def _models(spark: SparkSession, args: Arguments) -> Outcome:
    """Publish the staging views, rebuild the marts and test silver."""
    warehouse = _get_warehouse(spark, args)
    if args.jdbc_url:
        modelling.mirror_silver(_get_jdbc_schema(spark, args), warehouse)
    return modelling.build_and_test(warehouse, thresholds=_get_thresholds(args))


def _repair(spark: SparkSession, args: Arguments) -> Outcome:
    """Leave one row per title in silver, quarantine the others, rebuild the marts and check."""
    return SilverRepair(_get_warehouse(spark, args), _get_thresholds(args)).run()


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Do the whole daily run, or take up an unfinished one."""
    run = DailyRun(
        _source(spark, args),
        _bronze(spark, args),
        _get_warehouse(spark, args),
        args.date,
        _get_thresholds(args),
        require_all_pages=args.require_all_pages,
        database=_get_jdbc_schema(spark, args) if args.jdbc_url else None,
    )
    run.run(args.stop_after, resume=not args.from_start)
    entries = run.ledger.table()
    of_day = entries.filter(entries.run_date == args.date).orderBy("entry_no")
    return of_day.select("stage", "attempt", "status", "detail")


def _check(spark: SparkSession, args: Arguments) -> Outcome:
    """Evaluate quality rules on silver: the six declared ones, or those given."""
    return modelling.check_silver(
        _get_warehouse(spark, args), args.rule or SILVER_RULES
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement on the schemas silver, staging and mart."""
    _open_warehouse(spark, args)
    return spark.sql(args.statement)


def _dictionary(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the columns of all tables and views, with their descriptions and rules."""
    return build_data_dictionary(_open_warehouse(spark, args))


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace both marts in an outside database, for tools that cannot read Parquet."""
    mart = _get_warehouse(spark, args).mart
    database = _get_jdbc_schema(spark, args)
    counts = [
        (table, database.replace(table, mart.read(table))) for table in modelling.MARTS
    ]
    return create_local_df(spark, counts, "table_name string, nb_lignes bigint")


def _upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a capture's records into silver instead of replacing it."""
    records = Capture(spark, args.data).records()
    return count_actions(
        upsert_silver(
            _get_warehouse(spark, args).silver, records, _get_thresholds(args)
        )
    )


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean a capture's past days into the silver history."""
    history = SilverHistory(spark, f"{args.root}/history", _get_thresholds(args))
    records = Capture(spark, args.data).records()
    days = history.backfill(records, args.first_day, args.last_day, redo=args.redo)
    return create_local_df(spark, [[day] for day in days], "cleaned date")


def _restate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a capture's new days, restate those with late records, and list all corrections."""
    history = RestatedHistory(spark, f"{args.root}/restated", _get_thresholds(args))
    records = Capture(spark, args.data).records()
    history.publish(records)
    history.restate(records)
    return history.corrections()


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Pack the day's page files into the archive."""
    archive = _get_archive(spark, args)
    compact_pages(
        _get_bronze_store(spark, args).read_objects(
            [feed.folder(args.date) for feed in FEEDS]
        ),
        archive,
    )
    return archive.read_days([args.date]).groupBy("content_type", "feed").count()


def _restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Put the day's pages back as files, from the archive."""
    store = _get_bronze_store(spark, args)
    folders = [feed.folder(args.date) for feed in FEEDS]
    store.restore(_get_archive(spark, args).read_days([args.date]), folders)
    counts = store.snapshot(folders).n_pages.items()
    return create_local_df(spark, counts, "folder string, n_pages bigint")


def _expired(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the raw objects that have expired. Nothing is deleted."""
    folder = args.under.strip("/")
    objects = _get_bronze_store(spark, args).read_objects([folder])
    return getattr(
        RetentionPolicy(args.date, f"{folder}/", args.days).apply(objects), args.show
    )


def _superseded(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the warehouse's folders that no table reads any more. Nothing is deleted."""
    warehouse = _get_warehouse(spark, args)
    folders = [
        *warehouse.silver.superseded_folders(),
        *warehouse.mart.superseded_folders(),
    ]
    return create_local_df(spark, [[folder] for folder in folders], "folder string")


def _lineage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give the lineage events of all recorded runs and model builds."""
    warehouse = _get_warehouse(spark, args)
    if args.upstream:
        return find_upstream_datasets(modelling.get_model_ledger(warehouse).table())
    return build_run_events(read_lineage_entries(warehouse).orderBy("recorded_at"))


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a streaming job's tables up to date with a growing capture, or keep them so."""
    job = STREAM_JOBS[args.job](
        Capture(spark, args.data), f"{args.root}/streams/{args.job}"
    )
    return _run_streaming_job(job, args)


def _follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append the records of new bronze page files to a flat table, or keep doing so."""
    follower = PageFollower(
        _get_bronze_store(spark, args), f"{args.root}/streams/page_files"
    )
    return _run_streaming_job(follower, args)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a capture."""
    query = discover_queries()[args.name]
    dated = args.date and "run_date" in inspect.signature(query).parameters
    return query(spark, args.data, **({"run_date": args.date} if dated else {}))


def _build_parser() -> argparse.ArgumentParser:
    def options() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    common = options()
    common.add_argument("--output", help="write the result to this new Parquet folder")
    stores = options()
    stores.add_argument(
        "--root", required=True, help="the folder that holds all stores"
    )
    stores.add_argument(
        "--bronze", help="an existing bronze store (default: ROOT/bronze)"
    )
    stores.add_argument(
        "--prefix", default="", help="put before the catalog's schema names"
    )
    layout = options()
    layout.add_argument(
        "--packed", action="store_true", help="use the archive, not page files"
    )
    day = options()
    today = datetime.now(timezone.utc).date()
    day.add_argument(
        "--date", type=date.fromisoformat, default=today, help="default: today, UTC"
    )
    feeds = options()
    feeds.add_argument(
        "--source", required=True, help="a URL template or a response log"
    )
    feeds.add_argument("--locale", default=LOCALE)
    feeds.add_argument("--max-pages", type=int, help="pages per feed (default: all)")
    rules = options()
    rules.add_argument("--min-votes", type=int, default=MIN_VOTES)
    rules.add_argument("--min-rating", type=float, default=MIN_RATING)
    capture = options()
    capture.add_argument("--data", required=True, help="the folder of a capture")
    trigger = options()
    trigger.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    database = options()
    database.add_argument("--jdbc-schema", default="staging")
    database.add_argument(
        "--jdbc-property", action="append", default=[], metavar="KEY=VALUE"
    )
    database.add_argument(
        "--jdbc-varchar", action="store_true", help="declare text column widths"
    )

    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="Show the named queries.").set_defaults(
        command=None
    )

    def add(
        command: Command, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        sub = commands.add_parser(
            name, help=text, description=text, parents=[*groups, common]
        )
        sub.set_defaults(command=command)
        return sub

    refresh = add(_refresh, stores, layout, day, feeds, rules)
    refresh.add_argument("--stop-after", metavar="STAGE")
    refresh.add_argument(
        "--from-start", action="store_true", help="repeat finished stages"
    )
    refresh.add_argument("--require-all-pages", action="store_true")
    refresh.add_argument("--jdbc-url", help="keep silver in this database")
    add(_setup, stores)
    add(_ingest, stores, layout, day, feeds)
    load = add(_load, stores, layout, day, rules, database)
    load.add_argument(
        "--jdbc-url", help="load into this database instead of the warehouse"
    )
    models = add(_models, stores, rules, database)
    models.add_argument("--jdbc-url", help="take silver from this database")
    add(_repair, stores, rules)
    add(_dictionary, stores, rules)
    rule = {
        "metavar": ("TABLE", "COLUMN", "KIND"),
        "help": "KIND is not_null or unique",
    }
    add(_check, stores).add_argument("--rule", nargs=3, action="append", **rule)
    add(_sql, stores, rules).add_argument("statement")
    add(_export, stores, database).add_argument("--jdbc-url", required=True)
    add(_upsert, stores, capture, rules)
    backfill = add(_backfill, stores, capture, rules)
    backfill.add_argument("--first-day", type=date.fromisoformat)
    backfill.add_argument("--last-day", type=date.fromisoformat)
    backfill.add_argument(
        "--redo", action="store_true", help="replace finished days too"
    )
    add(_restate, stores, capture, rules)
    add(_compact, stores, day)
    add(_restore, stores, day)
    expired = add(_expired, stores, day)
    expired.add_argument("--days", type=int, default=RETENTION_DAYS)
    expired.add_argument(
        "--under", default="raw", help="the folder whose objects expire"
    )
    expired.add_argument("--show", choices=Expiry._fields, default="expired_keys")
    add(_superseded, stores)
    lineage = add(_lineage, stores)
    lineage.add_argument(
        "--upstream", action="store_true", help="list what each model depends on"
    )
    add(_stream, stores, capture, trigger).add_argument("job", choices=STREAM_JOBS)
    add(_follow, stores, trigger)
    query = add(_query, capture)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--date", type=date.fromisoformat, help="for queries about one run"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, show or write its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.command(spark or build_session(), args)
        report = result.report if isinstance(result, Outcome) else result
        if args.output:
            report.write.parquet(args.output)
        else:
            report.show(50, truncate=100)
        if isinstance(result, Outcome):
            result.raise_on_failure()
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0
