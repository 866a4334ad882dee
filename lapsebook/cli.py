"""Command-line interface. Commands exit with status 1 if an error-level check fails."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.accounting.journal import RevenueJournal
from lapsebook.accounting.refunds import REFUNDS, RefundAdjustment
from lapsebook.jobs.archive import PositionArchive
from lapsebook.jobs.gated import GatedBuild, build_from_csv, build_with_quarantine
from lapsebook.jobs.incremental import IncrementalBuild
from lapsebook.jobs.refresh import build_models, check_published, refresh
from lapsebook.jobs.running_curves import RunningCurves
from lapsebook.jobs.warehouse import BUILD_STATUS, Warehouse
from lapsebook.learning.forecast import ARCHIVE_TABLES
from lapsebook.plans.layers import STORED_MODELS
from lapsebook.plans.models import Models
from lapsebook.quality.checks import ERROR, PASS
from lapsebook.queries import QUERIES, QUERIES_BY_TOPIC
from lapsebook.session import build_session
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.adhoc import answer, infer_csv_sources
from lapsebook.sources.catalog import DEFAULT_NAMESPACES, Layer
from lapsebook.sources.csv_files import EXPORT_LINES, RawTables
from lapsebook.sources.schemas import SOURCES
from lapsebook.sources.stored import StoredTable
from lapsebook.sources.tables import (
    Locations,
    resolve_location,
    read_feeds,
    read_sources,
)
from lapsebook.streaming import ingest, matching, monitors
from lapsebook.streaming.job import StreamJob, started_with

TABLE_NAMES = (
    *(s.name for s in SOURCES),
    *(s.feed for s in SOURCES),
    *ARCHIVE_TABLES,
    EXPORT_LINES,
    REFUNDS,
)
STREAMS = ("stage", "bookings", "students", "estimates", "alerts", "assign", "settle")


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _settings(spark: SparkSession, args: Namespace) -> Settings:
    settings = Settings(
        cycle_days=args.cycle_days,
        commission_rate=args.commission_rate,
        min_closed_cycles=args.min_closed_cycles,
        lookback_months=args.lookback_months,
    )
    return settings.on(args.as_of) if args.as_of else settings.on_today(spark)


def _resolve_locations(args: Namespace) -> Locations:
    if not args.data and not args.source:
        raise SystemExit("say where the tables are, with --data or --source")
    default_locations = (
        {name: resolve_location(args.data, name) for name in TABLE_NAMES}
        if args.data
        else {}
    )
    return {**default_locations, **dict(args.source)}


def _models(spark: SparkSession, args: Namespace) -> Models:
    return Models.load(spark, _resolve_locations(args), _settings(spark, args))


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    namespace_overrides = {Layer(layer): name for layer, name in args.namespace}
    return Warehouse(
        spark, args.warehouse, {**DEFAULT_NAMESPACES, **namespace_overrides}
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _show_findings(results_df: DataFrame) -> int:
    findings_df = results_df.filter(F.col("status") != PASS).orderBy("status", "model")
    findings_df.show(100, truncate=False)
    return int(not findings_df.filter(F.col("status") == ERROR).isEmpty())


def run_refresh(spark: SparkSession, args: Namespace) -> int:
    """Rebuild and publish every model, then run the checks. Resumes an interrupted run."""
    job_args = (
        _create_warehouse(spark, args),
        _resolve_locations(args),
        _settings(spark, args),
    )
    if args.no_checks or args.stop_after:
        build_models(*job_args, stop_after=args.stop_after)
        return 0
    return _show_findings(refresh(*job_args))


def run_check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on the sources and the published models."""
    return _show_findings(
        check_published(_create_warehouse(spark, args), _resolve_locations(args))
    )


def run_build(spark: SparkSession, args: Namespace) -> int:
    """Build the models from tables or CSV files, gated by data quality checks."""
    warehouse = _create_warehouse(spark, args)
    settings = _settings(spark, args)
    if args.csv:
        passed = build_from_csv(warehouse, args.csv, settings)
    elif args.quarantine:
        passed = build_with_quarantine(warehouse, _resolve_locations(args), settings)
    else:
        passed = GatedBuild(warehouse, _resolve_locations(args), settings).run()
    warehouse[BUILD_STATUS].show(truncate=False)
    return int(not passed)


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into raw tables and print their locations."""
    raw_tables = RawTables(spark, args.folder)
    raw_tables.load(args.csv)
    for name, location in raw_tables.locations.items():
        print(f"{name}={location}")


def run_incremental(spark: SparkSession, args: Namespace) -> int:
    """Update the stored models from the change feeds, or run a full build with --start."""
    build = IncrementalBuild(_create_warehouse(spark, args))
    settings = _settings(spark, args)
    if args.start:
        return _show_findings(build.start(_resolve_locations(args), settings))
    return _show_findings(
        build.advance(read_feeds(spark, _resolve_locations(args)), settings)
    )


def run_refunds(spark: SparkSession, args: Namespace) -> None:
    """Publish breakage net of refunds, and the refunds that could not be applied."""
    RefundAdjustment(spark, args.folder).publish(
        _resolve_locations(args), _settings(spark, args)
    )


def run_journal(spark: SparkSession, args: Namespace) -> None:
    """Append unposted entries to the revenue journal."""
    RevenueJournal(spark, args.folder).post(_models(spark, args))


def run_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the stored table folders that no retained version references."""
    for table in args.tables:
        for folder in StoredTable(spark, table).unused_folders():
            print(folder)


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive every payment's position on the given dates, skipping dates already archived."""
    for day in PositionArchive(_models(spark, args), args.folder).backfill(
        args.dates, args.rerun
    ):
        print(f"archived {day}")


def run_curves(spark: SparkSession, args: Namespace) -> None:
    """Add newly closed cycles to stored burn curves."""
    RunningCurves(spark, args.folder).advance(_models(spark, args))


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    match args.job:
        case "stage":
            return ingest.StageLessons(spark, args.folder)
        case "bookings":
            return ingest.DailyBookings(
                spark, args.folder, _models(spark, args).students
            )
        case "students":
            return ingest.UpsertStudents(
                spark, args.folder, _models(spark, args).sources.students
            )
        case "estimates":
            # This job's cycles and curves are fixed at its first run, so reuse that reporting date.
            initial_as_of = started_with(spark, args.folder).latest().get("as_of")
            if initial_as_of and not args.as_of:
                args.as_of = date.fromisoformat(initial_as_of)
            return monitors.OpenBreakage(spark, args.folder, _models(spark, args))
        case "alerts":
            return monitors.OverbookingAlerts(spark, args.folder, _models(spark, args))
        case "assign":
            return matching.AssignLessons(spark, args.folder, _settings(spark, args))
        case _:
            return matching.SettleCycles(spark, args.folder, _settings(spark, args))


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the available inbox files, once or repeatedly with --every."""
    if args.every:
        poll_interval = spark.sql(f"SELECT INTERVAL '{args.every}'").first()[0]
        # Recreate the job on each iteration so that its reporting date rolls over at midnight.
        while True:
            _create_stream_job(spark, args).catch_up(args.inbox, args.max_files)
            sleep(poll_interval.total_seconds())
    job = _create_stream_job(spark, args)
    job.catch_up(args.inbox, args.max_files)
    _write_or_show(job.result(), args)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL query against the raw sources."""
    sources = (
        infer_csv_sources(spark, args.csv)
        if args.csv
        else read_sources(spark, _resolve_locations(args))
    )
    _write_or_show(answer(sources, args.question), args)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the built-in queries."""
    query = QUERIES[args.name]
    takes_settings = "settings" in inspect.signature(query).parameters
    query_kwargs = {"settings": _settings(spark, args)} if takes_settings else {}
    _write_or_show(query(spark, _resolve_locations(args), **query_kwargs), args)


def list_queries() -> None:
    """List the built-in queries."""
    lines = []
    for topic, queries in QUERIES_BY_TOPIC.items():
        lines.append(f"{topic}\n")
        for query in queries:
            lines.append(
                f"  {query.__name__}: {inspect.getdoc(query).splitlines()[0]}\n"
            )
    print("".join(lines), end="")


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    data, settings, warehouse, output = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    key_value_kwargs = {"type": _pair, "action": "append", "default": []}
    data.add_argument("--data", help="folder that holds <table>.parquet")
    data.add_argument(
        "--source",
        metavar="TABLE=WHERE",
        help="path or catalog table",
        **key_value_kwargs,
    )
    settings.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    settings.add_argument("--cycle-days", type=int, default=DEFAULTS.cycle_days)
    settings.add_argument(
        "--commission-rate", type=Decimal, default=DEFAULTS.commission_rate
    )
    settings.add_argument(
        "--min-closed-cycles", type=int, default=DEFAULTS.min_closed_cycles
    )
    settings.add_argument("--lookback-months", type=int, help="default: all history")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse.add_argument("--namespace", metavar="LAYER=NAME", **key_value_kwargs)
    output.add_argument("--output", help="write the result to this new Parquet folder")
    output.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    return data, settings, warehouse, output


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lapsebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    data, settings, warehouse, output = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", run_refresh, data, settings, warehouse)
    refresh_parser.add_argument("--no-checks", action="store_true")
    refresh_parser.add_argument("--stop-after", choices=STORED_MODELS)

    add_command("check", run_check, data, warehouse)

    build_mode_group = add_command(
        "build", run_build, data, settings, warehouse
    ).add_mutually_exclusive_group()
    build_mode_group.add_argument("--csv", help="load this folder of CSV exports first")
    build_mode_group.add_argument(
        "--quarantine", action="store_true", help="set key-breaking rows aside"
    )

    load_parser = add_command("load", run_load)
    load_parser.add_argument("--csv", required=True)
    load_parser.add_argument("--folder", required=True)

    incremental_parser = add_command(
        "incremental", run_incremental, data, settings, warehouse
    )
    incremental_parser.add_argument("--start", action="store_true")

    archive_parser = add_command("archive", run_archive, data, settings)
    archive_parser.add_argument("dates", nargs="+", type=date.fromisoformat)
    archive_parser.add_argument("--folder", required=True)
    archive_parser.add_argument(
        "--rerun", action="store_true", help="replace finished dates too"
    )

    for name, handler in {
        "curves": run_curves,
        "refunds": run_refunds,
        "journal": run_journal,
    }.items():
        add_command(name, handler, data, settings).add_argument(
            "--folder", required=True
        )

    add_command("unused", run_unused).add_argument(
        "tables", nargs="+", help="folders of stored tables"
    )

    stream_parser = add_command("stream", run_stream, data, settings, output)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder per input table"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="folder of the tables and the checkpoint"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '10 minutes'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="files per batch and input"
    )

    sql_parser = add_command("sql", run_sql, data, output)
    sql_parser.add_argument("question")
    sql_parser.add_argument(
        "--csv", help="read this folder of CSV exports, with inferred types"
    )

    query_parser = add_command("query", run_query, data, settings, output)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")

    add_command("list", list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.run is list_queries:
        list_queries()
        return 0
    return args.run(build_session(), args) or 0
