"""Refresh, stream into and query a data warehouse of cancer waiting times."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelane.clock import RunClock
from carelane.ingest import loads
from carelane.ingest.rules import ALL_FEEDS
from carelane.jobs.backfill import backfill
from carelane.jobs.refresh import last_clock, last_refresh_clock, rebuild, refresh
from carelane.jobs.registration import register
from carelane.plans.catalog import publish_models
from carelane.queries import QUERIES
from carelane.session import build_session
from carelane.sources.drop_folders import DropFolders
from carelane.sources.tables import Tables, publish
from carelane.sources.warehouse import Warehouse
from carelane.streaming import clinics, machines, treatment_watch
from carelane.streaming.extracts import ExtractIngest

log = logging.getLogger(__name__)

# Maps each live table to the function that starts its stream, followed by its input tables.
_LIVE_TABLES = {
    "attendance": (clinics.follow_attendance, "oncology_clinic"),
    "capacity": (machines.follow_capacity, "machine_appointments"),
    "courses": (machines.follow_courses, "machine_appointments"),
    "waits": (treatment_watch.follow_waits, "rt_referral", "rt_treat"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carelane").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except loads.LoadError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    path_args, clock_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    path_args.add_argument(
        "--input", required=True, help="folder of <table>.parquet inputs"
    )
    path_args.add_argument(
        "--warehouse", required=True, help="folder for the stored tables"
    )
    path_args.add_argument(
        "--drop-dir", help="take the raw files from <drop-dir>/<feed>/"
    )
    path_args.add_argument(
        "--feed-dir",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "FOLDER"),
        help="take one feed's raw files from a folder of any name",
    )
    clock_args.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now"
    )
    clock_args.add_argument(
        "--today", type=date.fromisoformat, help="default: the run time's day"
    )
    output_args.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )

    parser = argparse.ArgumentParser(prog="carelane", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, path_args, clock_args).add_argument(
        "--resume",
        action="store_true",
        help="finish the last refresh instead of starting one",
    )
    add_command("rebuild", _rebuild, path_args, clock_args)
    backfill_parser = add_command("backfill", _backfill, path_args)
    for arg_name in ("first_day", "last_day"):
        backfill_parser.add_argument(arg_name, type=date.fromisoformat)
    add_command("register", _register, path_args, clock_args).add_argument("namespace")
    add_command("load", _load, path_args, clock_args).add_argument(
        "feed", choices=[*ALL_FEEDS, "workbooks"]
    )
    add_command("seed-ranges", _seed_ranges, path_args)
    follow_parser = add_command("follow", _run_stream, path_args)
    follow_parser.add_argument(
        "stream", choices=["extracts", "workbooks", *_LIVE_TABLES]
    )
    follow_parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )
    mode_group = follow_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running at this interval; manifests seal extracts"
    )
    mode_group.add_argument(
        "--close", action="store_true", help="all extract files have arrived"
    )
    query_parser = add_command("query", _query, clock_args, output_args)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("folder", help="an input folder or a built warehouse")
    sql_parser = add_command("sql", _sql, output_args)
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")
    add_command("unused", _list_unused_folders).add_argument("warehouse")
    return parser


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all feeds, then rebuild the warehouse."""
    inputs, warehouse = _open_storage(spark, options)
    resume_clock = last_refresh_clock(warehouse) if options.resume else None
    refresh(inputs, warehouse, _resolve_clock(options, resume_clock))


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the warehouse from the current staging tables."""
    rebuild(*_open_storage(spark, options), _resolve_clock(options))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a refresh as of each missed day, keeping dated snapshots of the fact tables."""
    backfill(*_open_storage(spark, options), options.first_day, options.last_day)


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the warehouse tables and models as persistent objects in the session catalog."""
    inputs, warehouse = _open_storage(spark, options)
    register(
        inputs,
        warehouse,
        _resolve_clock(options, last_clock(warehouse)),
        options.namespace,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the latest files of one feed into staging."""
    inputs, warehouse = _open_storage(spark, options)
    with warehouse.change() as transaction:
        tables = inputs.over(transaction.base)
        if options.feed == "workbooks":
            loads.load_newest_workbooks(transaction, tables, _resolve_clock(options))
        elif error := loads.load_newest(
            transaction, tables, options.feed, _resolve_clock(options)
        ).problem:
            raise loads.LoadError(error)


def _seed_ranges(spark: SparkSession, options: argparse.Namespace) -> None:
    """Seed the warehouse lookup table with the standard ICD-10 diagnosis ranges."""
    QUERIES["dim_icd10_seed"](spark, options.input, options.warehouse)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query that keeps warehouse tables up to date."""
    inputs, warehouse = _open_storage(spark, options)
    read_stream = partial(inputs.stream, files_per_batch=options.files_per_batch)
    if options.stream in _LIVE_TABLES:
        start_query, *table_names = _LIVE_TABLES[options.stream]
        start_query(
            *map(read_stream, table_names), warehouse, options.every
        ).awaitTermination()
    elif options.stream == "workbooks":
        files = read_stream("clinic_workbooks")
        clinics.start_workbook_stream(
            files, inputs, warehouse, options.every
        ).awaitTermination()
    else:
        ingest = ExtractIngest(inputs, warehouse)
        ingest.follow(read_stream("extract_files"), options.every).awaitTermination()
        if options.close:
            ingest.close_delivery()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query."""
    query, kwargs = QUERIES[options.name], {}
    if "clock" in inspect.signature(query).parameters:
        kwargs["clock"] = _resolve_clock(
            options, last_clock(Warehouse(spark, options.folder))
        )
    _write_or_show(query(spark, options.folder, **kwargs), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables and models."""
    tables = Tables.open(spark, options.warehouse)
    for name in tables.stored.tables:
        publish(name, tables[name])
    if clock := last_clock(Warehouse(spark, options.warehouse)):
        publish_models(tables, clock)
    _write_or_show(spark.sql(options.statement), options)


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the warehouse folders that no current table references."""
    for folder in Warehouse(spark, options.warehouse).unused_folders():
        print(folder)


def _open_storage(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Tables, Warehouse]:
    drop_folders = None
    if options.drop_dir or options.feed_dir:
        drop_folders = DropFolders(options.drop_dir, dict(options.feed_dir))
    return Tables(spark, options.input, drop_folders), Warehouse(
        spark, options.warehouse
    )


def _resolve_clock(
    options: argparse.Namespace, stored_clock: RunClock | None = None
) -> RunClock:
    if stored_clock and not (options.run_time or options.today):
        return stored_clock
    run_time = options.run_time or datetime.now().replace(microsecond=0)
    return RunClock(options.today or run_time.date(), run_time)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)
