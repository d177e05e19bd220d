"""Command-line interface. See ``python -m shipstop --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from shipstop import jobs
from shipstop.date_window import DateWindow, to_day
from shipstop.functions.statuses import CANCELLED_STATUSES
from shipstop.plans.lines import SelectionRules
from shipstop.plans.reconciliation.backfill import run_backfill
from shipstop.plans.reconciliation.job import UnreadableTimeError, run_reconciliation
from shipstop.plans.reconciliation.register import build_published_register
from shipstop.plans.reports.shop import extract_shop
from shipstop.session import build_session
from shipstop.sinks.csv_files import SingleFileLimitError
from shipstop.sinks.destination import Destination
from shipstop.sources.csv_files import read_report_files
from shipstop.sources.databases import Databases, UnknownDatabaseError
from shipstop.sources.tables import Tables

# Parsers for ``--set`` values, keyed by parameter type.
_OPTION_PARSERS = {str: str, int: int, bool: json.loads, date: to_day}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its results to stdout as JSON Lines."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shipstop").setLevel(logging.INFO)
    try:
        options.command(options)
    except (UnreadableTimeError, UnknownDatabaseError, SingleFileLimitError) as error:
        raise SystemExit(f"shipstop: {error}") from error


def _reconcile(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    window = DateWindow(options.start, options.end)
    rules = SelectionRules(
        statuses=tuple(options.status or CANCELLED_STATUSES),
        lenient_status=options.lenient_status,
        whole_end_day=options.whole_end_day,
        created_from=options.created_from,
    )
    tables = Tables(spark, options.tables)
    if options.report_files:
        report = read_report_files(spark, options.report_files)
    else:
        report = tables.report
    if options.database:
        databases = Databases.from_environment(spark)
        orders, items = extract_shop(databases, options.database, window, rules)
    else:
        orders, items = tables.orders, tables.items
    destination = Destination(spark, options.destination, options.single_file)
    summary = run_reconciliation(
        report, orders, items, window, destination, rules, options.strict
    )
    print(summary.to_json())


def _backfill(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    tables = Tables(spark, options.tables)
    destination = Destination(spark, options.destination)
    for summary in sorted(run_backfill(tables, destination, options.resume)):
        print(summary.to_json())


def _register(options: argparse.Namespace) -> None:
    register = build_published_register(_create_session(options), options.destination)
    totals = register.selectExpr(
        "count(*) AS lines", "count_if(surplus > 0) AS reported_twice"
    )
    print(json.dumps(totals.first().asDict()))


def _run_job(options: argparse.Namespace) -> None:
    job = getattr(jobs, options.job)
    try:
        job_kwargs = _parse_job_arguments(get_type_hints(job), options)
    except ValueError as error:
        raise SystemExit(f"shipstop: {options.job}: {error}") from error

    spark = _create_session(options)
    destination = Destination(spark, options.destination)
    destination.store(job(spark, options.tables, **job_kwargs), "results", options.job)
    print(
        json.dumps(
            {"job": options.job, "result": destination.path("results", options.job)}
        )
    )


def _parse_job_arguments(
    param_types: Mapping[str, type], options: argparse.Namespace
) -> dict[str, object]:
    """Convert CLI options to keyword arguments for a job with the given ``param_types``."""
    job_kwargs: dict[str, object] = {}
    if "destination" in param_types:
        job_kwargs["destination"] = options.destination
    if options.window and "window" in param_types:
        job_kwargs["window"] = DateWindow(*options.window)
    elif options.window and "start" in param_types:
        job_kwargs["start"], job_kwargs["end"] = options.window
    elif options.window:
        raise ValueError("takes no window")

    for setting in options.set:
        name, _, text = setting.partition("=")
        param_type = param_types.get(name)
        parse_value = _OPTION_PARSERS.get(
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        if parse_value is None:
            raise ValueError(f"has no simple parameter {name!r}")
        job_kwargs[name] = parse_value(text)
    return job_kwargs


def _list_jobs(_options: argparse.Namespace) -> None:
    for name in jobs.__all__:
        print(f"{name:29} {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session({"spark.ui.enabled": str(options.spark_ui).lower()})


def _parse_date_arg(text: str) -> date:
    try:
        return to_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--tables", default=".", metavar="URI", help="folder of the input tables"
    )
    common_parser.add_argument(
        "--destination", required=True, metavar="URI", help="where to publish"
    )
    common_parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )

    parser = argparse.ArgumentParser(prog="shipstop")
    subparsers = parser.add_subparsers(required=True)

    reconcile_parser = subparsers.add_parser(
        "reconcile", parents=[common_parser], help="publish one window"
    )
    reconcile_parser.set_defaults(command=_reconcile)
    reconcile_parser.add_argument(
        "start", type=_parse_date_arg, help="first day, as yyyy-M-d"
    )
    reconcile_parser.add_argument(
        "end", type=_parse_date_arg, help="last day, as yyyy-M-d"
    )
    reconcile_parser.add_argument(
        "--report-files", metavar="URI", help="read the report from these CSV files"
    )
    reconcile_parser.add_argument(
        "--database", metavar="NAME", help="read the shop from this database"
    )
    reconcile_parser.add_argument(
        "--single-file", action="store_true", help="write one part, or fail"
    )
    reconcile_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable due time"
    )
    reconcile_parser.add_argument(
        "--status", action="append", help="a status to select; may be repeated"
    )
    reconcile_parser.add_argument(
        "--lenient-status", action="store_true", help="ignore case and end spaces"
    )
    reconcile_parser.add_argument(
        "--whole-end-day", action="store_true", help="include all of the last day"
    )
    reconcile_parser.add_argument(
        "--created-from",
        type=_parse_date_arg,
        metavar="DAY",
        help="include older orders",
    )

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[common_parser], help="publish all requested windows"
    )
    backfill_parser.set_defaults(command=_backfill)
    backfill_parser.add_argument(
        "--resume", action="store_true", help="leave finished windows untouched"
    )

    subparsers.add_parser(
        "register", parents=[common_parser], help="consolidate all published windows"
    ).set_defaults(command=_register)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run any job and store its result"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", choices=jobs.__all__, metavar="JOB", help="a name listed by 'jobs'"
    )
    run_parser.add_argument(
        "--window", nargs=2, type=_parse_date_arg, metavar=("START", "END")
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
