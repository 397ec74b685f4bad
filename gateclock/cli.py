"""Command-line interface."""

import argparse
import datetime
import itertools
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gateclock.errors import GateclockError, StorageError
from gateclock.jobs import audit, dashboard, incremental, quarantine
from gateclock.operators.search import run_search
from gateclock.plans.catalog import all_plans
from gateclock.session import build_session
from gateclock.sources.csv import load_all_columns, load_flights
from gateclock.sources.store import Store
from gateclock.streaming import ingest

_TEXT_CRITERIA = ("origin", "dest", "airline", "flight_number")

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _get_search_criteria(args: argparse.Namespace) -> dict:
    return {name: getattr(args, name) for name in ("day", *_TEXT_CRITERIA)}


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute every dashboard panel from a folder of CSV files, and show matching flights if criteria are given."""
    flight_dashboard = dashboard.Dashboard(spark, args.folder, args.airports)
    criteria = _get_search_criteria(args)
    if any(criteria.values()):
        flight_dashboard.search(**criteria).show(args.rows, truncate=False)
    return flight_dashboard.panels(**criteria)


def _convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load all columns from a folder of CSV files, inferring their types."""
    return load_all_columns(spark, args.folder, cache=False)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search the flights in a folder of CSV files."""
    result = run_search(load_flights(spark, args.folder), **_get_search_criteria(args))
    print(result.message)
    return result.preview


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the files of a folder against the declared schema."""
    return audit.audit_folder(spark, args.folder)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load new files from a folder into a store, and show the ledger."""
    store = Store(spark, args.store)
    print(f"New files: {incremental.load_new_files(args.folder, store)}")
    return store.read(incremental.LEDGER)


def _load_strict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder into a store, quarantining and showing the measures that cannot be parsed."""
    return quarantine.load_folder_strict(args.folder, Store(spark, args.store))


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream the files that arrive in a folder into a store, and show its daily totals."""
    store = Store(spark, args.store)
    ingest.ingest_folder(args.folder, store, args.every).awaitTermination()
    return ingest.daily_totals(store)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    plan = all_plans()[args.query]
    if plan.takes_store:
        return plan.run(spark, args.folder, args.store)
    if args.store:
        raise StorageError(
            f"{args.query} takes no store. Use --out to keep its result."
        )
    return plan.run(spark, args.folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gateclock", description="Flight punctuality analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("folder")
        subparser.add_argument(
            "--out",
            help="write the result to this new Parquet folder instead of printing it",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=100,
            help="how many rows to print (default: 100)",
        )
        return subparser

    run_parser = add_command("run", _run_query)
    run_parser.add_argument(
        "query",
        choices=all_plans(),
        metavar="query",
        help="a name from `gateclock list`",
    )
    run_parser.add_argument(
        "--store",
        help="keep the query's stored tables in this folder, and resume from them",
    )
    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument(
        "--airports",
        help="CSV file of IATA_CODE, LATITUDE and LONGITUDE; without it there is no map",
    )
    for subparser in (dashboard_parser, add_command("search", _search)):
        subparser.add_argument(
            "--day", type=datetime.date.fromisoformat, help="yyyy-mm-dd"
        )
        for name in _TEXT_CRITERIA:
            subparser.add_argument("--" + name.replace("_", "-"))
    add_command("audit", _audit)
    add_command("convert", _convert)
    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument(
        "--every", help='keep watching at an interval such as "1 minute"'
    )
    for subparser in (
        add_command("load", _load),
        add_command("load-strictly", _load_strict),
        watch_parser,
    ):
        subparser.add_argument(
            "--store",
            required=True,
            help="the folder in which this job keeps its tables",
        )
    return parser


def _print_plans() -> None:
    for topic, plans in itertools.groupby(
        all_plans().items(), key=lambda item: item[1].topic
    ):
        print(topic)
        for name, plan in plans:
            print(f"  {name:<30}{plan.purpose}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Builds a session if `spark` is not provided."""
    args = _parser().parse_args(argv)
    if args.command is None:
        _print_plans()
        return 0
    try:
        result = args.command(spark or build_session(), args)
    except GateclockError as error:
        print(error, file=sys.stderr)
        return 1
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0
