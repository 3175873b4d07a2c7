"""Load fund data into a table folder and report on it."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from fundloom.operators.joins import Codes
from fundloom.plans.deliveries import load_delivery
from fundloom.plans.maintenance import compact_tables
from fundloom.plans.reload import ReloadOptions, reload_all
from fundloom.queries.catalog import REPORTS
from fundloom.schemas import INCOMING_TABLES, HISTORY_MONTHS, PAYLOADS
from fundloom.session import build_session
from fundloom.sources import jdbc
from fundloom.sources.landing import read_payloads
from fundloom.sources.snapshots import restore_snapshot, snapshot_tables
from fundloom.sources.warehouse import Warehouse, read_table
from fundloom.streaming.loads import reload_incremental

TABLES_BY_NAME = {table.name: table for table in INCOMING_TABLES}

# Parsers for `--set name=value`, keyed by the report parameter's type. Values of other types stay strings.
CONVERTERS = {
    int: int,
    float: float,
    Codes: lambda text: text.split(","),
    Sequence[str]: lambda text: text.split(","),
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in text.split(",")],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError) as error:
        print(f"fundloom: {error}", file=sys.stderr)
        return 1
    return 0


def _list_reports(args: argparse.Namespace) -> None:
    """List the reports."""
    for name, report in REPORTS.items():
        print(f"{name:28}{report.summary}")


def _run_report(args: argparse.Namespace) -> None:
    """Show a report, or save it as Parquet."""
    report_fn = REPORTS[args.name].run
    settings = _parse_report_settings(report_fn, args.set)
    result_df = report_fn(_get_or_create_session(), args.tables, **settings)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _reload(args: argparse.Namespace) -> None:
    """Load landed documents into the stored tables and show what changed."""
    spark = _get_or_create_session()
    payloads_df = (
        read_payloads(spark, args.landing)
        if args.landing
        else read_table(spark, args.tables, PAYLOADS)
    )
    reload_all(
        payloads_df, args.tables, args.run_time, _build_reload_options(args)
    ).show()


def _load_incremental(args: argparse.Namespace) -> None:
    """Load only the documents that have landed since the last catch-up."""
    reload_incremental(
        _get_or_create_session(),
        args.landing,
        args.tables,
        args.run_time,
        _build_reload_options(args),
    )


def _merge(args: argparse.Namespace) -> None:
    """Merge a Parquet delivery of flat records into one stored table."""
    table = TABLES_BY_NAME[args.table]
    incoming_df = (
        _get_or_create_session()
        .read.schema(INCOMING_TABLES[table].ddl)
        .parquet(args.records)
    )
    load_delivery(incoming_df, args.tables, table, args.run_time, args.strict)


def _snapshot(args: argparse.Namespace) -> None:
    """Back up the stored tables under a date label."""
    _print_replaced_folders(
        snapshot_tables(
            Warehouse(_get_or_create_session(), args.tables), args.folder, args.date
        )
    )


def _restore(args: argparse.Namespace) -> None:
    """Restore the stored tables from a dated backup."""
    _print_replaced_folders(
        restore_snapshot(_get_or_create_session(), args.folder, args.date, args.tables)
    )


def _publish(args: argparse.Namespace) -> None:
    """Copy the stored tables to a relational database."""
    jdbc.publish_tables(
        Warehouse(_get_or_create_session(), args.tables), args.url, args.connections
    )


def _compact(args: argparse.Namespace) -> None:
    """Rewrite each stored table with one folder per period."""
    _print_replaced_folders(compact_tables(_get_or_create_session(), args.tables))


def _print_replaced_folders(folders: Sequence[str]) -> None:
    for folder in folders:
        print(f"replaced, and safe to remove once nobody reads it: {folder}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_reload_options(args: argparse.Namespace) -> ReloadOptions:
    return ReloadOptions(
        zone=args.zone, history_months=args.history_months, strict=args.strict
    )


def _parse_report_settings(
    report_fn: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    parameters = dict(list(inspect.signature(report_fn).parameters.items())[2:])
    settings = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise ValueError(
                f"no setting {name!r}; this report has: {', '.join(parameters) or 'none'}"
            )
        settings[name] = CONVERTERS.get(parameters[name].annotation, str)(raw_value)
    return settings


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    parser = argparse.ArgumentParser(prog="fundloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument("--tables", required=True, help="the table folder")
    load_options = argparse.ArgumentParser(add_help=False, parents=[table_options])
    load_options.add_argument(
        "--run-time", type=datetime.fromisoformat, default=now, help="default: now"
    )
    load_options.add_argument(
        "--strict", action="store_true", help="change nothing if anything is rejected"
    )
    reload_options = argparse.ArgumentParser(add_help=False, parents=[load_options])
    reload_options.add_argument(
        "--zone", default="UTC", help="the time zone whose wall time is stored"
    )
    reload_options.add_argument("--history-months", type=int, default=HISTORY_MONTHS)

    add_command("list", _list_reports)
    report = add_command("report", _run_report, table_options)
    report.add_argument("name", choices=REPORTS, metavar="name")
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )
    report.add_argument("--output", help="a new folder for the whole result")
    report.add_argument("--rows", type=int, default=20, help="how many rows to show")
    add_command("reload", _reload, reload_options).add_argument(
        "--landing", help="default: the folder's payloads table"
    )
    add_command("catch-up", _load_incremental, reload_options).add_argument(
        "--landing", required=True
    )
    merge = add_command("merge", _merge, load_options)
    merge.add_argument("table", choices=TABLES_BY_NAME)
    merge.add_argument("records", help="the delivery's Parquet file or folder")
    snapshot = add_command("snapshot", _snapshot, table_options)
    snapshot.add_argument("folder", help="where the backups are kept")
    snapshot.add_argument(
        "--date", type=date.fromisoformat, default=now.date(), help="default: today"
    )
    restore = add_command("restore", _restore, table_options)
    restore.add_argument("folder", help="where the backups are kept")
    restore.add_argument("--date", type=date.fromisoformat, required=True)
    publish = add_command("publish", _publish, table_options)
    publish.add_argument("url", help="the database's JDBC address")
    publish.add_argument(
        "--connections", type=int, default=jdbc.CONNECTIONS, help="per table"
    )
    add_command("compact", _compact, table_options)
    return parser
