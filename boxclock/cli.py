"""CLI for loading a warehouse, streaming an event feed, publishing marts and running reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from boxclock.functions.dates import utc_now
from boxclock.layers.catalog import Layers
from boxclock.models import queries as model_queries
from boxclock.plans import drills
from boxclock.plans.checks import QualityGateError, run_checks
from boxclock.plans.compaction import TARGET_FILE_BYTES, compact
from boxclock.plans.dimensions import load_dimensions
from boxclock.plans.facts import (
    LiveWarehouseError,
    apply_corrections,
    load_charges,
    repair_facts,
)
from boxclock.plans.intake import load_event_files, load_reference_files
from boxclock.plans.ledger import enable_ledger
from boxclock.plans.marts import ControlTotalError, publish_marts
from boxclock.plans.runs import reset, run_daily, run_transform
from boxclock.plans.staging import load_reference_data
from boxclock.quality import queries as quality_queries
from boxclock.quality.status import get_latest_status
from boxclock.reports import queries as report_queries
from boxclock.session import build_session
from boxclock.sources.raw import attach_raw_folder, get_raw_layer
from boxclock.sources.warehouse import Warehouse
from boxclock.streaming.feed import EventFeed
from boxclock.streaming.live_tables import LIVE_TABLES

logger = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (report_queries, quality_queries, model_queries, drills)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "path" in inspect.signature(function).parameters
}

_PARSERS = {
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "int": int,
    "str": str,
}


def _build_layers(warehouse: Warehouse) -> Layers:
    return Layers(get_raw_layer(warehouse), warehouse)


def _daily(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest new CSV files and run the full pipeline through to charges."""
    print(run_daily(warehouse, options.events, options.reference, options.last_day))


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest event files for a date range, skipping those already loaded."""
    result = load_event_files(
        warehouse, options.events, options.first_day, options.last_day
    )
    print(
        f"{len(result.loaded_files)} file(s) loaded, {len(result.missing_days)} day(s) without a file"
    )


def _transform(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Transform ingested raw data through every layer to charges."""
    if options.raw:
        attach_raw_folder(warehouse, options.raw)
    print(run_transform(warehouse))


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the data quality checks on the current warehouse state."""
    print(
        run_checks(
            warehouse,
            _build_layers(warehouse),
            gate=not options.no_gate,
            as_of=options.as_of,
        )
    )


def _price(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the charges, with an optional as-of date for open charge periods."""
    load_charges(warehouse, _build_layers(warehouse), options.as_of)


def _correct(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Apply re-sent events to the fact table as corrections."""
    apply_corrections(warehouse, _build_layers(warehouse))


def _repair(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Update facts whose container, port, customer or vessel dimension row arrived late."""
    result = repair_facts(warehouse, _build_layers(warehouse))
    print(f"{result.rows_read} fact(s) examined, {result.rows_inserted} repaired")


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact the small files in every table."""
    for stats in compact(warehouse, options.target_bytes):
        print(
            f"{stats.table_name}: {stats.rows_after} row(s), {stats.files_before} -> {stats.files_after} file(s)"
        )


def _ledger(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Enable the ledger, which records changes to charges in subsequent runs."""
    enable_ledger(warehouse)


def _status(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Show the latest check results, the latest run status and the as-of date of the charges."""
    get_latest_status(warehouse).show(truncate=False)


def _publish(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Overwrite the four report marts."""
    publish_marts(warehouse, _build_layers(warehouse))


def _reset(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Truncate every layer and clear the load state for a full refresh."""
    reset(warehouse)


def _unused(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List the folders and files that are no longer referenced by any table."""
    print(*warehouse.unused_paths(), sep="\n")


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stream Parquet event files from a folder into the live tables."""
    layers = _build_layers(warehouse)
    load_reference_files(warehouse, options.reference)
    load_reference_data(warehouse, layers.raw)
    load_dimensions(warehouse, layers)
    tables = [LIVE_TABLES[name] for name in options.tables]
    feed = EventFeed(
        warehouse, layers, options.feed, tables, options.per_delivery, options.max_bytes
    )
    feed.start(options.every).awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    report = REPORTS[options.name]
    parameters = _get_report_parameters(report)
    kwargs = {"now": utc_now()} if "now" in parameters else {}
    kwargs.update(_parse_report_parameter(report, setting) for setting in options.set)
    if missing := [
        name
        for name, parameter in parameters.items()
        if _is_date_parameter(parameter) and name not in kwargs
    ]:
        raise SystemExit(f"{options.name} needs --set {missing[0]}=YYYY-MM-DD")
    report_df = report(spark, options.path, **kwargs)
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show(options.rows, truncate=False)


def _parse_report_parameter(
    report: Callable[..., DataFrame], setting: str
) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    if name not in (parameters := _get_report_parameters(report)):
        raise SystemExit(f"{report.__name__} has no parameter {name!r}")
    return name, _PARSERS[parameters[name].annotation.removesuffix(" | None")](
        raw_value
    )


def _get_report_parameters(
    report: Callable[..., DataFrame],
) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(report).parameters.items())[2:])


def _is_date_parameter(parameter: inspect.Parameter) -> bool:
    """Check for a date or datetime parameter. The CLI requires these because no default suits every warehouse."""
    return parameter.annotation in ("date", "datetime")


def _describe(name: str) -> str:
    parameter_usage = "".join(
        (
            f" {key}=YYYY-MM-DD"
            if _is_date_parameter(parameter)
            else f" [{key}={parameter.default}]"
        )
        for key, parameter in _get_report_parameters(REPORTS[name]).items()
    )
    return f"{name}{parameter_usage}\n    {REPORTS[name].__doc__}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boxclock", description="A demurrage and detention warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        name: str, action: Callable[[Warehouse, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "warehouse", help="folder of the warehouse; made on first use"
        )
        subparser.set_defaults(action=action)
        return subparser

    daily = add_command("daily", _daily)
    backfill = add_command("backfill", _backfill)
    stream = add_command("stream", _stream)
    for subparser in (daily, backfill):
        subparser.add_argument(
            "--events", required=True, help="folder of events_YYYY-MM-DD.csv files"
        )
        subparser.add_argument(
            "--last-day",
            **date_kwargs,
            help="leave files of later days for another run",
        )
    for subparser in (daily, stream):
        subparser.add_argument(
            "--reference", required=True, help="folder of the eight reference CSV files"
        )
    backfill.add_argument("--first-day", **date_kwargs, required=True)
    stream.add_argument(
        "--feed",
        required=True,
        help="folder in which Parquet files of raw events appear",
    )
    stream.add_argument(
        "--tables", nargs="+", choices=LIVE_TABLES, default=list(LIVE_TABLES)
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up once and stop"
    )
    stream.add_argument(
        "--max-bytes", type=int, help="leave files beyond this total for the next batch"
    )
    stream.add_argument(
        "--per-delivery",
        action="store_true",
        help="let a later delivery mend a rejected event",
    )
    add_command("transform", _transform).add_argument(
        "--raw", help="from now on, read this folder of raw Parquet tables"
    )
    check = add_command("check", _check)
    price = add_command("price", _price)
    check.add_argument(
        "--no-gate", action="store_true", help="succeed even if error checks fail"
    )
    for subparser in (check, price):
        subparser.add_argument(
            "--as-of",
            **date_kwargs,
            help="where open clocks stop; by default the day of the latest event",
        )
    add_command("correct", _correct)
    add_command("repair", _repair)
    add_command("compact", _compact).add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="per file"
    )
    add_command("ledger", _ledger)
    add_command("status", _status)
    add_command("publish", _publish)
    add_command("reset", _reset)
    add_command("unused", _unused)

    report = subparsers.add_parser(
        "report",
        help="Run a report, audit, model or drill.",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(map(_describe, sorted(REPORTS))),
    )
    report.add_argument("name", choices=sorted(REPORTS), metavar="name")
    report.add_argument("path", help="a warehouse, or a folder of raw Parquet tables")
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter listed below",
    )
    report.add_argument("--output", help="write all rows as Parquet to this new folder")
    report.add_argument(
        "--rows", type=int, default=50, help="rows to print when there is no --output"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if a load cannot start, the quality gate fails or a mart fails reconciliation."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if options.command == "report":
            _report(spark, options)
        else:
            options.action(Warehouse(spark, options.warehouse), options)
    except (
        FileNotFoundError,
        LiveWarehouseError,
        QualityGateError,
        ControlTotalError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0
