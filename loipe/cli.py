"""Command-line interface with one subcommand per job, for use with any scheduler."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loipe import scratch
from loipe.functions.seasons import current_season
from loipe.models.catalog import AS_PUBLISHED, CORRECTED, Models
from loipe.plans import maintenance, publish, requests, retention
from loipe.plans.refresh import Loads, Refresh
from loipe.quality import responses, values
from loipe.registry import QUERIES, STREAMS
from loipe.session import build_session
from loipe.sources.warehouse import STORED_LAYOUTS, Dataset, Warehouse
from loipe.streaming.runner import Streams

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]


def _named_value(text: str) -> tuple[str, Any]:
    """Parse NAME=TEXT as a string (preserving ids like 0001) or NAME:=JSON as a typed value."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=TEXT or NAME:=JSON")
    return (name[:-1], json.loads(value)) if name.endswith(":") else (name, value)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "--landing": {"required": True, "help": "folder of the landed responses"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--base": {"help": "read-only folder whose tables the warehouse's start as"},
    "--marts": {"help": "folder of the published models (default: the warehouse)"},
    "--database": {
        "help": "catalog database in which to name the models for dashboards"
    },
    "--data": {"required": True, "help": "folder of tables; it is only read"},
    "--files": {"required": True, "help": "folder of the archive's CSV files"},
    "--output": {
        "help": "new Parquet folder for the result (default: show its first rows)"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the clock, ISO and UTC (default: now)",
    },
    "--keys": {
        "nargs": "+",
        "help": "ids to refresh (default: all that have a response)",
    },
    "--season": {"help": "season id such as 2526 (default: the current one)"},
    "--races": {
        "type": int,
        "default": 1,
        "help": "how many to load; 0 for all (default: 1)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if a required value is unreadable",
    },
    "--interval": {
        "help": "such as '1 minute' (default: take what has landed and stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "landed files in a batch (default: all new ones)",
    },
    "--extra-fields": {
        "action": "store_true",
        "help": "also store the undeclared fields",
    },
    "--seasons": {
        "nargs": "+",
        "help": "season ids, or 'all' (default: the current one)",
    },
    "--cold": {"required": True, "help": "folder of the retired responses"},
    "--keep-days": {
        "type": int,
        "default": 30,
        "help": "how long responses stay (default: 30)",
    },
    "--corrected": {
        "action": "store_const",
        "dest": "options",
        "const": CORRECTED,
        "default": AS_PUBLISHED,
        "help": "switch off the marts' known faults",
    },
    "--bind": {
        "type": _named_value,
        "nargs": "+",
        "default": [],
        "help": "values for :NAME markers, as NAME=TEXT or NAME:=JSON",
    },
    "table": {"choices": list(STORED_LAYOUTS)},
    "condition": {"help": "SQL condition on the table's columns"},
    "stream": {"choices": list(STREAMS)},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "see the list command",
    },
    "text": {"help": "Spark SQL in which tables and models go by name"},
}
_COMMANDS: dict[Command, tuple[str, ...]] = {}
_STORED = ("--warehouse", "--base")
_FEED = ("--landing", *_STORED)
_LOAD = (*_FEED, "--extra-fields")


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


@_register_command(*_LOAD, "--as-of", "--seasons")
def refresh_events(spark: SparkSession, args: Namespace) -> None:
    """Reload events for the given seasons."""
    seasons = args.seasons or [current_season(args.as_of)]
    _log_replaced_keys(
        _build_refresh_jobs(spark, args).events(None if seasons == ["all"] else seasons)
    )


@_register_command(*_LOAD, "--keys")
def refresh_competitions(spark: SparkSession, args: Namespace) -> None:
    """Reload race lists for the given events."""
    _log_replaced_keys(_build_refresh_jobs(spark, args).competitions(args.keys))


@_register_command(*_LOAD, "--keys")
def refresh_races(spark: SparkSession, args: Namespace) -> None:
    """Reload results and splits for the given races."""
    _log_replaced_keys(_build_refresh_jobs(spark, args).races(args.keys))


@_register_command(*_LOAD, "--as-of", "--season")
def refresh_season(spark: SparkSession, args: Namespace) -> None:
    """Reload one season's events, races, results and splits."""
    _log_replaced_keys(_build_refresh_jobs(spark, args).season(args.as_of, args.season))


@_register_command(*_LOAD, "--as-of")
def refresh_calendar(spark: SparkSession, args: Namespace) -> None:
    """Reload the current season's events and the races of ongoing events."""
    _log_replaced_keys(_build_refresh_jobs(spark, args).calendar(args.as_of))


@_register_command(*_LOAD, "--as-of")
def refresh_live_status(spark: SparkSession, args: Namespace) -> None:
    """Reload the events with a race that has started but not finished."""
    _log_replaced_keys(_build_refresh_jobs(spark, args).live_status(args.as_of))


@_register_command(*_LOAD, "--races")
def fill_missing_results(spark: SparkSession, args: Namespace) -> None:
    """Load the most recent finished races that are missing results."""
    _log_replaced_keys(
        _build_refresh_jobs(spark, args).missing_results(args.races or None)
    )


@_register_command(*_LOAD)
def refresh_stalest_season(spark: SparkSession, args: Namespace) -> None:
    """Reload the least recently refreshed season."""
    _log_replaced_keys(_build_refresh_jobs(spark, args).stalest_season())


@_register_command(*_LOAD, "--as-of")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Discard the feed tables and rebuild all seasons."""
    _log_replaced_keys(_build_refresh_jobs(spark, args).backfill(args.as_of))


@_register_command("--files", *_STORED)
def reload_archive(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the archive tables from their CSV files."""
    maintenance.reload_archive_files(args.files, _get_warehouse(spark, args))


@_register_command(*_STORED, "--marts", "--corrected", "--database")
def rebuild_marts(spark: SparkSession, args: Namespace) -> None:
    """Publish the typed tables and marts."""
    # Read as a plain Dataset so that a mistyped path fails instead of producing seven empty models.
    source = (
        _get_warehouse(spark, args) if args.base else Dataset(spark, args.warehouse)
    )
    publish.rebuild_marts(source, _get_marts_warehouse(spark, args), args.options)
    if args.database:
        publish.register_views(_get_marts_warehouse(spark, args), args.database)


@_register_command(*_LOAD, "--marts", "--keys", "--corrected")
def update_main_mart(spark: SparkSession, args: Namespace) -> None:
    """Reload results for the given races and incrementally update the main mart."""
    jobs = _build_refresh_jobs(spark, args)
    marts = _get_marts_warehouse(spark, args)
    _log_replaced_keys(
        publish.refresh_results_and_mart(jobs, marts, args.keys, args.options)
    )


@_register_command(*_LOAD, "--marts", "--as-of", "--corrected")
def race_day(spark: SparkSession, args: Namespace) -> None:
    """Run the calendar, status, results and mart jobs in order."""
    jobs = _build_refresh_jobs(spark, args)
    publish.race_day(
        jobs.landing,
        jobs.warehouse,
        _get_marts_warehouse(spark, args),
        args.as_of,
        args.options,
    )


@_register_command(*_FEED)
def append_history(spark: SparkSession, args: Namespace) -> None:
    """Append new versions of all result lists to the result history."""
    payloads_df = Dataset(spark, args.landing).read("result_payloads")
    maintenance.append_result_history(payloads_df, _get_warehouse(spark, args))


@_register_command(*_STORED)
def compact_results(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the stored results, dropping exact duplicates."""
    maintenance.compact_results(_get_warehouse(spark, args)).orderBy("season_id").show(
        100
    )


@_register_command(*_STORED)
def publish_starts(spark: SparkSession, args: Namespace) -> None:
    """Materialise the starts table so that reports read it instead of recomputing it."""
    warehouse = _get_warehouse(spark, args)
    publish.publish_starts(warehouse, warehouse)


@_register_command(*_STORED, "--output")
def sweep_withdrawn(spark: SparkSession, args: Namespace) -> None:
    """Quarantine orphaned races, results and splits, and report the row counts."""
    counts_df = retention.sweep_withdrawn(_get_warehouse(spark, args))
    _write_or_show(counts_df.filter("rows_swept > 0"), args.output)


@_register_command("--landing", "--base", "--cold", "--as-of", "--keep-days")
def retire_responses(spark: SparkSession, args: Namespace) -> None:
    """Move old responses that no refresh would load to cold storage."""
    landing = Warehouse(
        spark, args.landing, Dataset(spark, args.base) if args.base else None
    )
    cold_storage = Warehouse(spark, args.cold)
    states_df = retention.retire_responses(
        landing, cold_storage, args.as_of, args.keep_days
    )
    states_df.groupBy("source", "state").count().orderBy("source", "state").show()


@_register_command("table", "condition", *_STORED)
def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete rows matching a condition from a stored table."""
    _get_warehouse(spark, args).table(args.table).delete_where(args.condition)


@_register_command(*_FEED, "--strict")
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed responses and unparseable stored values in the warehouse."""
    responses.quarantine(Dataset(spark, args.landing), args.warehouse)
    values.quarantine_violations(
        _get_warehouse(spark, args), args.warehouse, args.strict
    )


@_register_command(*_FEED, "--output")
def pending_requests(spark: SparkSession, args: Namespace) -> None:
    """List the downloader's pending requests."""
    jobs = _build_refresh_jobs(spark, args)
    _write_or_show(requests.pending(jobs.landing, jobs.warehouse), args.output)


@_register_command("stream", *_FEED, "--interval", "--files-per-batch")
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a live table as responses land."""
    jobs = _build_refresh_jobs(spark, args)
    runner = Streams(jobs.landing, jobs.warehouse, args.interval, args.files_per_batch)
    STREAMS[args.stream](runner).awaitTermination()


@_register_command("query", "--data", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(QUERIES[args.query](spark, args.data), args.output)


@_register_command("text", "--data", "--bind", "--corrected", "--output")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the tables and models."""
    _write_or_show(
        Models.at(spark, args.data, args.options).sql(args.text, dict(args.bind)),
        args.output,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its scratch directories."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in sorted(QUERIES.items()):
            print(f"{name:28} {query_fn.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loipe").setLevel(logging.INFO)
    spark = build_session(f"loipe {args.command}")
    with scratch.released():
        args.run(spark, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="loipe", description="Jobs and queries over race results."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(
            run=handler, as_of=datetime.now(timezone.utc), extra_fields=False
        )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, Dataset(spark, args.base) if args.base else None
    )


def _build_refresh_jobs(spark: SparkSession, args: Namespace) -> Refresh:
    landing = Dataset(spark, args.landing)
    return Refresh(landing, _get_warehouse(spark, args), extra_fields=args.extra_fields)


def _get_marts_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.marts or args.warehouse)


def _log_replaced_keys(loads: Loads) -> None:
    for table, keys_df in loads.items():
        log.info("Replaced %d keys in %s.", keys_df.distinct().count(), table)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)
