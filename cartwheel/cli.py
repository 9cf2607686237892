"""Command-line interface. Exits with status 1 if an input is missing or fails validation."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cartwheel.named_queries import named_queries
from cartwheel.operators.prepare import typed
from cartwheel.plans.compaction import ROWS_PER_FILE, compact_events
from cartwheel.plans.erasure import erase_accounts
from cartwheel.plans.merging import incremental_refresh
from cartwheel.plans.quarantine import refresh_with_quarantine
from cartwheel.plans.refresh import full_refresh
from cartwheel.quality import gate, uploads
from cartwheel.quality.business import (
    DEFAULT_EXPECTATIONS,
    Expectations,
    business_rule_report,
)
from cartwheel.quality.listings import LISTINGS
from cartwheel.quality.rules import REPORT_COLUMNS, QualityError, ValidationResult
from cartwheel.reports.adhoc import run_sql
from cartwheel.reports.labels import RUSSIAN_LABELS, RUSSIAN_OUTPUT_NAMES
from cartwheel.schema import ACCOUNTS, EVENTS
from cartwheel.session import build_session
from cartwheel.sources.csv_files import write_csv
from cartwheel.sources.deliveries import stream_file_paths
from cartwheel.sources.inbox import read_uploads
from cartwheel.sources.scratch import materialize
from cartwheel.sources.store import Store
from cartwheel.streaming.ingest import validated_events
from cartwheel.streaming.sink import run_available_now

HEADER_LABELS = {"english": None, "russian": RUSSIAN_LABELS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, QualityError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_check(args: Namespace) -> None:
    """Run the blocking checks and business rules on two CSV inputs, without loading them."""
    raw_inputs = _read_inputs(args)
    blocking_report = gate.raw_value_report(*raw_inputs).select(*REPORT_COLUMNS)
    report = materialize(
        blocking_report.union(business_rule_report(*raw_inputs, args.expect)), "report"
    )
    _output_result(report, args)
    ValidationResult.of(report).enforce()


def _list_violations(args: Namespace) -> None:
    """List the lines or order ids in two CSV inputs that violate a rule."""
    _output_result(LISTINGS[args.listing](*_read_inputs(args), args.expect), args)


def _check_inbox(args: Namespace) -> None:
    """Check the header and the line lengths of every file in a folder of uploads."""
    lines = read_uploads(build_session(), args.folder)
    report = uploads.file_audit(lines).join(
        uploads.header_report(lines), "file_name", "left"
    )
    _output_result(report.orderBy("file_name"), args)


def _refresh(args: Namespace) -> None:
    """Validate and load two CSV inputs, replacing the tables, the mart and the reports."""
    options = {
        "expected": args.expect,
        "labels": HEADER_LABELS[args.headers],
        "names": args.names,
    }
    result = full_refresh(
        build_session(), args.events, args.orders, args.root, **options
    )
    result.business_rules.log("The delivery")
    for listing in result.listings:
        print(listing, file=sys.stderr)
    _list_table_paths(args)


def _salvage(args: Namespace) -> None:
    """Refresh from the valid rows of two CSV inputs, and quarantine the rest."""
    labels = HEADER_LABELS[args.headers]
    refresh_with_quarantine(
        _open_store(args), *_read_inputs(args), labels, args.names
    ).enforce()
    _list_table_paths(args)


def _update(args: Namespace) -> None:
    """Merge two CSV inputs into the stored tables, and replace the mart and the reports."""
    incremental_refresh(_open_store(args), *_read_inputs(args))
    _list_table_paths(args)


def _erase(args: Namespace) -> None:
    """Erase the accounts listed in a CSV input, and print the old copies that you must delete."""
    store = _open_store(args)
    raw_accounts = gate.read_well_formed(store.spark, args.accounts, ACCOUNTS)
    for path in erase_accounts(store, typed(raw_accounts, ACCOUNTS)).left:
        print(path)


def _ingest(args: Namespace) -> None:
    """Append the event files that have arrived in a folder since the last run."""
    store = _open_store(args)
    run_available_now(
        validated_events(stream_file_paths(store.spark, args.folder), store)
    )
    _list_table_paths(args)


def _sql(args: Namespace) -> None:
    """Run a SQL statement on the published tables, such as `events`, `orders` and `mart`."""
    snapshot = _open_store(args).current()
    tables = {name: snapshot.read(name) for name in snapshot.tables}
    _output_result(run_sql(snapshot.spark, tables, args.statement), args)


def _list_table_paths(args: Namespace) -> None:
    """Print the paths of each published table."""
    snapshot = _open_store(args).current()
    for name in sorted(snapshot.tables):
        print(name, *snapshot.paths(name))


def _list_superseded(args: Namespace) -> None:
    """Print the folders that are no longer referenced by any table."""
    for folder in _open_store(args).superseded():
        print(folder)


def _compact(args: Namespace) -> None:
    """Compact a table's small files, and print the superseded paths that you can delete."""
    store = _open_store(args)
    if args.table == EVENTS.name:
        superseded_paths = compact_events(store, args.rows_per_file).left
    else:
        with store.change() as transaction:
            if len(transaction.paths(args.table)) > 1:
                transaction.compact(args.table)
        superseded_paths = store.free_replaced()
    for path in superseded_paths:
        print(path)


def _list_queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    _output_result(named_queries()[args.name](build_session(), args.folder), args)


def _open_store(args: Namespace) -> Store:
    return Store(build_session(), args.root)


def _read_inputs(args: Namespace) -> tuple[DataFrame, DataFrame]:
    return gate.open_delivery(build_session(), args.events, args.orders)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.csv:
        write_csv(result, args.csv)
    else:
        result.show(args.show, truncate=60)


def _parse_expectations(text: str) -> Expectations:
    return Expectations(**json.loads(text))


_COMMANDS: dict[str, tuple[Callable[[Namespace], None], str]] = {
    "check": (_run_check, "events orders --expect --csv --show"),
    "faults": (_list_violations, "events orders listing --expect --csv --show"),
    "inbox": (_check_inbox, "folder --csv --show"),
    "refresh": (_refresh, "events orders root --expect --headers --names"),
    "salvage": (_salvage, "events orders root --headers --names"),
    "update": (_update, "events orders root"),
    "erase": (_erase, "accounts root"),
    "ingest": (_ingest, "folder root"),
    "sql": (_sql, "root statement --csv --show"),
    "locate": (_list_table_paths, "root"),
    "superseded": (_list_superseded, "root"),
    "compact": (_compact, "root table --rows-per-file"),
    "list": (_list_queries, ""),
    "query": (_run_query, "name folder --csv --show"),
}


def _build_parser() -> argparse.ArgumentParser:
    argument_options = {
        "events": {"help": "a CSV file, folder or glob of events"},
        "orders": {"help": "a CSV file, folder or glob of orders"},
        "accounts": {"help": "a CSV file, folder or glob with the column user_id"},
        "root": {"help": "the folder that holds the tables and outputs"},
        "listing": {"choices": LISTINGS},
        "name": {"choices": named_queries(), "metavar": "name"},
        "--expect": {
            "type": _parse_expectations,
            "default": DEFAULT_EXPECTATIONS,
            "metavar": "JSON",
            "help": """other expected values, such as '{"user_ids": [1, 5000000]}'""",
        },
        "--headers": {"choices": HEADER_LABELS, "default": "english"},
        "--names": {
            "type": lambda text: (
                RUSSIAN_OUTPUT_NAMES if text == "russian" else json.loads(text)
            ),
            "metavar": "JSON",
            "help": """other folders for the outputs, such as '{"mart": "visits"}', or russian""",
        },
        "--rows-per-file": {
            "type": int,
            "default": ROWS_PER_FILE,
            "help": "for the events table",
        },
        "--csv": {"metavar": "FOLDER", "help": "write all rows to this new folder"},
        "--show": {
            "metavar": "ROWS",
            "type": int,
            "default": 40,
            "help": "rows to print",
        },
    }
    parser = argparse.ArgumentParser(
        "cartwheel", description="Shop analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **argument_options.get(argument, {}))
    return parser
