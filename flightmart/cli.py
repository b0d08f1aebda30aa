"""Load and query a flight warehouse."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from flightmart.catalog import QUERIES
from flightmart.functions.times import utc_now
from flightmart.operators.joins import union_all
from flightmart.plans.ingest import inspection
from flightmart.plans.ingest.jobs import upsert_raw, refresh_warehouse, replace_raw
from flightmart.plans.marts.jobs import FactOptions, rebuild_marts
from flightmart.plans.security.copies import RoleMartExports
from flightmart.plans.security.views import AuditExport, RoleSession
from flightmart.plans.security.visibility import EXPECTED_AIRPORT_COUNT, verify_policy
from flightmart.session import build_session
from flightmart.sources.datasets import read_dataset
from flightmart.sources.delimited import LAYOUTS
from flightmart.sources.landing import read_numbered_lines
from flightmart.sources.snapshots import Snapshots
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming import flights
from flightmart.streaming.raw import (
    RAW_CHANGES,
    consume_changes,
    load_landed_files,
    read_arrivals,
)
from flightmart.tables import DIM_AIRPORTS, ETL_LOG, MARTS, RAW_FLIGHTS

_TABLES = {table.name: table for table in (RAW_FLIGHTS, *MARTS, ETL_LOG)}

_STREAM_JOBS = {
    "marts": flights.maintain_marts,
    "on-time": flights.maintain_on_time,
    "passengers": flights.maintain_passengers,
    "distinct-flights": flights.deduplicate_flights,
    "quality": flights.monitor_quality,
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--landing": {"required": True, "help": "the folder of landed files"},
    "--layout": {
        "choices": list(LAYOUTS),
        "help": "the layout of all files; default: what each one's name says",
    },
    "--file": {"help": "load only this file of the landing folder"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the clock, in UTC; default: the present",
    },
    "--keep-passenger-status": {
        "action": "store_true",
        "help": "carry the loyalty tier into the facts",
    },
    "--cluster-by-date": {
        "action": "store_true",
        "help": "store each day's facts together",
    },
    "--audit": {
        "help": "the folder of exported tables behind the views access_log and active_policies"
    },
    "--copies": {
        "required": True,
        "help": "the folder that holds a warehouse for each role",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; default: stop when caught up"
    },
    "--expected-total": {
        "type": int,
        "default": EXPECTED_AIRPORT_COUNT,
        "help": "airports that admins must see",
    },
    "--role": {
        "required": True,
        "help": "the role whose view of the warehouse is queried",
    },
    "--data": {"required": True, "help": "the folder of exported Parquet tables"},
    "--output": {
        "help": "a new folder for the whole result as Parquet; default: print the first rows"
    },
    "job": {"choices": list(_STREAM_JOBS)},
    "table": {"choices": list(_TABLES)},
    "statement": {"help": "a Spark SQL query"},
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "a name that 'queries' lists",
    },
}


def refresh(args: Namespace) -> None:
    """Replace the raw table from the landed files, then rebuild the marts."""
    layout = LAYOUTS.get(args.layout)
    messages = refresh_warehouse(
        _warehouse(args), args.landing, args.now, layout, _fact_options(args)
    )
    print(*messages, sep="\n")


def load_raw(args: Namespace) -> None:
    """Replace the raw table from the landed files."""
    print(
        replace_raw(
            _warehouse(args),
            args.landing,
            args.now,
            LAYOUTS.get(args.layout),
            args.file,
        )
    )


def add_raw(args: Namespace) -> None:
    """Add the landed files to the raw table, replacing those that were sent before."""
    print(
        upsert_raw(_warehouse(args), args.landing, args.now, LAYOUTS.get(args.layout))
    )


def load_marts(args: Namespace) -> None:
    """Rebuild the marts from the raw table."""
    print(rebuild_marts(_warehouse(args), now=args.now, options=_fact_options(args)))


def stream_landing(args: Namespace) -> None:
    """Append each newly landed file, once, to the raw table."""
    load_landed_files(
        _warehouse(args), args.landing, LAYOUTS.get(args.layout), args.every
    ).awaitTermination()


def stream(args: Namespace) -> None:
    """Keep warehouse tables up to date from the rows that stream-landing appends."""
    warehouse = _warehouse(args)
    _STREAM_JOBS[args.job](
        read_arrivals(warehouse), warehouse, args.every
    ).awaitTermination()


def stream_changes(args: Namespace) -> None:
    """Deliver the raw table's inserts and deletes since the last call to its change table."""
    print(
        f"Delivered consumption {consume_changes(_warehouse(args))} to {RAW_CHANGES.name}"
    )


def check_landing(args: Namespace) -> None:
    """Report on each landed file, and quarantine the lines that a load would skip."""
    warehouse = _warehouse(args)
    if args.layout:
        lines = {
            LAYOUTS[args.layout]: read_numbered_lines(warehouse.spark, args.landing)
        }
    else:
        lines = {
            layout: read_numbered_lines(warehouse.spark, args.landing, layout)
            for layout in LAYOUTS.values()
        }
    inspection.quarantine_rejected_lines(warehouse, lines)
    _write_or_show(
        union_all(inspection.file_report(df, layout) for layout, df in lines.items()),
        args.output,
    )


def verify_rls(args: Namespace) -> int:
    """Check the row policy on the stored airports; the exit status is 1 if the check fails."""
    result = verify_policy(
        _warehouse(args).read(DIM_AIRPORTS), args.expected_total
    ).first()
    print(result.message)
    return 0 if result.passed else 1


def sql(args: Namespace) -> None:
    """Run a SQL query on the warehouse as one role sees it."""
    audit = AuditExport(args.audit, now=args.now) if args.audit else None
    _write_or_show(
        RoleSession(_warehouse(args), args.role, audit).sql(args.statement), args.output
    )


def copy_for_roles(args: Namespace) -> None:
    """Give each role of the exported entitlements a warehouse with only its part of the marts."""
    warehouse = _warehouse(args)
    entitlements = read_dataset(warehouse.spark, args.data, "entitlements")
    RoleMartExports(warehouse.spark, args.copies).publish(
        warehouse.release(), entitlements
    )


def expire(args: Namespace) -> None:
    """Drop the snapshots of the marts that the 30-day retention no longer needs."""
    warehouse = _warehouse(args)
    for table in MARTS:
        expired = Snapshots(warehouse, table).expire(args.now or utc_now())
        print(f"{table.name}: {len(expired)} snapshots expired")


def compact(args: Namespace) -> None:
    """Rewrite a table that many small appends have scattered."""
    with _warehouse(args).load() as load:
        load.compact(_TABLES[args.table])


def unused(args: Namespace) -> None:
    """List the data folders that no table uses any more."""
    for folder in _warehouse(args).unused_folders():
        print(folder)


def queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query)}")


def run(args: Namespace) -> None:
    """Run a ready-made query on a folder of exported tables."""
    _write_or_show(QUERIES[args.query](build_session(), args.data), args.output)


_COMMANDS: dict[Callable[[Namespace], int | None], tuple[str, ...]] = {
    refresh: (
        "--warehouse",
        "--landing",
        "--layout",
        "--now",
        "--keep-passenger-status",
        "--cluster-by-date",
    ),
    load_raw: ("--warehouse", "--landing", "--layout", "--file", "--now"),
    add_raw: ("--warehouse", "--landing", "--layout", "--now"),
    load_marts: (
        "--warehouse",
        "--now",
        "--keep-passenger-status",
        "--cluster-by-date",
    ),
    stream_landing: ("--warehouse", "--landing", "--layout", "--every"),
    stream: ("job", "--warehouse", "--every"),
    stream_changes: ("--warehouse",),
    check_landing: ("--warehouse", "--landing", "--layout", "--output"),
    verify_rls: ("--warehouse", "--expected-total"),
    sql: ("--warehouse", "--role", "--audit", "--now", "--output", "statement"),
    copy_for_roles: ("--warehouse", "--data", "--copies"),
    expire: ("--warehouse", "--now"),
    compact: ("--warehouse", "table"),
    unused: ("--warehouse",),
    queries: (),
    run: ("query", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="flightmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    return args.action(args) or 0


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _fact_options(args: Namespace) -> FactOptions:
    return FactOptions(args.keep_passenger_status, args.cluster_by_date)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
