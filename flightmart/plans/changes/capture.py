"""Capture the net difference between two full loads as a change set and apply it to downstream tables.

A change set holds rows with signed counts (see ``operators.bags``). Sets are numbered from 1. Each
table commits its last applied number together with its rows, so applying a set is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flightmart.functions.times import try_to_date
from flightmart.operators.bags import (
    COPIES,
    expand_counts,
    remove_copies,
    wide_net_changes,
)
from flightmart.plans.marts import staging
from flightmart.plans.reports.measures import STATUS_COUNTS
from flightmart.plans.reports.trends import monthly_counts
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Load, Warehouse
from flightmart.tables import DATA_COLUMNS, month_partition

_DELTA_COLUMNS = {"flights_change": "total_flights", "on_time_change": "on_time"}

CHANGE_SETS = Table(
    "raw.change_sets", {"change_set": "int", **DATA_COLUMNS, COPIES: "bigint"}
)
REPLICA = Table(
    "raw.airline_flights_replica",
    {**DATA_COLUMNS, "sync_no": "int"},
    partition=lambda: month_partition(try_to_date(col("departure_date"))),
)
MONTHLY_SUMMARY = Table(
    "marts.monthly_on_time",
    {"airport_code": "string", "flight_month": "date"}
    | dict.fromkeys((*STATUS_COUNTS, *_DELTA_COLUMNS), "bigint"),
)


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the change set between two states of the raw table, ignoring lineage columns."""
    return wide_net_changes(before, after, list(DATA_COLUMNS))


def advance_change_set(load: Load, table: Table, number: int) -> bool:
    """Advance ``table`` to change set ``number``. Return False if already applied; raise if a set is skipped."""
    last_applied = load.positions.get(table.name, 0)
    if number > last_applied + 1:
        raise ValueError(
            f"{table.name} needs change set {last_applied + 1} before {number}"
        )
    load.positions[table.name] = max(last_applied, number)
    return number > last_applied


def store_change_set(
    warehouse: Warehouse, changes: DataFrame, number: int
) -> DataFrame:
    """Store ``changes`` as set ``number`` for all consumers unless it exists, and return the stored set."""
    with warehouse.load() as load:
        if advance_change_set(load, CHANGE_SETS, number):
            load.append(CHANGE_SETS, changes.withColumn("change_set", lit(number)))
    return (
        warehouse.read(CHANGE_SETS)
        .filter(col("change_set") == number)
        .drop("change_set")
    )


def start_replica(warehouse: Warehouse, raw: DataFrame, number: int = 0) -> None:
    """Initialize the replica from ``raw``, the raw table as of change set ``number``."""
    with warehouse.load() as load:
        load.replace(REPLICA, raw.select(*DATA_COLUMNS, lit(number).alias("sync_no")))
        load.positions[REPLICA.name] = number


def sync_replica(warehouse: Warehouse, changes: DataFrame, number: int) -> bool:
    """Apply change set ``number`` to the replica. Return False if it was already applied.

    Each delete removes one copy of its row. Inserted rows get ``number`` as their ``sync_no``.
    Only departure-month partitions affected by a delete are rewritten.
    """
    with warehouse.load() as load:
        if not advance_change_set(load, REPLICA, number):
            return False
        deletes = changes.filter(col(COPIES) < 0).withColumn(COPIES, F.abs(COPIES))
        affected_dates = load.materialize(deletes.select("departure_date").distinct())
        load.rewrite(
            REPLICA, affected_dates, lambda df: remove_copies(df, deletes, "sync_no")
        )
        load.append(REPLICA, expand_counts(changes).withColumn("sync_no", lit(number)))
    return True


def initialize_summary(warehouse: Warehouse, raw: DataFrame, number: int = 0) -> None:
    """Build the monthly on-time summary from ``raw``, the raw table as of change set ``number``."""
    with warehouse.load() as load:
        load.replace(
            MONTHLY_SUMMARY,
            _reset_deltas(monthly_counts(staging.flights_with_airport(raw))),
        )
        load.positions[MONTHLY_SUMMARY.name] = number


def sync_summary(warehouse: Warehouse, changes: DataFrame, number: int) -> bool:
    """Incrementally update the summary from change set ``number``. Return False if it was already applied.

    Groups with no remaining flights are removed. The ``*_change`` columns hold this set's deltas.
    """
    with warehouse.load() as load:
        if not advance_change_set(load, MONTHLY_SUMMARY, number):
            return False
        deltas = monthly_counts(staging.flights_with_airport(changes)).withColumns(
            {
                delta_column: col(count_column)
                for delta_column, count_column in _DELTA_COLUMNS.items()
            }
        )
        updated_summary = (
            _reset_deltas(load.read(MONTHLY_SUMMARY))
            .unionByName(deltas)
            .groupBy("airport_code", "flight_month")
            .agg(
                *(F.sum(name).alias(name) for name in (*STATUS_COUNTS, *_DELTA_COLUMNS))
            )
        )
        load.replace(MONTHLY_SUMMARY, updated_summary.filter("total_flights > 0"))
    return True


def _reset_deltas(summary: DataFrame) -> DataFrame:
    return summary.withColumns(dict.fromkeys(_DELTA_COLUMNS, lit(0)))
