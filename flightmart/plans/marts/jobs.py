"""Jobs that load the star schema. Each load also creates a snapshot that is retained until it expires."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from flightmart.plans.audit.load_log import Job, logged_load
from flightmart.plans.marts import staging
from flightmart.plans.marts.star import key_lookup_join
from flightmart.session import run_concurrently
from flightmart.sources.snapshots import create_snapshots
from flightmart.sources.table import Table, WriteResult
from flightmart.sources.warehouse import Load, Warehouse
from flightmart.tables import (
    DIM_AIRPORTS,
    DIM_PASSENGERS,
    FACT_FLIGHTS,
    FACTS_BY_MONTH,
    MARTS,
    RAW_FLIGHTS,
)

LOAD_MARTS = Job("sp_load_marts", "INSERT", MARTS)

# Warehouse position keys: the last batch streamed into the raw table, and the last batch included in a rebuild.
LAST_ARRIVAL = "landed_files"
LAST_REBUILT_ARRIVAL = "rebuilt_landed_files"


@dataclass(frozen=True)
class FactOptions:
    """Write options for the fact table.

    Attributes:
        keep_passenger_status: Include the loyalty tier in the facts; otherwise that column is null.
        cluster_by_date: Cluster facts by departure date at the cost of an extra shuffle, so that
            queries on a few days can skip nearly all files using file statistics.
        partition_by_month: Partition facts by departure month at the cost of the same shuffle, so
            that deletes rewrite only the affected partitions.
    """

    keep_passenger_status: bool = False
    cluster_by_date: bool = False
    partition_by_month: bool = False


def rebuild_marts(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    now: datetime | None = None,
    options: FactOptions = FactOptions(),
) -> str:
    """Replace the three marts from ``raw``, by default the warehouse's raw table; log it and return a status line.

    The three tables change together. After a failure the earlier marts are still in place, and
    running the job again is all that is needed.
    """
    with logged_load(warehouse, LOAD_MARTS, now) as load:
        if raw is None:
            raw = load.read(RAW_FLIGHTS)
            load.positions[LAST_REBUILT_ARRIVAL] = load.positions.get(LAST_ARRIVAL, -1)
        fill_marts(load, load.replace, raw, options)
    passenger_count, airport_count, flight_count = (
        load.rows_written[table.name] for table in MARTS
    )
    return f"Marts loaded: passengers={passenger_count}, airports={airport_count}, flights={flight_count}"


def append_to_marts(
    warehouse: Warehouse,
    raw: DataFrame,
    now: datetime | None = None,
    options: FactOptions = FactOptions(),
) -> dict[str, int]:
    """Append ``raw`` to the marts and return the number of rows added per table.

    Dimension rows that already exist are inserted again under new surrogate keys, and the new
    flights join to the dimension rows from all runs. To append without creating duplicates, use
    ``flightmart.plans.marts.incremental``.
    """
    with warehouse.load(now) as load:
        fill_marts(load, load.append, raw, options)
    return load.rows_written


def fill_marts(
    load: Load,
    insert: Callable[[Table, DataFrame], WriteResult],
    raw: DataFrame,
    options: FactOptions,
) -> None:
    """Write the dimensions, then the facts, from ``raw`` using ``insert`` (``load.replace`` or ``load.append``)."""
    run_concurrently(
        load.spark,
        lambda: insert(DIM_PASSENGERS, staging.stg_passengers(raw)),
        lambda: insert(DIM_AIRPORTS, staging.stg_airports(raw)),
    )
    passengers = load.read(DIM_PASSENGERS)
    airports = load.read(DIM_AIRPORTS)
    facts = key_lookup_join(
        staging.stg_flights(raw), passengers, airports, options.keep_passenger_status
    )
    if options.cluster_by_date or options.partition_by_month:
        # Unlike a plain repartition, a rebalance splits a skewed date across several tasks.
        facts = facts.hint("rebalance", "departure_date").sortWithinPartitions(
            "departure_date"
        )
    insert(FACTS_BY_MONTH if options.partition_by_month else FACT_FLIGHTS, facts)
    create_snapshots(load, *MARTS)
