"""Streaming jobs over raw flight records. Each returns a started ``StreamingQuery``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, url_encode
from pyspark.sql.streaming import StreamingQuery

from flightmart.plans.history.versions import latest_passengers
from flightmart.plans.marts import staging
from flightmart.plans.marts.incremental import extend_marts
from flightmart.plans.marts.jobs import LAST_REBUILT_ARRIVAL
from flightmart.plans.quality.checks import compute_load_quality
from flightmart.plans.reports.measures import STATUS_COUNTS, with_on_time_pct
from flightmart.plans.reports.trends import monthly_counts
from flightmart.plans.security.policy import apply_grants, resolve_grants
from flightmart.sources.scratch import materialize
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Load, Warehouse
from flightmart.streaming.runner import start_folder_sink, start_warehouse_sink
from flightmart.streaming.state import UpsertTable, deduplicate_stream
from flightmart.tables import FLIGHT_COLUMNS, PASSENGER_COLUMNS

LIVE_ON_TIME = UpsertTable(
    "marts.live_on_time",
    {
        "airport_code": "string",
        "flight_month": "date",
        **dict.fromkeys(STATUS_COUNTS, "bigint"),
        "on_time_pct": "double",
    },
    key=("airport_code", "flight_month"),
)

CURRENT_PASSENGERS = UpsertTable(
    "marts.current_passengers",
    {
        **PASSENGER_COLUMNS,
        "first_seen_at": "timestamp_ntz",
        "last_seen_at": "timestamp_ntz",
        "records": "bigint",
    },
    key=("passenger_id",),
)

DISTINCT_FLIGHTS = Table("staging.distinct_flights", FLIGHT_COLUMNS)

LOAD_QUALITY = Table(
    "audit.load_quality",
    {
        "load_date": "date",
        "total_rows": "bigint",
        "null_passengers": "bigint",
        "null_codes": "bigint",
        "null_dates": "bigint",
        "negative_ages": "bigint",
        "invalid_continents": "bigint",
        "bad_rows": "bigint",
        "alert": "boolean",
    },
)

ROLE_FEED = Table(
    "security.role_feed",
    {
        "role_name": "string",
        "passenger_id": "string",
        "airport_code": "string",
        "continent_code": "string",
        "departure_date": "date",
        "flight_status": "string",
    },
)


def maintain_marts(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incrementally to the three marts, matching a full rebuild except for surrogate keys and timestamps.

    When reading the warehouse's own arrivals feed, batches already included in a rebuild are skipped.
    """

    def append_batch(load: Load, batch: DataFrame) -> None:
        if "_arrival" in batch.columns:
            batch = batch.filter(
                col("_arrival") > load.positions.get(LAST_REBUILT_ARRIVAL, -1)
            )
        extend_marts(load, batch)

    return start_warehouse_sink(
        raw, warehouse, "incremental_marts", append_batch, "append", every
    )


def maintain_on_time(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_ON_TIME`` per airport and month. Late-arriving records update their departure month."""
    monthly_df = with_on_time_pct(monthly_counts(staging.flights_with_airport(raw)))
    return start_warehouse_sink(
        monthly_df, warehouse, "live_on_time", LIVE_ON_TIME.upsert, "update", every
    )


def maintain_passengers(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each passenger's latest record into ``CURRENT_PASSENGERS``. Older loads never overwrite newer ones."""
    latest_df = latest_passengers(raw)
    return start_warehouse_sink(
        latest_df,
        warehouse,
        "current_passengers",
        CURRENT_PASSENGERS.upsert,
        "update",
        every,
    )


def deduplicate_flights(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate cleaned flight records across batches, appending each first occurrence to ``DISTINCT_FLIGHTS``."""
    unique_df = deduplicate_stream(staging.flights(raw).select(*FLIGHT_COLUMNS))
    return start_warehouse_sink(
        unique_df,
        warehouse,
        "distinct_flights",
        lambda load, batch: load.append(DISTINCT_FLIGHTS, batch),
        "update",
        every,
    )


def monitor_quality(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain data quality metrics and alerts in ``LOAD_QUALITY``.

    The table has only one row per day, so each batch overwrites it in full.
    """
    daily_df = compute_load_quality(raw)
    return start_warehouse_sink(
        daily_df,
        warehouse,
        "load_quality",
        lambda load, batch: load.replace(LOAD_QUALITY, batch),
        "complete",
        every,
    )


def route_to_roles(
    raw: DataFrame, entitlements_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each flight to ``folder/feed=<role>`` for every role that is entitled to it.

    Partitioning by role lets storage permissions enforce row-level security.
    """
    routed_df = apply_grants(
        staging.flights(raw), materialize(resolve_grants(entitlements_df))
    )
    feeds_df = routed_df.select(
        *ROLE_FEED.columns, url_encode("role_name").alias("feed")
    )
    return start_folder_sink(feeds_df, folder, every, partition_by=("feed",))


def read_role_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Read all role feeds under ``folder``."""
    return ROLE_FEED.read(spark, folder).select(*ROLE_FEED.columns)
