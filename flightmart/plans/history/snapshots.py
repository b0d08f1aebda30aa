"""Backfill passenger snapshots for timestamps before the marts were first built."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightmart.functions.times import timestamp
from flightmart.plans.marts import staging
from flightmart.session import run_concurrently
from flightmart.sources.scratch import materialize
from flightmart.sources.snapshots import Snapshots
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import PASSENGER_COLUMNS

PASSENGER_SNAPSHOTS = Table(
    "history.passengers", PASSENGER_COLUMNS, required=("passenger_id",)
)


def backfill_passenger_snapshots(
    warehouse: Warehouse, raw: DataFrame, timestamps: Sequence[datetime]
) -> Snapshots:
    """Store a snapshot of the passengers loaded as of each timestamp. ``raw`` is scanned once."""
    snapshots = Snapshots(warehouse, PASSENGER_SNAPSHOTS)
    passengers = materialize(
        staging.passenger_records(raw)
        .groupBy(*PASSENGER_COLUMNS)
        .agg(F.min("_loaded_at").alias("first_seen"))
    )

    def store_snapshot(as_of: datetime) -> None:
        snapshots.store(
            passengers.filter(col("first_seen") <= timestamp(as_of)).drop("first_seen"),
            as_of,
        )

    run_concurrently(
        warehouse.spark, *(partial(store_snapshot, as_of) for as_of in set(timestamps))
    )
    return snapshots
