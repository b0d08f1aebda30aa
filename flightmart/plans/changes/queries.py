"""Predefined queries on the changes between the previous and current full loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightmart.operators.bags import expand_changes, net_changes
from flightmart.plans.changes import capture, corrections, marts
from flightmart.plans.marts.star import star_join
from flightmart.session import run_concurrently
from flightmart.sources.datasets import read_dataset
from flightmart.sources.scratch import materialize
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import DIM_AIRPORTS, DIM_PASSENGERS, FLIGHT_ATTRIBUTES


def raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts and deletes between the previous and current raw tables."""
    return expand_changes(
        materialize(capture.table_changes(*_read_both_loads(spark, data_dir)))
    )


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a replica of the previous raw table from a change set, replaying it to show idempotency."""
    before, after = _read_both_loads(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    changes, _ = run_concurrently(
        spark,
        lambda: capture.store_change_set(
            warehouse, capture.table_changes(before, after), number=1
        ),
        lambda: capture.start_replica(warehouse, before),
    )
    capture.sync_replica(warehouse, changes, number=1)
    capture.sync_replica(warehouse, changes, number=1)
    return warehouse.read(capture.REPLICA)


def marts_delta_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a change set to the previous load's marts, replay it to show idempotency, and return all facts."""
    before, after = _read_both_loads(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    changes, _ = run_concurrently(
        spark,
        lambda: capture.store_change_set(
            warehouse, capture.table_changes(before, after), number=1
        ),
        lambda: marts.start_marts(warehouse, before),
    )
    previous_release = warehouse.release()
    marts.sync_marts(warehouse, changes, number=1)
    marts.sync_marts(warehouse, changes, number=1)
    return star_join(warehouse.release()).select(
        *(
            "passenger_id",
            "age",
            "airport_code",
            "airport_name",
            "departure_date",
            *FLIGHT_ATTRIBUTES,
        ),
        (col("passenger_key") > previous_release.stored(DIM_PASSENGERS).last_key).alias(
            "new_passenger"
        ),
        (col("airport_key") > previous_release.stored(DIM_AIRPORTS).last_key).alias(
            "new_airport"
        ),
    )


def on_time_delta_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the previous load's monthly on-time summary from the captured changes."""
    before, after = _read_both_loads(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    capture.initialize_summary(warehouse, before)
    # A change to any other column would cancel out in the summary, so only these are compared.
    changes = net_changes(
        before,
        after,
        ["passenger_id", "departure_date", "arrival_airport", "flight_status"],
    )
    capture.sync_summary(warehouse, changes, number=1)
    return warehouse.read(capture.MONTHLY_SUMMARY)


def flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both loads in order into a table with one row per flight, and return the table."""
    warehouse = Warehouse.temporary(spark)
    for raw in _read_both_loads(spark, data_dir):
        corrections.merge_flights(warehouse, raw)
    return warehouse.read(corrections.FLIGHTS)


def flight_status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight status corrections between the two loads, by departure month."""
    return corrections.status_corrections(*_read_both_loads(spark, data_dir))


def _read_both_loads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "raw_flights_prior"), read_dataset(
        spark, data_dir, "raw_flights"
    )
