"""Predefined queries on passenger versions and snapshots. Queries that write use a temporary warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from flightmart.functions.times import timestamp
from flightmart.operators.joins import union_all
from flightmart.plans.history import versions
from flightmart.plans.history.point_in_time import flights_with_versions
from flightmart.plans.history.snapshots import backfill_passenger_snapshots
from flightmart.plans.marts import staging
from flightmart.session import run_concurrently
from flightmart.sources.datasets import EXPORTED_AT, read_dataset
from flightmart.sources.snapshots import Snapshots
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import DIM_PASSENGERS

SNAPSHOT_TIMES = (
    datetime(2024, 1, 1),
    datetime(2024, 1, 15),
    datetime(2024, 1, 29),
    datetime(2024, 2, 12),
)
READ_TIMES = (datetime(2024, 1, 10), datetime(2024, 1, 16), datetime(2024, 2, 12))


def dim_passengers_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new or changed passenger records to the stored dimension, and return the inserted rows."""
    raw = read_dataset(spark, data_dir, "raw_flights")
    return versions.append_new_descriptions(
        _create_dimension_warehouse(spark, data_dir), raw, EXPORTED_AT
    )


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each passenger's latest attributes into the SCD Type 2 dimension, and return the dimension."""
    warehouse = _create_dimension_warehouse(spark, data_dir)
    versions.merge_versions(
        warehouse, read_dataset(spark, data_dir, "raw_flights"), EXPORTED_AT
    )
    return warehouse.read(DIM_PASSENGERS)


def passenger_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full version history of every passenger from all raw loads."""
    return versions.backfill_versions(read_dataset(spark, data_dir, "raw_flights"))


def validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored dimension for gaps, overlaps, incorrect flags and multiple current versions."""
    return versions.find_validity_issues(
        read_dataset(spark, data_dir, "passenger_versions")
    )


def flights_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the passenger version that was valid on its departure date."""
    flights = staging.flights(read_dataset(spark, data_dir, "raw_flights"))
    return flights_with_versions(
        flights, read_dataset(spark, data_dir, "passenger_versions")
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = READ_TIMES
) -> DataFrame:
    """Store fortnightly passenger snapshots, and read them as of each timestamp in ``moments``."""
    snapshots = _passenger_snapshots(spark, data_dir)
    return union_all(
        snapshots.as_of(as_of, EXPORTED_AT).select(timestamp(as_of).alias("as_of"), "*")
        for as_of in moments
    )


def snapshot_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the 30-day retention on fortnightly snapshots, and count their rows before and after."""
    snapshots = _passenger_snapshots(spark, data_dir)
    rows_before = run_concurrently(
        spark, *(snapshots.read(snapshot_at).count for snapshot_at in SNAPSHOT_TIMES)
    )
    expired = snapshots.expire(EXPORTED_AT)
    return union_all(
        snapshots.read(snapshot_at).agg(
            timestamp(snapshot_at).alias("snapshot_at"),
            lit(snapshot_at in expired).alias("expired"),
            lit(row_count).cast("bigint").alias("rows_before"),
            count("*").alias("rows_after"),
        )
        for snapshot_at, row_count in zip(SNAPSHOT_TIMES, rows_before)
    )


def _create_dimension_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        load.replace(
            DIM_PASSENGERS, read_dataset(spark, data_dir, "passenger_versions")
        )
    return warehouse


def _passenger_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    raw = read_dataset(spark, data_dir, "raw_flights")
    return backfill_passenger_snapshots(Warehouse.temporary(spark), raw, SNAPSHOT_TIMES)
