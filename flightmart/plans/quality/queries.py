"""Predefined data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.marts import staging
from flightmart.plans.marts.star import counted_facts
from flightmart.plans.quality import checks, conflicts, losses
from flightmart.sources.datasets import read_dataset
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import DATA_COLUMNS


def dq_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the airport dimension's row count, missing codes and unknown continents."""
    return checks.check_airports(
        staging.stg_airports(read_dataset(spark, data_dir, "raw_flights"))
    )


def dq_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's row count, missing dates and negative passenger counts."""
    return checks.check_flights(
        counted_facts(read_dataset(spark, data_dir, "raw_flights"), "departure_date")
    )


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport dimension and fact table checks, unioned under a common schema."""
    raw = read_dataset(spark, data_dir, "raw_flights")
    return checks.check_marts(
        staging.stg_airports(raw), counted_facts(raw, "departure_date")
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report not-null and unique key violations in the raw layer and the stored passenger versions."""
    raw = read_dataset(spark, data_dir, "raw_flights")
    return checks.check_publication_constraints(
        raw, read_dataset(spark, data_dir, "passenger_versions")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, padding and length for each data column of the raw layer."""
    return checks.profile_columns(
        read_dataset(spark, data_dir, "raw_flights"), list(DATA_COLUMNS)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving flight records per load date, and the earlier report dates they restate."""
    return checks.summarise_late_arrivals(
        staging.flights(read_dataset(spark, data_dir, "raw_flights"))
    )


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passenger ids and airport codes whose conflicting attributes cause fact rows to fan out."""
    return conflicts.find_natural_key_conflicts(
        read_dataset(spark, data_dir, "raw_flights")
    )


def airport_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per airport code, so that joins on the code do not fan out."""
    return conflicts.build_airport_golden_records(
        read_dataset(spark, data_dir, "raw_flights")
    )


def passenger_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passenger ids that belong to the same person by transitively matching their attributes."""
    return conflicts.resolve_passenger_identities(
        staging.stg_passengers(read_dataset(spark, data_dir, "raw_flights"))
    )


def dropped_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows excluded from the fact table, and return them with their drop reason."""
    raw = read_dataset(spark, data_dir, "raw_flights")
    return losses.quarantine_dropped_flights(Warehouse.temporary(spark), raw).select(
        "reason",
        "_source_file",
        "_loaded_at",
        "row_no",
        "passenger_id",
        "departure_date",
        "arrival_airport",
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact row counts for each source file."""
    return losses.reconcile_row_counts(read_dataset(spark, data_dir, "raw_flights"))


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unparseable date patterns per source file to detect format changes."""
    return losses.profile_unparseable_dates(
        read_dataset(spark, data_dir, "raw_flights")
    )


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights in each source file that duplicate a previously delivered record."""
    return losses.count_redelivered_records(
        read_dataset(spark, data_dir, "raw_flights")
    )
