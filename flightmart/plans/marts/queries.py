"""Predefined queries on staging and the star schema. Queries that write use a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightmart.operators.joins import union_all
from flightmart.operators.keys import key_counts, add_sequential_keys
from flightmart.plans.marts import staging, star
from flightmart.plans.marts.jobs import append_to_marts, rebuild_marts
from flightmart.sources.datasets import EXPORTED_AT, read_dataset
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import (
    DIM_AIRPORTS,
    DIM_PASSENGERS,
    ETL_LOG,
    FLIGHT_ATTRIBUTES,
    MARTS,
    PASSENGER_COLUMNS,
)


def stg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated passengers from the raw layer."""
    return staging.stg_passengers(read_dataset(spark, data_dir, "raw_flights"))


def stg_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated airports from the raw layer."""
    return staging.stg_airports(read_dataset(spark, data_dir, "raw_flights"))


def stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned raw rows that have a passenger ID and a valid departure date."""
    return staging.stg_flights(read_dataset(spark, data_dir, "raw_flights"))


def dim_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the passenger dimension, with surrogate keys and validity columns, and return it."""
    with Warehouse.temporary(spark).load(EXPORTED_AT) as load:
        return load.replace(DIM_PASSENGERS, stg_passengers(spark, data_dir)).rows


def dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airport dimension, with surrogate keys, and return it."""
    with Warehouse.temporary(spark).load(EXPORTED_AT) as load:
        return load.replace(DIM_AIRPORTS, stg_airports(spark, data_dir)).rows


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential passenger keys from 1 in sorted order, for consumers that need deterministic keys."""
    return add_sequential_keys(
        stg_passengers(spark, data_dir), "passenger_key", list(PASSENGER_COLUMNS)
    )


def fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and return the fact table joined to its dimensions."""
    warehouse = Warehouse.temporary(spark)
    rebuild_marts(warehouse, read_dataset(spark, data_dir, "raw_flights"), EXPORTED_AT)
    return star.star_join(warehouse.release()).select(
        "flight_key",
        "passenger_key",
        "airport_key",
        "passenger_id",
        "age",
        "airport_code",
        "airport_name",
        "departure_date",
        *FLIGHT_ATTRIBUTES,
        "passenger_status",
        "_loaded_at",
    )


def load_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three marts and return the run's log entries with its status message."""
    warehouse = Warehouse.temporary(spark)
    message = rebuild_marts(
        warehouse, read_dataset(spark, data_dir, "raw_flights"), EXPORTED_AT
    )
    entries = warehouse.read(ETL_LOG).withColumn("message", lit(message))
    return entries.select(
        "job_name",
        "layer",
        "table_name",
        "operation",
        "rows_affected",
        "status",
        "message",
    )


def append_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two successive raw loads to empty marts, and count rows and keys after each."""
    warehouse = Warehouse.temporary(spark)
    counts = []
    for run_no, dataset in enumerate(("raw_flights_prior", "raw_flights"), start=1):
        rows_appended = append_to_marts(
            warehouse, read_dataset(spark, data_dir, dataset), EXPORTED_AT
        )
        counts += [
            key_counts(warehouse.read(table), table.identity).select(
                lit(run_no).alias("run_no"),
                lit(table.short_name).alias("table_name"),
                lit(rows_appended[table.name]).cast("bigint").alias("rows_appended"),
                "*",
            )
            for table in MARTS
        ]
    return union_all(counts)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw layer and the three marts derived from it."""
    raw = read_dataset(spark, data_dir, "raw_flights")
    return star.row_counts(
        {
            "dim_passengers": staging.stg_passengers(raw),
            "dim_airports": staging.stg_airports(raw),
            "fact_flights": star.counted_facts(raw),
            "raw_airline_flights": raw,
        }
    )
