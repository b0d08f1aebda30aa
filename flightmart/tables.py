"""Core warehouse table definitions and the constants shared by its business rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, pmod, year

from flightmart.sources.table import Table

# Maximum number of partition directories created by one write to a partitioned table.
PARTITIONS = 32

# Flight statuses distinguished in reports, and the valid continent codes.
ON_TIME = "On Time"
DELAYED = "Delayed"
CANCELLED = "Cancelled"
CONTINENT_CODES = ("ASIA", "NAM", "EU", "AF", "OC", "SAM")

PASSENGER_COLUMNS = {
    "passenger_id": "string",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "age": "bigint",
    "nationality": "string",
}
PASSENGER_ATTRIBUTES = tuple(PASSENGER_COLUMNS)[1:]

AIRPORT_COLUMNS = {
    "airport_code": "string",
    "airport_name": "string",
    "country_code": "string",
    "country_name": "string",
    "continent_code": "string",
    "continent_name": "string",
}
AIRPORT_ATTRIBUTES = tuple(AIRPORT_COLUMNS)[1:]

# The natural key of a cleaned flight, and the attributes that a correction may update.
FLIGHT_KEY = ("passenger_id", "airport_code", "departure_date")
FLIGHT_ATTRIBUTES = ("pilot_name", "flight_status", "ticket_type")
FLIGHT_COLUMNS = dict.fromkeys((*FLIGHT_KEY, *FLIGHT_ATTRIBUTES), "string") | {
    "departure_date": "date"
}

# Source schema: the union of the fields in both file layouts.
DATA_COLUMNS = {
    "row_no": "string",
    **PASSENGER_COLUMNS,
    "airport_name": "string",
    "airport_country_code": "string",
    "country_name": "string",
    "airport_continent": "string",
    "continents": "string",
    "departure_date": "string",
    "arrival_airport": "string",
    "pilot_name": "string",
    "flight_status": "string",
    "ticket_type": "string",
    "passenger_status": "string",
}


def month_partition(date_col: Column) -> Column:
    """Return the partition ID for a date's month. IDs wrap around so outlier dates cannot cause partition explosion."""
    return coalesce((12 * year(date_col) + month(date_col)) % PARTITIONS, lit(0))


RAW_FLIGHTS = Table(
    "raw.airline_flights",
    {**DATA_COLUMNS, "_loaded_at": "timestamp_ntz", "_source_file": "string"},
    stamped=("_loaded_at",),
    partition=lambda: pmod(F.hash("_source_file"), lit(PARTITIONS)),
)

DIM_PASSENGERS = Table(
    "marts.dim_passengers",
    {
        "passenger_key": "bigint",
        **PASSENGER_COLUMNS,
        "_valid_from": "timestamp_ntz",
        "_valid_to": "timestamp_ntz",
        "_is_current": "boolean",
    },
    identity="passenger_key",
    required=("passenger_id",),
    stamped=("_valid_from",),
    defaults={"_is_current": True},
)

DIM_AIRPORTS = Table(
    "marts.dim_airports",
    {"airport_key": "bigint", **AIRPORT_COLUMNS},
    identity="airport_key",
    required=("airport_code",),
)

FACT_FLIGHTS = Table(
    "marts.fact_flights",
    {
        "flight_key": "bigint",
        "passenger_key": "bigint",
        "airport_key": "bigint",
        "departure_date": "date",
        "pilot_name": "string",
        "flight_status": "string",
        "ticket_type": "string",
        "passenger_status": "string",
        "_loaded_at": "timestamp_ntz",
    },
    identity="flight_key",
    required=("passenger_key", "airport_key", "departure_date"),
    stamped=("_loaded_at",),
)

# FACT_FLIGHTS partitioned by month, for writes that must support later row-level deletes.
FACTS_BY_MONTH = replace(
    FACT_FLIGHTS, partition=lambda: month_partition(col("departure_date"))
)

MARTS = (DIM_PASSENGERS, DIM_AIRPORTS, FACT_FLIGHTS)

ETL_LOG = Table(
    "audit.etl_log",
    {
        "log_id": "bigint",
        "job_name": "string",
        "layer": "string",
        "table_name": "string",
        "operation": "string",
        "rows_affected": "bigint",
        "status": "string",
        "error_message": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "execution_time_sec": "bigint",
    },
    identity="log_id",
    required=(
        "job_name",
        "layer",
        "table_name",
        "operation",
        "rows_affected",
        "status",
        "started_at",
        "finished_at",
    ),
)
