"""The staging layer: cleaned views of the raw table.

The views are not materialized. Spark prunes each one to the columns needed downstream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc

from flightmart.functions.times import is_valid_date, parse_real_date, try_to_date
from flightmart.tables import (
    AIRPORT_COLUMNS,
    DATA_COLUMNS,
    FLIGHT_ATTRIBUTES,
    PASSENGER_COLUMNS,
)

_NOT_TRIMMED = ("row_no", "passenger_id", "age", "departure_date")
_UPPER_CASED = ("gender", "airport_country_code", "airport_continent")
_RENAMED = {
    "arrival_airport": "airport_code",
    "airport_country_code": "country_code",
    "airport_continent": "continent_code",
    "continents": "continent_name",
}


def clean(raw: DataFrame) -> DataFrame:
    """Trim text, uppercase codes, parse the date and rename columns for the marts, keeping every row.

    Only spaces are trimmed, and passenger IDs are left unchanged. Unparseable dates become null.
    Columns that do not come from the source files, such as lineage, pass through.
    """
    return _clean_columns(raw, try_to_date)


def is_flight() -> Column:
    """Return a predicate matching cleaned rows that have a passenger ID and a valid departure date."""
    return F.expr("passenger_id IS NOT NULL AND departure_date IS NOT NULL")


def flight_month() -> Column:
    """Truncate the departure date to the first day of its month."""
    return trunc("departure_date", "month").alias("flight_month")


def passenger_records(raw: DataFrame) -> DataFrame:
    """Return the cleaned rows that have a passenger ID, including duplicates."""
    return clean(raw).filter("passenger_id IS NOT NULL")


def airport_records(raw: DataFrame) -> DataFrame:
    """Return the cleaned rows that have an airport code, including duplicates."""
    return clean(raw).filter("airport_code IS NOT NULL")


def flights(raw: DataFrame) -> DataFrame:
    """Return the cleaned, valid flights, including duplicates and flights without an airport."""
    valid_rows = raw.filter(
        isnotnull("passenger_id") & is_valid_date(col("departure_date"))
    )
    return _clean_columns(valid_rows, parse_real_date)


def flights_with_airport(raw: DataFrame) -> DataFrame:
    """Return the ``flights`` that have an airport, which are exactly those loaded into the fact table."""
    return flights(raw.filter("arrival_airport IS NOT NULL"))


def stg_passengers(raw: DataFrame) -> DataFrame:
    """Deduplicate passengers on all passenger columns, so one ID can have multiple rows."""
    return passenger_records(raw).select(*PASSENGER_COLUMNS).distinct()


def stg_airports(raw: DataFrame) -> DataFrame:
    """Deduplicate airports on all airport columns, so one code can have multiple rows."""
    return airport_records(raw).select(*AIRPORT_COLUMNS).distinct()


def stg_flights(raw: DataFrame) -> DataFrame:
    """Select the flight attributes along with the passenger and airport natural keys."""
    return flights(raw).select(
        "passenger_id",
        col("airport_code").alias("arrival_airport_code"),
        "departure_date",
        *FLIGHT_ATTRIBUTES,
        "passenger_status",
    )


def _clean_columns(raw: DataFrame, parse_date: Callable[[Column], Column]) -> DataFrame:
    def build_clean_expr(name: str) -> str:
        expr = (
            f"trim({name})"
            if name in DATA_COLUMNS and name not in _NOT_TRIMMED
            else f"`{name}`"
        )
        expr = f"upper({expr})" if name in _UPPER_CASED else expr
        return f"{expr} AS `{_RENAMED.get(name, name)}`"

    cleaned = raw.selectExpr(*map(build_clean_expr, raw.columns))
    if "departure_date" in raw.columns:
        cleaned = cleaned.withColumn(
            "departure_date", parse_date(col("departure_date"))
        )
    return cleaned
