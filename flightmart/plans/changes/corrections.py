"""Flight-level changes. Flights are keyed by passenger, airport and date, and use their latest record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from flightmart.functions.choice import struct_field_paths, latest_row
from flightmart.plans.marts import staging
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import FLIGHT_ATTRIBUTES, FLIGHT_COLUMNS, FLIGHT_KEY

FLIGHTS = Table(
    "marts.flights", {**FLIGHT_COLUMNS, "outcome": "string"}, required=FLIGHT_KEY
)


def latest_flights(
    raw: DataFrame, value_columns: Sequence[str] = FLIGHT_ATTRIBUTES
) -> DataFrame:
    """Return one row per flight, with the ``value_columns`` of its most recently loaded record."""
    latest = (
        staging.flights_with_airport(raw)
        .groupBy(*FLIGHT_KEY)
        .agg(latest_row(value_columns).alias("latest"))
    )
    return latest.select(*FLIGHT_KEY, *struct_field_paths("latest", value_columns))


def merge_flights(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert a raw load into ``FLIGHTS``: insert new flights and update corrected ones, without deleting.

    ``outcome`` records the last merge's action on each row: INSERTED, UPDATED, UNCHANGED, or KEPT if
    the flight was absent from the load. Merging the same load again leaves flight attributes unchanged.
    """

    def pack_attributes(flights: DataFrame, struct_name: str) -> DataFrame:
        return flights.select(
            *FLIGHT_KEY, struct(*FLIGHT_ATTRIBUTES).alias(struct_name)
        )

    outcome = (
        when(isnull("old"), "INSERTED")
        .when(isnull("new"), "KEPT")
        .when(col("old") == col("new"), "UNCHANGED")
        .otherwise("UPDATED")
    )
    with warehouse.load() as load:
        merged = (
            pack_attributes(load.read(FLIGHTS), "old")
            .join(pack_attributes(latest_flights(raw), "new"), list(FLIGHT_KEY), "full")
            .withColumn("winner", coalesce("new", "old"))
        )
        load.replace(
            FLIGHTS, merged.select(*FLIGHT_KEY, "winner.*", outcome.alias("outcome"))
        )


def status_corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count flights whose status changed between two full loads, by month, old status and new status."""
    old = latest_flights(before, ["flight_status"]).withColumnRenamed(
        "flight_status", "old_status"
    )
    new = latest_flights(after, ["flight_status"]).withColumnRenamed(
        "flight_status", "new_status"
    )
    return (
        old.join(new, list(FLIGHT_KEY))
        .filter("old_status IS DISTINCT FROM new_status")
        .groupBy(staging.flight_month(), "old_status", "new_status")
        .agg(count("*").alias("flights"))
    )
