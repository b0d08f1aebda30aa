"""On-time reports from the star schema.

Each report takes ``airport_counts``: the airport dimension with flight status counts for each row.
Facts are aggregated before joining the dimension, so hub airports do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, grouping, when

from flightmart.plans.marts import staging
from flightmart.plans.marts.star import passenger_fingerprints, weighted_group_counts
from flightmart.plans.reports.measures import (
    STATUS_COUNTS,
    count_statuses,
    sum_status_counts,
    with_on_time_pct,
)


def count_statuses_from_marts(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Count flight statuses per airport from the stored marts. Airports without facts get counts of 0."""
    return _count_airport_statuses(airports, facts, "airport_key")


def count_statuses_from_raw(raw: DataFrame) -> DataFrame:
    """Compute the status counts that marts built from ``raw`` would yield, without building them."""
    group_columns = ["airport_code", "flight_status"]
    flights = weighted_group_counts(
        staging.flights_with_airport(raw),
        group_columns,
        passenger_id=passenger_fingerprints(raw),
    )
    return _count_airport_statuses(staging.stg_airports(raw), flights, "airport_code")


def count_deduplicated_statuses(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count statuses per airport. Expects one row per flight and per airport code to avoid double counting."""
    return _count_airport_statuses(airports, flights, "airport_code")


def on_time_by_name(airport_counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute on-time performance by airport name and country, combining codes that share both."""
    grouped = airport_counts.filter("total_flights > 0").groupBy(
        *extra_keys, "airport_name", "country_name"
    )
    return with_on_time_pct(grouped.agg(*sum_status_counts()))


def traffic_sort_order() -> list[Column]:
    """Return the main report's sort order, breaking ties by name so that the top ``k`` is deterministic."""
    return [
        desc("total_flights"),
        asc_nulls_last("airport_name"),
        asc_nulls_last("country_name"),
    ]


def busiest_airports(airport_counts: DataFrame, k: int = 10) -> DataFrame:
    """Build the main report: on-time performance of the top ``k`` airports by flight count, busiest first."""
    return on_time_by_name(airport_counts).orderBy(*traffic_sort_order()).limit(k)


def on_time_rollup(airport_counts: DataFrame) -> DataFrame:
    """Roll up on-time performance by airport, country, continent and overall.

    ``level_name`` distinguishes subtotal rows from nulls in the data.
    """
    hierarchy = ["continent_code", "country_name", "airport_name"]
    level_name = (
        when(grouping("continent_code") == 1, "all")
        .when(grouping("country_name") == 1, "continent")
        .when(grouping("airport_name") == 1, "country")
        .otherwise("airport")
    )
    rollup_counts = (
        airport_counts.filter("total_flights > 0")
        .rollup(*hierarchy)
        .agg(level_name.alias("level_name"), *sum_status_counts())
    )
    return with_on_time_pct(
        rollup_counts.select("level_name", *hierarchy, *STATUS_COUNTS)
    )


def _count_airport_statuses(
    airports: DataFrame, flights: DataFrame, join_key: str
) -> DataFrame:
    return airports.join(count_statuses(flights, join_key), join_key, "left").fillna(
        0, list(STATUS_COUNTS)
    )
