"""Predefined report queries for on-time performance, traffic and passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.changes.corrections import latest_flights
from flightmart.plans.marts import staging
from flightmart.plans.quality.conflicts import build_airport_golden_records
from flightmart.plans.reports import airports, passengers, routes, trends
from flightmart.sources.datasets import read_dataset
from flightmart.sources.warehouse import Warehouse


def airport_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: on-time performance of the ten busiest airports."""
    return airports.busiest_airports(
        airports.count_statuses_from_raw(read_dataset(spark, data_dir, "raw_flights"))
    )


def corrected_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time performance per airport, counting each flight once with its latest status."""
    raw = read_dataset(spark, data_dir, "raw_flights")
    return airports.on_time_by_name(
        airports.count_deduplicated_statuses(
            latest_flights(raw, ["flight_status"]), build_airport_golden_records(raw)
        )
    )


def on_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up on-time performance by airport, country, continent and overall."""
    return airports.on_time_rollup(
        airports.count_statuses_from_raw(read_dataset(spark, data_dir, "raw_flights"))
    )


def on_time_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's monthly on-time percentage, month-over-month change and traffic rank."""
    return trends.monthly_trend(_read_arrivals(spark, data_dir))


def airport_rolling_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's daily flight count and rolling 28-day on-time percentage."""
    return trends.rolling_on_time(_read_arrivals(spark, data_dir))


def pilot_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pilot's on-time performance with the baseline for the airports they fly to."""
    return trends.pilot_on_time(_read_arrivals(spark, data_dir))


def passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts and passengers by gender, age band and ticket type, with all subtotals."""
    return passengers.passenger_mix(read_dataset(spark, data_dir, "raw_flights"))


def frequent_flyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten passengers by trip count per continent."""
    return passengers.frequent_flyers(_read_arrivals(spark, data_dir))


def approx_airport_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct passengers per airport."""
    return passengers.estimate_airport_passengers(_read_arrivals(spark, data_dir))


def approx_passenger_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches and use them to estimate rolling 28-day distinct passengers per continent."""
    flights = staging.flights(read_dataset(spark, data_dir, "raw_flights"))
    with Warehouse.temporary(spark).load() as load:
        daily_sketches = load.replace(
            passengers.DAILY_PASSENGERS,
            passengers.build_daily_passenger_sketches(flights),
        )
    return passengers.estimate_rolling_passengers(daily_sketches.rows)


def passenger_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer traffic between airports from each passenger's consecutive arrivals."""
    return routes.route_traffic(_read_arrivals(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the graph of passengers' consecutive arrivals."""
    return routes.compute_hub_pagerank(_read_arrivals(spark, data_dir))


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.flights_with_airport(read_dataset(spark, data_dir, "raw_flights"))
