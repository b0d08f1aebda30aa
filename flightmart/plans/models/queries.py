"""Predefined queries that train and apply a model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.marts import staging
from flightmart.plans.models import access_anomalies, delay_risk, demand, segments
from flightmart.sources.datasets import DATABASE, read_dataset


def delay_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Train a delay and cancellation risk model on the flights before ``cutoff`` and score the rest."""
    return delay_risk.backtest(
        staging.flights_with_airport(read_dataset(spark, data_dir, "raw_flights")),
        cutoff,
    )


def airport_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 1, 31)
) -> DataFrame:
    """Return a two-week forecast of each airport's daily arrivals alongside the actuals."""
    return demand.backtest(
        staging.flights_with_airport(read_dataset(spark, data_dir, "raw_flights")),
        first_day,
    )


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passengers into four segments by flight frequency, airport diversity and ticket class."""
    arrivals = staging.flights_with_airport(
        read_dataset(spark, data_dir, "raw_flights")
    )
    return segments.segment_passengers(segments.build_travel_profiles(arrivals))


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's daily activity by how far query hours, tables and volumes deviate from their baseline."""
    return access_anomalies.score_user_days(
        read_dataset(spark, data_dir, "query_history"), DATABASE
    )
