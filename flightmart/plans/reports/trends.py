"""On-time performance over time and per pilot, computed from staged arrivals.

Flights are aggregated before window functions are applied, so window partition sizes are
bounded by the number of dates or airports, regardless of traffic volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, desc, lag, unix_date, when

from flightmart.operators.joins import join_summary
from flightmart.plans.marts.staging import flight_month
from flightmart.plans.reports.measures import (
    STATUS_COUNTS,
    count_statuses,
    sum_status_counts,
    with_on_time_pct,
)


def monthly_counts(arrivals: DataFrame) -> DataFrame:
    """Count flight statuses per airport and departure month."""
    return count_statuses(arrivals, "airport_code", flight_month())


def monthly_trend(arrivals: DataFrame) -> DataFrame:
    """Compute each airport's monthly on-time percentage, change from the prior calendar month and traffic rank."""
    airport_window = Window.partitionBy("airport_code").orderBy("flight_month")
    is_consecutive_month = lag("flight_month").over(airport_window) == add_months(
        "flight_month", -1
    )
    change = F.round(col("on_time_pct") - lag("on_time_pct").over(airport_window), 1)
    rank = F.rank().over(
        Window.partitionBy("flight_month").orderBy(desc("total_flights"))
    )
    return with_on_time_pct(monthly_counts(arrivals).drop("delayed")).withColumns(
        {
            "change_points": when(is_consecutive_month, change),
            "traffic_rank": rank.cast("bigint"),
        }
    )


def trailing_days_window(partition_column: str, days: int) -> WindowSpec:
    """Return a range window of ``days`` calendar days, up to and including the row's ``departure_date``."""
    return (
        Window.partitionBy(partition_column)
        .orderBy(unix_date("departure_date"))
        .rangeBetween(1 - days, 0)
    )


def rolling_on_time(arrivals: DataFrame, days: int = 28) -> DataFrame:
    """Compute each airport's daily flight count and its on-time percentage over the trailing ``days``."""
    window = trailing_days_window("airport_code", days)
    rolling_counts = count_statuses(arrivals, "airport_code", "departure_date").select(
        "airport_code",
        "departure_date",
        col("total_flights").alias("day_flights"),
        F.sum("total_flights").over(window).alias("total_flights"),
        F.sum("on_time").over(window).alias("on_time"),
    )
    return with_on_time_pct(rolling_counts)


def pilot_on_time(arrivals: DataFrame) -> DataFrame:
    """Compute each pilot's on-time performance and ``expected_on_time``, based on airport on-time rates.

    This baseline avoids penalising pilots who fly to airports with frequent delays.
    """
    airport_rates = count_statuses(arrivals, "airport_code").selectExpr(
        "airport_code", "on_time / total_flights AS share"
    )
    pilot_airport_counts = count_statuses(
        arrivals.filter("pilot_name IS NOT NULL"), "pilot_name", "airport_code"
    )
    pilot_stats = (
        join_summary(pilot_airport_counts, airport_rates, ["airport_code"])
        .groupBy("pilot_name")
        .agg(
            count("*").alias("airports"),
            *sum_status_counts(),
            F.sum(col("total_flights") * col("share")).alias("expected_on_time"),
        )
    )
    return with_on_time_pct(pilot_stats).select(
        "pilot_name", "airports", *STATUS_COUNTS, "on_time_pct", "expected_on_time"
    )
