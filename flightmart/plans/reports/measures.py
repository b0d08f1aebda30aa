"""Measures shared by all on-time reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightmart.functions.numbers import percent, sum_if
from flightmart.operators.bags import row_multiplicity
from flightmart.tables import DELAYED, ON_TIME

STATUS_COUNTS = ("total_flights", "on_time", "delayed")


def count_statuses(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``STATUS_COUNTS`` per group from weighted or unweighted flight rows.

    Statuses other than on time and delayed count only towards the total.
    """
    multiplicity = row_multiplicity(flights)
    status = col("flight_status")
    return flights.groupBy(*keys).agg(
        F.sum(multiplicity).alias("total_flights"),
        sum_if(status == ON_TIME, multiplicity).alias("on_time"),
        sum_if(status == DELAYED, multiplicity).alias("delayed"),
    )


def sum_status_counts() -> list[Column]:
    """Return aggregate expressions that sum ``STATUS_COUNTS`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in STATUS_COUNTS]


def with_on_time_pct(counts: DataFrame) -> DataFrame:
    """Add ``on_time_pct``: on-time flights as a percentage of all flights, regardless of status."""
    return counts.withColumn(
        "on_time_pct", percent(col("on_time"), col("total_flights"))
    )
