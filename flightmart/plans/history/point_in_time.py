"""Point-in-time join of flights to the passenger version valid at the start of the departure date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    struct,
    to_date,
    unix_date,
)

from flightmart.operators.intervals import aggregate_overlaps
from flightmart.operators.joins import join_summary
from flightmart.operators.ranking import top_per_group
from flightmart.session import run_concurrently
from flightmart.sources.scratch import materialize

_END_DAY_SENTINEL = (date.max - date(1970, 1, 1)).days + 1


def flights_with_versions(
    flights: DataFrame, versions: DataFrame, max_array_size: int = 32
) -> DataFrame:
    """Return exactly one row per flight with its version's key, age and nationality, or nulls if unmatched.

    Overlapping versions are resolved by latest start, then highest key. Each passenger's latest
    ``max_array_size`` versions are joined as one array and filtered per row, so flights are shuffled
    only once. Passengers with longer histories also go through an interval join over all their versions.
    """
    intervals = versions.filter("_valid_from IS NOT NULL").select(
        "passenger_id",
        _ceil_to_day("_valid_from").alias("start"),
        coalesce(_ceil_to_day("_valid_to"), lit(_END_DAY_SENTINEL)).alias("end"),
        struct("_valid_from", "passenger_key", "age", "nationality").alias("version"),
    )
    flights = flights.select("passenger_id", "departure_date", "airport_code")

    recent_versions = (
        top_per_group(intervals, "passenger_id", [desc("version")], max_array_size)
        .groupBy("passenger_id")
        .agg(collect_list(struct("version", "start", "end")).alias("history"))
    )
    day = unix_date("departure_date")
    valid_versions = F.filter(
        "history", lambda interval: (interval["start"] <= day) & (day < interval["end"])
    )
    matched = join_summary(flights, recent_versions, ["passenger_id"], "left").select(
        *flights.columns, array_max(valid_versions)["version"].alias("chosen")
    )

    long_history_ids = materialize(
        intervals.groupBy("passenger_id").count().filter(col("count") > max_array_size)
    )
    if not long_history_ids.isEmpty():
        daily_versions = _version_per_day(flights, intervals, long_history_ids)
        matched = join_summary(
            matched, daily_versions, ["passenger_id", "departure_date"], "left"
        )
        matched = matched.withColumn("chosen", coalesce("version", "chosen"))
    return matched.select(
        *flights.columns, "chosen.passenger_key", "chosen.age", "chosen.nationality"
    )


def _version_per_day(
    flights: DataFrame, intervals: DataFrame, passenger_ids: DataFrame
) -> DataFrame:
    """Return the latest valid ``version``, if any, per departure date for each of ``passenger_ids``."""
    day = unix_date("departure_date")
    flight_days = flights.select(
        "passenger_id", "departure_date", day.alias("start"), day.alias("end")
    ).distinct()
    filtered_days, filtered_intervals = run_concurrently(
        flights.sparkSession,
        lambda: materialize(
            flight_days.join(passenger_ids, "passenger_id", "left_semi")
        ),
        lambda: materialize(intervals.join(passenger_ids, "passenger_id", "left_semi")),
    )
    return aggregate_overlaps(
        filtered_days, filtered_intervals, ["passenger_id"], {"version": F.max}
    )


def _ceil_to_day(timestamp_column: str) -> Column:
    """Round ``timestamp_column`` up to a day boundary, expressed as days since the Unix epoch."""
    return (
        unix_date(to_date(col(timestamp_column) - lit(timedelta(microseconds=1)))) + 1
    )
