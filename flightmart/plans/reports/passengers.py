"""Passenger reports: passenger mix, frequent flyers and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from flightmart.operators.ranking import top_per_group
from flightmart.plans.marts import staging
from flightmart.plans.marts.star import weight_by_dimension
from flightmart.plans.reports.measures import count_statuses
from flightmart.plans.reports.trends import trailing_days_window
from flightmart.sources.scratch import materialize
from flightmart.sources.table import Table

AGE_BANDS = ((0, 17), (18, 39), (40, 64), (65, 120))

# 2^14 HyperLogLog registers: a standard error of about 0.8%, in at most 16 kB per sketch.
_SKETCH_PRECISION = 14

DAILY_PASSENGERS = Table(
    "marts.daily_passengers",
    {
        "continent_code": "string",
        "departure_date": "date",
        "flights": "bigint",
        "passengers": "binary",
    },
)


def age_band(age: Column) -> Column:
    """Return the label of the ``AGE_BANDS`` range containing ``age``, or ``unknown`` if none does."""
    bands = [when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS]
    return coalesce(*bands, lit("unknown"))


def passenger_mix(raw: DataFrame) -> DataFrame:
    """Count facts and distinct passengers by gender, age band and ticket type, with all subtotals.

    ``summed_over`` is a bitmask of the rolled-up columns: 4 gender, 2 age band, 1 ticket type.
    ``cube`` with a distinct count would shuffle each passenger eight times. Exploding the
    grouping sets keeps a passenger's rows in one partition, where they are aggregated without a shuffle.
    """
    grouping_bits = {"gender": 4, "age_band": 2, "ticket_type": 1}
    # Materialize so that the planner knows the table is small and avoids shuffling flights by airport code.
    airports = materialize(staging.stg_airports(raw))
    flights = weight_by_dimension(
        staging.flights_with_airport(raw), airports, "airport_code"
    )
    demographics = (
        staging.stg_passengers(raw)
        .groupBy("passenger_id", "gender", age_band(col("age")).alias("age_band"))
        .agg(count("*").alias("descriptions"))
    )
    group_columns = [
        expr(f"IF(summed_over & {bit} = 0, {name}, NULL)").alias(name)
        for name, bit in grouping_bits.items()
    ]
    return (
        count_statuses(flights, "passenger_id", "ticket_type")
        .join(demographics, "passenger_id")
        .repartition("passenger_id")
        .withColumn(
            "summed_over", explode(sequence(lit(0), lit(sum(grouping_bits.values()))))
        )
        .groupBy("passenger_id", "summed_over", *group_columns)
        .agg(
            *(
                F.sum(col(name) * col("descriptions")).alias(name)
                for name in ("total_flights", "on_time")
            )
        )
        .groupBy("summed_over", *grouping_bits)
        .agg(
            F.sum("total_flights").alias("total_flights"),
            count("*").alias("passengers"),
            F.sum("on_time").alias("on_time"),
        )
    )


def frequent_flyers(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` passengers by trip count per continent. Duplicate records count as one trip."""
    trips = arrivals.select(
        "continent_code", "passenger_id", "airport_code", "departure_date"
    ).distinct()
    passenger_stats = trips.groupBy("continent_code", "passenger_id").agg(
        count("*").alias("trips"),
        count_distinct("airport_code").alias("airports"),
        F.min("departure_date").alias("first_date"),
        F.max("departure_date").alias("last_date"),
    )
    return top_per_group(
        passenger_stats, "continent_code", [desc("trips"), asc("passenger_id")], k
    )


def estimate_airport_passengers(arrivals: DataFrame) -> DataFrame:
    """Compute exact flight counts and approximate distinct passengers per airport in one small shuffle."""
    return arrivals.groupBy("airport_code").agg(
        count("*").alias("total_flights"),
        hll_sketch_estimate(_passenger_sketch()).alias("approx_passengers"),
    )


def build_daily_passenger_sketches(flights: DataFrame) -> DataFrame:
    """Build ``DAILY_PASSENGERS`` rows: a flight count and a passenger HLL sketch per continent and day.

    Sketches are mergeable, so late-arriving records can simply be aggregated and appended.
    """
    return flights.groupBy("continent_code", "departure_date").agg(
        count("*").alias("flights"), _passenger_sketch().alias("passengers")
    )


def estimate_rolling_passengers(daily_sketches: DataFrame, days: int = 28) -> DataFrame:
    """Compute flight counts and approximate distinct passengers per continent over the trailing ``days``."""
    window = trailing_days_window("continent_code", days)
    return daily_sketches.select(
        "continent_code",
        "departure_date",
        F.sum("flights").over(window).alias("total_flights"),
        hll_sketch_estimate(hll_union_agg("passengers").over(window)).alias(
            "approx_passengers"
        ),
    ).distinct()


def _passenger_sketch() -> Column:
    """Aggregate passenger ids into an HLL sketch, hashing them first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64("passenger_id"), _SKETCH_PRECISION)
