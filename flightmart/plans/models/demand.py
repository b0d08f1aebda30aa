"""Top-down forecasting of daily arrivals per airport.

Most airports have too little traffic to estimate their own level or weekly seasonality. Both are
therefore estimated for the whole network, and the forecast is allocated to airports by share.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    floor,
    inline,
    lit,
    struct,
)

from flightmart.functions.numbers import sum_if
from flightmart.functions.times import date_literal
from flightmart.sources.scratch import materialize


def compute_daily_demand(arrivals: DataFrame) -> DataFrame:
    """Count flights per airport and day. Days without flights are omitted."""
    return arrivals.groupBy("airport_code", "departure_date").agg(
        count("*").alias("flights")
    )


def forecast_demand(
    demand: DataFrame,
    first_day: date,
    days: int = 14,
    level_weeks: int = 4,
    half_life_weeks: int = 13,
) -> DataFrame:
    """Return ``forecast_flights`` per airport and day, using only ``compute_daily_demand`` rows before ``first_day``.

    The network's weekly level is the mean over the last ``level_weeks``. Weekday and airport shares
    use the full history, exponentially weighted with a half-life of ``half_life_weeks``.
    """
    weeks_ago = floor((datediff(date_literal(first_day), "departure_date") - 1) / 7)
    history = demand.filter(col("departure_date") < date_literal(first_day)).withColumn(
        "weight", col("flights") * F.pow(0.5, weeks_ago / half_life_weeks)
    )
    weekday = F.weekday("departure_date")
    network_totals = history.agg(
        sum_if(weeks_ago < level_weeks, col("flights")),
        *(
            sum_if(weekday == weekday_index, col("weight"))
            for weekday_index in range(7)
        ),
    ).first()
    recent_flights, *weekday_weights = (value or 0 for value in network_totals)
    total_weight = sum(weekday_weights) or 1.0

    def forecast_network(day: date) -> float:
        return (
            recent_flights / level_weeks * weekday_weights[day.weekday()] / total_weight
        )

    network_forecasts = [
        struct(
            date_literal(day).alias("forecast_date"),
            lit(forecast_network(day)).alias("network_flights"),
        )
        for day in (first_day + timedelta(days=offset) for offset in range(days))
    ]
    return (
        history.groupBy("airport_code")
        .agg((F.sum("weight") / total_weight).alias("share"))
        .select("airport_code", "share", inline(array(*network_forecasts)))
        .selectExpr(
            "airport_code",
            "forecast_date",
            "share * network_flights AS forecast_flights",
        )
    )


def backtest(arrivals: DataFrame, first_day: date, days: int = 14) -> DataFrame:
    """Run ``forecast_demand`` from ``first_day`` and join the ``actual_flights`` for the same days."""
    demand = materialize(compute_daily_demand(arrivals))
    actuals = demand.filter(col("departure_date") >= date_literal(first_day))
    return (
        forecast_demand(demand, first_day, days)
        .join(
            actuals.withColumnRenamed("departure_date", "forecast_date"),
            ["airport_code", "forecast_date"],
            "left",
        )
        .selectExpr(
            "airport_code",
            "forecast_date",
            "coalesce(flights, 0) AS actual_flights",
            "forecast_flights",
        )
    )
