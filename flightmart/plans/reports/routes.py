"""Traffic between airports. Records have no origin airport, so it is inferred from consecutive arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    struct,
    trunc,
)

from flightmart.operators.graph import page_rank
from flightmart.operators.skew import hot_keys
from flightmart.session import run_concurrently
from flightmart.sources.scratch import materialize


def moves(arrivals: DataFrame) -> DataFrame:
    """Return one row per pair of a passenger's consecutive visits to different airports.

    Visits are ordered by date and airport code. Duplicate visits are adjacent and share an airport,
    so they produce no move and need no deduplication.
    """
    visits = arrivals.select(
        "passenger_id", struct("departure_date", "airport_code").alias("visit")
    )
    if skewed_keys := hot_keys(visits, "passenger_id"):
        is_skewed = col("passenger_id").isin(skewed_keys)
        visit_pairs = _add_previous_visit(visits.filter(~is_skewed)).union(
            _add_previous_visit_by_month(visits.filter(is_skewed))
        )
    else:
        visit_pairs = _add_previous_visit(visits)
    return visit_pairs.filter("previous.airport_code != visit.airport_code").selectExpr(
        "passenger_id",
        "previous.airport_code AS from_airport",
        "visit.airport_code AS to_airport",
        "datediff(visit.departure_date, previous.departure_date) AS gap_days",
    )


def route_traffic(arrivals: DataFrame) -> DataFrame:
    """Aggregate moves, distinct passengers and days between visits per origin-destination pair."""
    return (
        moves(arrivals)
        .groupBy("from_airport", "to_airport")
        .agg(
            count("*").alias("moves"),
            count_distinct("passenger_id").alias("passengers"),
            count_if(col("gap_days") == 0).alias("same_day_moves"),
            avg("gap_days").alias("avg_gap_days"),
        )
    )


def compute_hub_pagerank(arrivals: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each airport's inbound and outbound move counts and its route graph PageRank (``hub_score``)."""
    routes = (
        moves(arrivals)
        .groupBy("from_airport", "to_airport")
        .count()
        .toDF("src", "dst", "weight")
    )
    airports, routes = run_concurrently(
        arrivals.sparkSession,
        lambda: materialize(arrivals.selectExpr("airport_code AS node").distinct()),
        lambda: materialize(routes),
    )
    degrees = (
        routes.selectExpr(
            "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, moves_in, moves_out)"
        )
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    return (
        page_rank(airports, routes, iterations)
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS airport_code", "moves_in", "moves_out", "score AS hub_score"
        )
        .fillna(0, ["moves_in", "moves_out"])
    )


def _previous_visit() -> Column:
    return lag("visit").over(Window.partitionBy("passenger_id").orderBy("visit"))


def _add_previous_visit(visits: DataFrame) -> DataFrame:
    return visits.withColumn("previous", _previous_visit())


def _add_previous_visit_by_month(visits: DataFrame) -> DataFrame:
    """Like ``_add_previous_visit``, but for skewed passenger ids with too many visits for one task.

    Each passenger-month partition has at most one distinct visit per day and airport. Only the
    first and last visits of each month enter the second window, which links across months.
    """
    month_window = Window.partitionBy("passenger_id", "month").orderBy("visit")
    within_month = (
        visits.distinct()
        .withColumn("month", trunc("visit.departure_date", "month"))
        .withColumns(
            {
                "previous": lag("visit").over(month_window),
                "next": lead("visit").over(month_window),
            }
        )
    )
    across_months = (
        within_month.filter("previous IS NULL OR next IS NULL")
        .withColumn("earlier", _previous_visit())
        .filter("previous IS NULL")
    )
    return within_month.select(*visits.columns, "previous").union(
        across_months.select(*visits.columns, "earlier")
    )
