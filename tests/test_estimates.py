"""Compare sketch estimates with exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from flightmart.catalog import QUERIES
from flightmart.plans.marts import staging
from flightmart.plans.models import access_anomalies, delay_risk, demand, segments
from flightmart.plans.reports import passengers
from flightmart.sources.datasets import DATABASE, SCHEMAS, read_dataset
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal, select
from tests.samples import NOW, make_raw_df


def assert_counts_are_close(estimates: dict, exact_counts: dict) -> None:
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[group] - count), count) for group, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.95


def test_airport_passenger_estimates_are_within_tolerance_across_cardinalities(spark):
    exact_counts = {f"{count} passengers": count for count in (1, 40, 5000, 200_000)}
    arrivals_df = create_local_df(
        spark, list(exact_counts.items()), "airport_code string, size int"
    ).selectExpr("airport_code", "explode(sequence(1, size)) AS number")
    arrivals_df = arrivals_df.withColumn(
        "passenger_id", expr("IF(number = 1, '', string(number))")
    )
    estimates = dict(
        passengers.estimate_airport_passengers(arrivals_df.union(arrivals_df))
        .drop("total_flights")
        .collect()
    )
    assert estimates["1 passengers"] == 1
    assert_counts_are_close(estimates, exact_counts)


def test_rolling_passenger_estimates_are_within_tolerance(spark, medium_data):
    exact_counts = select(
        medium_data,
        """
        SELECT d.continent_code, d.departure_date, count(DISTINCT passenger_id)
        FROM (SELECT DISTINCT continent_code, departure_date FROM flights) d
        JOIN flights f ON f.continent_code IS NOT DISTINCT FROM d.continent_code
            AND d.departure_date - f.departure_date BETWEEN 0 AND 27
        GROUP BY ALL
        """,
    )
    estimates = (
        QUERIES["approx_passenger_reach"](spark, medium_data)
        .drop("total_flights")
        .collect()
    )
    assert_counts_are_close(
        *({row[:2]: row[2] for row in rows} for rows in (estimates, exact_counts))
    )


def test_late_arriving_data_can_be_appended_to_daily_sketches(spark):
    initial_df, late_df = (
        passengers.build_daily_passenger_sketches(
            staging.flights(make_raw_df(spark, *records))
        )
        for records in ([{}], [{}, {"passenger_id": "P2"}])
    )
    assert_rows_equal(
        passengers.estimate_rolling_passengers(initial_df.union(late_df)),
        [("ASIA", date(2023, 6, 8), 3, 2)],
    )


def test_latency_quantiles_are_within_rank_tolerance(spark, medium_data):
    groups = select(
        medium_data,
        """
        SELECT role_name, table_name, list(total_elapsed_time ORDER BY total_elapsed_time)
        FROM successful_queries WHERE total_elapsed_time IS NOT NULL GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[3:]
        for row in QUERIES["approx_query_latency"](spark, medium_data).collect()
    }
    for role, table, latencies in groups:
        for quantile, estimate in zip(
            (0.5, 0.95, 0.99), estimates[role, table], strict=True
        ):
            min_rank = math.floor((quantile - 0.005) * len(latencies))
            max_rank = math.ceil((quantile + 0.005) * len(latencies))
            assert estimate in latencies[max(min_rank - 1, 0) : max_rank]


def test_delay_risk_outperforms_base_rate_on_holdout(spark, medium_data):
    labeled_df = delay_risk.build_training_examples(
        staging.flights_with_airport(read_dataset(spark, medium_data, "raw_flights"))
    )
    base_rate = (
        labeled_df.where("departure_date < DATE '2024-01-01'")
        .agg(avg("disrupted"))
        .first()[0]
    )
    scored_pdf = (
        QUERIES["delay_risk_model"](spark, medium_data)
        .select("risk", "disrupted")
        .toPandas()
    )
    assert len(scored_pdf) >= 1000 and scored_pdf.risk.between(0, 1).all()
    assert ((scored_pdf.risk - scored_pdf.disrupted) ** 2).mean() <= 0.97 * (
        (base_rate - scored_pdf.disrupted) ** 2
    ).mean()


def test_demand_forecast_outperforms_recent_mean_baseline(spark, medium_data):
    date_filter = "departure_date BETWEEN DATE '2024-01-03' AND DATE '2024-01-30'"
    airport_means = dict(
        select(
            medium_data,
            f"SELECT airport_code, count(*) / 28 FROM arrivals WHERE {date_filter} GROUP BY 1",
        )
    )
    rows = QUERIES["airport_demand_forecast"](spark, medium_data).collect()
    assert all(0 <= row.forecast_flights < math.inf for row in rows)
    model_error = sum((row.forecast_flights - row.actual_flights) ** 2 for row in rows)
    assert model_error < sum(
        (airport_means.get(row.airport_code, 0) - row.actual_flights) ** 2
        for row in rows
    )


def test_backtests_do_not_leak_future_data(spark, small_data):
    arrivals_df = staging.flights_with_airport(
        read_dataset(spark, small_data, "raw_flights")
    )
    cutoff = date(2024, 1, 1)
    is_holdout = col("departure_date") >= cutoff
    status_swap = {"On Time": "Delayed", "Delayed": "On Time"}
    flipped_holdout_df = arrivals_df.where(is_holdout).replace(
        status_swap, subset=["flight_status"]
    )
    altered_df = (
        arrivals_df.where(~is_holdout)
        .union(flipped_holdout_df)
        .union(flipped_holdout_df)
    )
    for backtest in (delay_risk.backtest, demand.backtest):
        label_columns = ["flight_status", "disrupted", "actual_flights"]
        assert_rows_equal(
            backtest(altered_df, cutoff).drop(*label_columns),
            backtest(arrivals_df, cutoff).drop(*label_columns),
        )


def test_models_fall_back_to_defaults_without_usable_history(spark):
    arrivals_df = staging.flights_with_airport(
        make_raw_df(spark, {"departure_date": "1/1/0001"}, {"arrival_airport": "NEW"})
    )
    assert_rows_equal(
        delay_risk.backtest(arrivals_df, date.min).select("risk"), [(0.5,), (0.5,)]
    )
    assert_rows_equal(
        demand.backtest(arrivals_df, date(2023, 1, 1), days=2).select(
            "forecast_flights"
        ),
        [(0.0,), (0.0,)],
    )


def test_segments_explain_most_of_the_variance(spark, medium_data):
    segments_pdf = QUERIES["passenger_segments"](spark, medium_data).toPandas()
    features = segments_pdf[["premium_share"]].assign(
        often=np.log(segments_pdf.flights),
        widely=segments_pdf.airports / segments_pdf.flights,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    assert set(segments_pdf.segment) == {0, 1, 2, 3}
    assert (
        segments_pdf.groupby(["flights", "airports", "premium_share"])
        .segment.nunique()
        .max()
        == 1
    )
    within_cluster_sse = (
        ((features - features.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.5 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("distinct_points", [1, 2, 4])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, distinct_points
):
    premium_shares = [0.1, 0.100001, 0.100002, 1.0][:distinct_points]
    rows = [
        (f"P{i}", 3, 1, share) for i, share in enumerate(premium_shares + [0.1] * 50)
    ]
    profiles_df = create_local_df(
        spark,
        rows,
        "passenger_id string, flights bigint, airports bigint, premium_share double",
    )
    assert {
        row.segment for row in segments.segment_passengers(profiles_df).collect()
    } == set(range(distinct_points))


def test_segmentation_warns_when_unexplained_variance_exceeds_threshold(spark):
    profiles_df = spark.range(1, 30).selectExpr(
        "id AS flights", "1 AS airports", "0D AS premium_share"
    )
    with pytest.warns(UserWarning, match="best of 2 clusterings .* unexplained"):
        assert (
            segments.segment_passengers(
                profiles_df, max_unexplained=0.001, max_attempts=2
            ).count()
            == 29
        )


def test_flags_only_days_with_injected_anomalies(spark):
    """Inject anomalies into three user-days. A user who normally works at night must not be flagged."""
    rng = random.Random(5)
    anomalies = {(0, 3): "hours", (1, 9): "tables", (2, 20): "bytes_scanned"}

    def generate_query(user: int, day: int, query_no: int) -> tuple:
        anomaly_type = anomalies.get((user, day))
        hour = rng.choice(
            [2, 3] if anomaly_type == "hours" or user == 5 else [9, 10, 11, 14]
        )
        table = (
            "DIM_PASSENGERS"
            if anomaly_type == "tables"
            else rng.choice(["FACT_FLIGHTS", "DIM_AIRPORTS", None])
        )
        bytes_scanned = rng.randrange(1000, 3000) * (
            1000 if anomaly_type == "bytes_scanned" else 1
        )
        start_time = NOW + timedelta(days=day, hours=hour)
        query_id = f"{user} {day} {query_no}"
        return (
            query_id,
            f"U{user}",
            "R",
            DATABASE,
            "S",
            table,
            "",
            start_time,
            None,
            1,
            9,
            bytes_scanned,
            "SUCCESS",
        )

    query_history = [
        generate_query(user, day, n)
        for user in range(6)
        for day in range(30)
        for n in range(rng.randrange(8, 14))
    ]
    scores_df = access_anomalies.score_user_days(
        create_local_df(spark, query_history * 2, SCHEMAS["query_history"]), DATABASE
    )
    assert_rows_equal(
        scores_df.where("flagged").select("user_name", "activity_date", "main_reason"),
        [
            (f"U{user}", NOW.date() + timedelta(days=day), reason)
            for (user, day), reason in anomalies.items()
        ],
    )
