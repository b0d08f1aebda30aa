"""Data quality checks for the marts and profiling of the raw layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    greatest,
    isnull,
    length,
    lit,
    to_date,
)

from flightmart.functions.numbers import sum_if, total
from flightmart.operators.bags import row_multiplicity
from flightmart.operators.constraints import check_not_null, check_unique
from flightmart.operators.joins import union_all
from flightmart.plans.marts import staging
from flightmart.sources.table import create_local_df
from flightmart.tables import CONTINENT_CODES, FLIGHT_KEY


def has_invalid_continent() -> Column:
    """Return a predicate matching cleaned rows with an unknown continent code. Nulls do not count as invalid."""
    return ~col("continent_code").isin(*CONTINENT_CODES)


def check_airports(airports: DataFrame) -> DataFrame:
    """Return a one-row quality summary of the airport dimension. Both violation counts are null if it is empty."""
    return airports.agg(
        F.count("*").alias("total_rows"),
        sum_if(isnull("airport_code")).alias("null_codes"),
        sum_if(has_invalid_continent()).alias("invalid_continents"),
    )


def check_flights(facts: DataFrame, passenger_count: str | None = None) -> DataFrame:
    """Return a one-row quality summary of ``facts``, using ``COPIES`` weights where present.

    Negative passenger counts are checked only when ``passenger_count`` names a column.
    """
    weight = row_multiplicity(facts)
    is_negative = col(passenger_count) < 0 if passenger_count else lit(False)
    return facts.agg(
        total(weight).alias("total_rows"),
        sum_if(isnull("departure_date"), weight).alias("null_dates"),
        sum_if(is_negative, weight).alias("negative_passengers"),
    )


def check_marts(airports: DataFrame, facts: DataFrame) -> DataFrame:
    """Union the results of ``check_airports`` and ``check_flights`` by position, using the former's column names."""
    airport_summary = check_airports(airports).select(
        lit("dim_airports").alias("table_name"), "*"
    )
    return airport_summary.union(check_flights(facts).select(lit("fact_flights"), "*"))


def check_publication_constraints(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Report not-null and unique constraint violations. Use ``constraints.enforce_constraints`` to fail on them."""
    flights = staging.clean(raw)
    return union_all(
        [
            check_not_null(flights, "raw_flights", FLIGHT_KEY),
            check_unique(flights, "raw_flights", FLIGHT_KEY),
            check_not_null(versions, "passenger_versions", ["passenger_id"]),
            check_unique(versions, "passenger_versions", ["passenger_key"]),
            check_unique(
                versions.filter("_is_current"),
                "passenger_versions",
                ["passenger_id"],
                "unique_current",
            ),
        ]
    )


def compute_load_quality(raw: DataFrame, alert_pct: int = 10) -> DataFrame:
    """Count violations per load date, setting ``alert`` when over ``alert_pct`` percent of rows fail any check."""
    violations = {
        "null_passengers": isnull("passenger_id"),
        "null_codes": isnull("airport_code"),
        "null_dates": isnull("departure_date"),
        "negative_ages": col("age") < 0,
        "invalid_continents": has_invalid_continent(),
    }
    return (
        staging.clean(raw)
        .withColumns(violations)
        .groupBy(to_date("_loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("total_rows"),
            *(count_if(name).alias(name) for name in violations),
            count_if(greatest(*violations)).alias("bad_rows"),
        )
        .withColumn("alert", col("bad_rows") * 100 > col("total_rows") * alert_pct)
    )


def summarise_late_arrivals(flights: DataFrame, allowed_lag_days: int = 1) -> DataFrame:
    """Count, per load date, late-arriving and future-dated records and the report dates restated by late data."""
    load_date = to_date("_loaded_at")
    lag = col("lag")
    count = col("count")
    return (
        flights.groupBy(
            load_date.alias("load_date"),
            datediff(load_date, "departure_date").alias("lag"),
        )
        .count()
        .groupBy("load_date")
        .agg(
            F.sum(count).alias("flights"),
            sum_if(lag > allowed_lag_days, count).alias("late_flights"),
            sum_if(lag < 0, count).alias("future_flights"),
            count_if(lag > allowed_lag_days).alias("restated_days"),
            F.max(lag).cast("bigint").alias("max_lag_days"),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, exact distinct count, space-padded row count and maximum length.

    All metrics are derived from value counts computed in a single scan.
    """
    value_counts = (
        df.selectExpr(*(f"string(`{name}`) AS `{name}`" for name in columns))
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so that every column appears in the profile of an empty table.
    zero_counts = create_local_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        value_counts.schema.toDDL(),
    )
    value, count = col("value"), col("count")
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            sum_if(value.isNull(), count).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            sum_if(value.startswith(" ") | value.endswith(" "), count).alias(
                "padded_rows"
            ),
            F.max(length(value)).cast("bigint").alias("max_length"),
        )
    )
