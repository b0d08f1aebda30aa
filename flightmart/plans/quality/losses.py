"""Reconciliation of raw rows with the fact table, accounting for dropped rows and join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, regexp_replace, struct, when

from flightmart.functions.numbers import percent, sum_if
from flightmart.functions.times import is_valid_date
from flightmart.operators.bags import COPIES
from flightmart.plans.marts import staging
from flightmart.plans.marts.star import weight_by_all_dimensions
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import FLIGHT_COLUMNS, RAW_FLIGHTS

DROPPED_FLIGHTS = Table(
    "audit.dropped_flights", {"reason": "string", **RAW_FLIGHTS.columns}
)


def drop_reason() -> Column:
    """Return the first reason a raw row is excluded from the fact table, or null if it is included."""
    return (
        when(isnull("passenger_id"), "no_passenger")
        .when(isnull("departure_date"), "no_date")
        .when(~is_valid_date(col("departure_date")), "bad_date")
        .when(isnull("arrival_airport"), "no_airport")
    )


def quarantine_dropped_flights(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the full raw rows excluded from the fact table, and return it."""
    dropped = raw.withColumn("reason", drop_reason()).filter("reason IS NOT NULL")
    with warehouse.load() as load:
        return load.replace(DROPPED_FLIGHTS, dropped).rows


def profile_unparseable_dates(raw: DataFrame) -> DataFrame:
    """Count unparseable dates by source file and format pattern, masking each digit as 9.

    Many rows with the same pattern indicate an upstream format change.
    """
    date_pattern = regexp_replace("departure_date", "[0-9]", "9")
    return (
        raw.filter(~is_valid_date(col("departure_date")))
        .groupBy("_source_file", date_pattern.alias("date_shape"))
        .agg(count("*").alias("raw_rows"), F.min("departure_date").alias("example"))
    )


def count_redelivered_records(raw: DataFrame) -> DataFrame:
    """Count each source file's flights and its duplicates, which are double-counted in the fact table.

    A record counts as new in the earliest loaded file, with ties broken by file name.
    """
    flights = staging.flights(raw)
    first_deliveries = flights.groupBy(*FLIGHT_COLUMNS).agg(
        F.min(struct("_loaded_at", "_source_file")).alias("first")
    )
    new_counts = first_deliveries.groupBy("first._source_file").agg(
        count("*").alias("new_flights")
    )
    total_counts = flights.groupBy("_source_file").agg(count("*").alias("flights"))
    duplicate_count = col("flights") - col("new_flights")
    return (
        total_counts.join(new_counts, "_source_file", "left")
        .fillna(0, "new_flights")
        .withColumns(
            {
                "repeated_flights": duplicate_count,
                "repeated_pct": percent(duplicate_count, col("flights")),
            }
        )
    )


def reconcile_row_counts(raw: DataFrame) -> DataFrame:
    """Count raw rows, dropped rows by reason, and resulting fact rows for each source file."""
    reason = col("reason")
    row_count = col("_rows")
    return (
        weight_by_all_dimensions(
            staging.clean(raw.withColumn("reason", drop_reason())),
            raw,
            "_source_file",
            "reason",
        )
        .groupBy("_source_file")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            sum_if(reason == "no_passenger", row_count).alias("no_passenger"),
            sum_if(reason.isin("no_date", "bad_date"), row_count).alias("bad_date"),
            sum_if(reason == "no_airport", row_count).alias("no_airport"),
            sum_if(reason.isNull(), row_count).alias("matched_rows"),
            sum_if(reason.isNull(), col(COPIES)).alias("fact_rows"),
        )
        .withColumn("extra_facts", col("fact_rows") - col("matched_rows"))
    )
