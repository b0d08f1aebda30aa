"""Star schema joins.

Dimensions hold one row per distinct set of attributes, but flights join to them on the natural key.
Each flight therefore fans out to one fact per combination of matching passenger and airport rows.
Reports that only count facts use the fan-out as a weight instead of generating the combinations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, xxhash64

from flightmart.functions.numbers import total
from flightmart.operators.bags import COPIES, row_multiplicity
from flightmart.operators.joins import join_summary, union_all
from flightmart.operators.key_filters import flag_by_bloom_filter
from flightmart.plans.marts import staging
from flightmart.sources.warehouse import Release
from flightmart.tables import (
    DIM_AIRPORTS,
    DIM_PASSENGERS,
    FACT_FLIGHTS,
    FLIGHT_ATTRIBUTES,
    PASSENGER_ATTRIBUTES,
)


def key_lookup_join(
    flights: DataFrame,
    passengers: DataFrame,
    airports: DataFrame,
    keep_passenger_status: bool = False,
) -> DataFrame:
    """Build facts by replacing the natural keys in staged ``flights`` with surrogate keys.

    Unmatched flights are dropped. Both joins have plain tables on either side, so adaptive query
    execution can split skewed passenger or airport keys, and a dimension is broadcast only if its
    stored size allows.
    """
    status_columns = ["passenger_status"] if keep_passenger_status else []
    airport_keys = airports.select(
        col("airport_code").alias("arrival_airport_code"), "airport_key"
    )
    return (
        flights.join(passengers.select("passenger_id", "passenger_key"), "passenger_id")
        .join(airport_keys, "arrival_airport_code")
        .select(
            "passenger_key",
            "airport_key",
            "departure_date",
            *FLIGHT_ATTRIBUTES,
            *status_columns,
        )
    )


def star_join(marts: Release) -> DataFrame:
    """Join the fact table to the passenger and airport dimensions on their surrogate keys."""
    return (
        marts.read(FACT_FLIGHTS)
        .join(marts.read(DIM_PASSENGERS), "passenger_key")
        .join(marts.read(DIM_AIRPORTS), "airport_key")
    )


def passenger_fingerprints(raw: DataFrame) -> DataFrame:
    """Return ``stg_passengers`` with the attributes reduced to a 64-bit hash, enough to count rows per ID."""
    # xxhash64 skips nulls, so also hash a null indicator for each attribute.
    fingerprint = xxhash64(*PASSENGER_ATTRIBUTES, *map(isnull, PASSENGER_ATTRIBUTES))
    return (
        staging.passenger_records(raw)
        .select("passenger_id", fingerprint.alias("fingerprint"))
        .distinct()
    )


def weight_by_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Multiply each row's ``COPIES`` weight by the number of ``dimension`` rows that match its ``key``.

    ``dimension`` must be staged from the same raw rows. Every key is then guaranteed a match, so
    only the few duplicate keys need to be joined.
    """
    weight = row_multiplicity(df) * coalesce("_descriptions", lit(1))
    joined = join_summary(df, _find_duplicate_keys(dimension, key), [key], "left")
    return joined.withColumn(COPIES, weight).drop("_descriptions")


def weighted_group_counts(
    df: DataFrame, group_columns: Sequence[str], **dimensions: DataFrame
) -> DataFrame:
    """Return ``group_columns`` with a ``COPIES`` weight, applying ``weight_by_dimension`` for each dimension.

    ``dimensions`` maps each join key to its dimension. Only pre-aggregated rows are shuffled. Keys
    known to be unique in their dimension are set to null before aggregating, which collapses hot
    keys and eliminates most others. ``_rows`` holds the unweighted row count.
    """
    for key, dimension in dimensions.items():
        flagged = flag_by_bloom_filter(
            df, _find_duplicate_keys(dimension, key), key, "_may_conflict"
        )
        df = flagged.withColumn(key, when(col("_may_conflict"), col(key)))
    df = df.withColumn("_rows", lit(1))
    keys = list(dimensions)
    for index, key in enumerate(keys):
        aggregates = F.sum(row_multiplicity(df)).alias(COPIES), F.sum("_rows").alias(
            "_rows"
        )
        df = weight_by_dimension(
            df.groupBy(*group_columns, *keys[index:]).agg(*aggregates),
            dimensions[key],
            key,
        )
    return df.select(*group_columns, "_rows", COPIES)


def weight_by_all_dimensions(
    df: DataFrame, raw: DataFrame, *group_columns: str
) -> DataFrame:
    """Apply ``weighted_group_counts`` to ``df``, cleaned rows of ``raw``, with both dimensions staged from ``raw``."""
    passengers = passenger_fingerprints(raw)
    airports = staging.stg_airports(raw)
    return weighted_group_counts(
        df, group_columns, passenger_id=passengers, airport_code=airports
    )


def counted_facts(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the given fact table ``columns``, with each row's multiplicity in ``COPIES``."""
    return weight_by_all_dimensions(staging.flights_with_airport(raw), raw, *columns)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (``table_name``, ``row_count``) for each DataFrame, using ``COPIES`` weights where present."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            total(row_multiplicity(df)).alias("row_count"),
        )
        for name, df in tables.items()
    )


def _find_duplicate_keys(dimension: DataFrame, key: str) -> DataFrame:
    return (
        dimension.groupBy(key)
        .agg(count("*").alias("_descriptions"))
        .filter("_descriptions > 1")
    )
