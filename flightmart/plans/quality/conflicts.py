"""Natural key conflicts: keys with multiple attribute versions, and passengers with multiple ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from flightmart.functions.choice import top_ranked_row, struct_field_paths
from flightmart.operators.graph import connected_components
from flightmart.operators.joins import join_summary
from flightmart.plans.marts import staging
from flightmart.sources.scratch import materialize
from flightmart.tables import AIRPORT_ATTRIBUTES, AIRPORT_COLUMNS, PASSENGER_ATTRIBUTES


def find_natural_key_conflicts(raw: DataFrame) -> DataFrame:
    """Find passenger ids and airport codes with conflicting attributes, and count the flights they fan out."""
    passengers = _find_key_conflicts(
        staging.passenger_records(raw),
        "passenger",
        "passenger_id",
        PASSENGER_ATTRIBUTES,
    )
    airports = _find_key_conflicts(
        staging.airport_records(raw), "airport", "airport_code", AIRPORT_ATTRIBUTES
    )
    return passengers.union(airports)


def build_airport_golden_records(raw: DataFrame) -> DataFrame:
    """Select one whole record per airport code, preferring the fewest nulls, then the most frequent."""
    versions = (
        staging.airport_records(raw)
        .groupBy(*AIRPORT_COLUMNS)
        .agg(count("*").alias("support"))
    )
    null_count = sum(isnull(name).cast("int") for name in AIRPORT_ATTRIBUTES)
    record_columns = [*AIRPORT_ATTRIBUTES, "support"]
    return (
        versions.groupBy("airport_code")
        .agg(
            top_ranked_row(record_columns, null_count, -col("support")).alias("best"),
            count("*").alias("versions"),
        )
        .select("airport_code", *struct_field_paths("best", record_columns), "versions")
    )


def resolve_passenger_identities(passengers: DataFrame) -> DataFrame:
    """Map each passenger id to the smallest id and the size of its identity cluster.

    Ids match when their attributes are fully populated and identical, and matches are transitive.
    Linking each id only to its group's smallest id yields the same components as linking all pairs.
    """
    passengers = materialize(passengers)
    complete_records = passengers.filter(
        " AND ".join(f"string({name}) != ''" for name in PASSENGER_ATTRIBUTES)
    )
    match_groups = (
        complete_records.groupBy(*PASSENGER_ATTRIBUTES)
        .agg(F.min("passenger_id").alias("dst"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = join_summary(
        complete_records, match_groups, PASSENGER_ATTRIBUTES
    ).selectExpr("passenger_id AS src", "dst")
    components = connected_components(edges).withColumnRenamed("node", "passenger_id")
    clusters = components.groupBy("component").agg(
        F.min("passenger_id").alias("person"), count("*").alias("ids")
    )
    return (
        passengers.select("passenger_id")
        .distinct()
        .join(join_summary(components, clusters, ["component"]), "passenger_id", "left")
        .selectExpr(
            "passenger_id",
            "coalesce(person, passenger_id) AS person_id",
            "coalesce(ids, 1) AS cluster_size",
        )
    )


def _find_key_conflicts(
    records: DataFrame, dimension: str, key: str, attributes: Sequence[str]
) -> DataFrame:
    return (
        records.groupBy(key, *attributes)
        .agg(count_if(staging.is_flight()).alias("flights"))
        .groupBy(lit(dimension).alias("dimension"), col(key).alias("natural_key"))
        .agg(count("*").alias("versions"), F.sum("flights").alias("flights"))
        .filter("versions > 1")
    )
