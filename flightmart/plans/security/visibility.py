"""Per-role visibility under the row access policy, and checks for data leaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    least,
    when,
)

from flightmart.operators.ranking import top_per_group
from flightmart.plans.marts import staging
from flightmart.plans.reports.airports import traffic_sort_order, on_time_by_name
from flightmart.plans.security import policy
from flightmart.sources.scratch import materialize
from flightmart.tables import FLIGHT_ATTRIBUTES

# Row count of the full airport dimension, all of which must be visible to an administrator.
EXPECTED_AIRPORT_COUNT = 9154


def count_visible_airports(airports: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Count visible airport rows by role and continent name."""
    visible_airports = policy.apply_row_policy_per_role(airports, roles)
    return visible_airports.groupBy("role_name", "continent_name").agg(
        count("*").alias("airport_count")
    )


def get_visible_flights(raw: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Return the flights visible to each role, based on the airport row's continent, not the raw record's."""
    airports = policy.apply_row_policy_per_role(
        staging.stg_airports(raw).select("airport_code", "continent_code"), roles
    )
    flight_cols = ["departure_date", *FLIGHT_ATTRIBUTES]
    return (
        staging.flights_with_airport(raw)
        .select("passenger_id", "airport_code", *flight_cols)
        # Every flight has a passenger. A left join prevents the planner from broadcasting the flights,
        # which it mistakes for the smaller side because they have only a few compressed columns.
        .join(
            staging.stg_passengers(raw).select("passenger_id"), "passenger_id", "left"
        )
        .join(airports, "airport_code")
        .select(
            "role_name", "passenger_id", "airport_code", "continent_code", *flight_cols
        )
    )


def busiest_airports_by_role(
    status_counts: DataFrame, roles: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the on-time report for each role's ``k`` busiest airports, using only visible fact rows."""
    on_time_stats = on_time_by_name(
        policy.apply_row_policy_per_role(status_counts, roles), "role_name"
    )
    return top_per_group(on_time_stats, "role_name", traffic_sort_order(), k)


def count_entitled_rows(status_counts: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Count the airports and fact rows visible under an entitlement table, by role and continent."""
    continent_counts = status_counts.groupBy("continent_code").agg(
        count("*").alias("visible_airports"),
        F.sum("total_flights").alias("visible_facts"),
    )
    return policy.apply_grants(continent_counts, policy.resolve_grants(entitlements))


def verify_policy(
    airports: DataFrame, expected_total: int = EXPECTED_AIRPORT_COUNT
) -> DataFrame:
    """Verify the row access policy in one scan and return one result row. A failed check does not raise.

    The check passes if both regional roles see airports on their continent and an administrator sees
    ``expected_total`` rows. It would also pass with no policy, so ``leaked_rows`` counts the rows that
    regional roles see on other continents. The continents are hard-coded to stay independent of the policy.
    """
    continent = col("continent_code")
    in_asia = continent.eqNullSafe("ASIA")
    in_north_america = continent.eqNullSafe("NAM")
    visible_to_japan = policy.may_see("ROLE_JAPAN")
    visible_to_usa = policy.may_see("ROLE_USA")
    counts = airports.agg(
        count_if(visible_to_japan & in_asia).alias("japan_count"),
        count_if(visible_to_usa & in_north_america).alias("usa_count"),
        count_if(policy.may_see("ACCOUNTADMIN")).alias("admin_count"),
        count_if(
            (visible_to_japan & ~in_asia) | (visible_to_usa & ~in_north_america)
        ).alias("leaked_rows"),
    )
    passed = (least("japan_count", "usa_count") > 0) & (
        col("admin_count") == expected_total
    )
    message = format_string(
        "RLS VERIFICATION %s: Japan=%d, USA=%d, Admin=%d",
        when(passed, "PASSED").otherwise("FAILED"),
        "japan_count",
        "usa_count",
        "admin_count",
    )
    return counts.withColumns({"passed": passed, "message": message})


def find_shared_code_exposure(raw: DataFrame) -> DataFrame:
    """Find flights exposed to a regional role only because their airport code is also used on its continent.

    The airport code is the join key, so one visible airport record exposes every flight with that code.
    """
    code_continents = (
        staging.airport_records(raw).select("airport_code", "continent_code").distinct()
    )
    visible_codes = policy.apply_row_policy_per_role(
        code_continents, list(policy.CONTINENT_BY_ROLE)
    )
    # Materialize so that the planner sees how small this side is and filters the flights without a shuffle.
    exposed_codes = materialize(
        visible_codes.join(
            code_continents.toDF("airport_code", "own_continent"), "airport_code"
        )
        .filter("own_continent IS DISTINCT FROM continent_code")
        .drop("continent_code")
    )
    return (
        staging.flights_with_airport(raw)
        .join(exposed_codes, "airport_code")
        .filter("own_continent <=> continent_code")
        .groupBy("role_name", "airport_code", "own_continent")
        .agg(
            count("*").alias("exposed_flights"),
            count_distinct("passenger_id").alias("exposed_passengers"),
        )
    )
