"""Predefined row-level security queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightmart.operators.joins import union_all
from flightmart.plans.audit.access import recent_queries
from flightmart.plans.marts.jobs import rebuild_marts
from flightmart.plans.marts.queries import stg_airports
from flightmart.plans.reports.airports import count_statuses_from_raw
from flightmart.plans.security import coverage, policy, views, visibility
from flightmart.plans.security.copies import RoleMartExports
from flightmart.sources.datasets import DATABASE, EXPORTED_AT, read_dataset
from flightmart.sources.scratch import new_scratch_path
from flightmart.sources.warehouse import Warehouse

_REGIONAL_AND_ADMIN_ROLES = (*policy.CONTINENT_BY_ROLE, "ACCOUNTADMIN")
_ALL_ROLES = (*policy.CONTINENT_BY_ROLE, *policy.ADMIN_ROLES, "PUBLIC")

# Statements run as each role in ``role_scoped_sql``. They apply no row filters of their own.
MART_TOTALS_SQL = {
    "airports": "SELECT continent_name, count(*) FROM dim_airports GROUP BY continent_name",
    "flights": "SELECT flight_status, count(*) FROM fact_flights GROUP BY flight_status",
    "passengers": (
        "SELECT nationality, count(DISTINCT passenger_id) FROM dim_passengers "
        "JOIN (SELECT DISTINCT passenger_key FROM fact_flights) USING (passenger_key) GROUP BY nationality"
    ),
}

# Pre-aggregate both views by table so that a heavily queried table contributes one row to the join.
POLICY_READS_SQL = """
WITH bound AS (
    SELECT policy_name, upper(table_name) AS table_name, count(*) AS bindings FROM active_policies GROUP BY 1, 2
), used AS (
    SELECT
        table_name,
        sum(queries) AS queries,
        count(DISTINCT user_name) AS users,
        count(DISTINCT role_name) AS roles,
        max(last_read_at) AS last_read_at
    FROM (
        -- Rows with one query_id are copies, so no query falls into two of these groups.
        SELECT
            upper(table_name) AS table_name,
            user_name,
            upper(role_name) AS role_name,
            count(DISTINCT query_id) AS queries,
            max(start_time) AS last_read_at
        FROM access_log
        GROUP BY 1, 2, 3
    )
    GROUP BY table_name
)
SELECT
    policy_name,
    table_name,
    bindings,
    coalesce(queries, 0) AS queries,
    coalesce(users, 0) AS users,
    coalesce(roles, 0) AS roles,
    last_read_at
FROM bound LEFT JOIN used USING (table_name)
"""


def row_policy_airports(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = _ALL_ROLES
) -> DataFrame:
    """Return the airports visible to each role under the row access policy."""
    return policy.apply_row_policy_per_role(stg_airports(spark, data_dir), roles)


def continent_counts_by_role(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = _ALL_ROLES
) -> DataFrame:
    """Count visible airports by role and continent name to test the row access policy."""
    return visibility.count_visible_airports(stg_airports(spark, data_dir), roles)


def secure_flights(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = (*_REGIONAL_AND_ADMIN_ROLES, "PUBLIC"),
) -> DataFrame:
    """Return each role's fact rows, restricted to flights to airports visible to that role."""
    return visibility.get_visible_flights(
        read_dataset(spark, data_dir, "raw_flights"), roles
    )


def on_time_by_role(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = _REGIONAL_AND_ADMIN_ROLES
) -> DataFrame:
    """Return the on-time report for the ten busiest airports visible to each role."""
    return visibility.busiest_airports_by_role(
        count_statuses_from_raw(read_dataset(spark, data_dir, "raw_flights")), roles
    )


def visible_row_counts(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = _ALL_ROLES
) -> DataFrame:
    """Build the marts and count the rows per mart visible through each role's views."""
    warehouse = Warehouse.temporary(spark)
    rebuild_marts(warehouse, read_dataset(spark, data_dir, "raw_flights"), EXPORTED_AT)
    return views.count_visible_rows(warehouse, roles)


def role_scoped_sql(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = _ALL_ROLES
) -> DataFrame:
    """Run the same SQL as each role, first on the prior load's marts and again after a rebuild."""
    warehouse = Warehouse.temporary(spark)
    sessions = [views.RoleSession(warehouse, role) for role in roles]
    results = []
    for load_no, dataset in enumerate(("raw_flights_prior", "raw_flights"), start=1):
        rebuild_marts(warehouse, read_dataset(spark, data_dir, dataset), EXPORTED_AT)
        results += [
            session.sql(statement)
            .select(lit(load_no), lit(session.role.upper()), lit(name), "*")
            .toDF("load_no", "role_name", "statement_name", "group_value", "total")
            for session in sessions
            for name, statement in MART_TOTALS_SQL.items()
        ]
    return union_all(results)


def audit_views_sql(
    spark: SparkSession, data_dir: str, role: str = "ACCOUNTADMIN"
) -> DataFrame:
    """Summarise reads of each row access policy's tables with one SQL query on the audit views."""
    audit = views.AuditExport(data_dir, DATABASE, EXPORTED_AT)
    return views.RoleSession(Warehouse.temporary(spark), role, audit).sql(
        POLICY_READS_SQL
    )


def publish_role_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a copy of the marts for each entitled role and report passenger exposure per export."""
    warehouse = Warehouse.temporary(spark)
    exports = RoleMartExports(spark, new_scratch_path(spark, "role-copies"))
    rebuild_marts(warehouse, read_dataset(spark, data_dir, "raw_flights"), EXPORTED_AT)
    exports.publish(warehouse.release(), read_dataset(spark, data_dir, "entitlements"))
    return exports.passenger_exposure()


def verify_rls(
    spark: SparkSession,
    data_dir: str,
    expected_total: int = visibility.EXPECTED_AIRPORT_COUNT,
) -> DataFrame:
    """Verify each role's visibility under the row access policy and report a pass/fail message."""
    return visibility.verify_policy(stg_airports(spark, data_dir), expected_total)


def entitlement_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airports and fact rows visible under the entitlement table, by role and continent."""
    status_counts = count_statuses_from_raw(
        read_dataset(spark, data_dir, "raw_flights")
    )
    return visibility.count_entitled_rows(
        status_counts, read_dataset(spark, data_dir, "entitlements")
    )


def shared_code_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights exposed to a regional role only because their airport code is also used on its continent."""
    return visibility.find_shared_code_exposure(
        read_dataset(spark, data_dir, "raw_flights")
    )


def active_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's row access policies with the tables and columns they are bound to."""
    policies = read_dataset(spark, data_dir, "access_policies")
    return coverage.active_policies(
        policies, read_dataset(spark, data_dir, "policy_bindings"), DATABASE
    )


def unprotected_table_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that are read without a row access policy, and the roles that read them."""
    history = read_dataset(spark, data_dir, "query_history")
    return coverage.find_unprotected_table_reads(
        history, active_policies(spark, data_dir), DATABASE
    )


def unentitled_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that returned rows from a protected table to a role with no entitlements."""
    history = read_dataset(spark, data_dir, "query_history")
    entitlements = read_dataset(spark, data_dir, "entitlements")
    return coverage.find_unentitled_reads(
        history, active_policies(spark, data_dir), entitlements, DATABASE
    )


def entitlement_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each entitled role's usage over the last 30 days to identify unused access."""
    recent_history = recent_queries(
        read_dataset(spark, data_dir, "query_history"), DATABASE, EXPORTED_AT, days=30
    )
    return coverage.summarise_entitlement_usage(
        recent_history, read_dataset(spark, data_dir, "entitlements")
    )
