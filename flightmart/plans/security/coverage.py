"""Row access policy coverage: which tables are protected, and which reads bypassed the policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, upper

from flightmart.functions.numbers import total
from flightmart.plans.audit.access import deduplicate_queries, table_reads
from flightmart.plans.security.policy import resolve_grants


def active_policies(
    policies: DataFrame, bindings: DataFrame, database: str
) -> DataFrame:
    """Return the policies in ``database``, one row per binding whose constraint name matches the policy name."""
    return (
        policies.filter(col("policy_database") == database)
        .join(bindings, col("policy_name") == col("constraint_name"))
        .select(
            "policy_name", "policy_schema", "signature", "table_name", "column_names"
        )
    )


def find_unprotected_table_reads(
    history: DataFrame, active_policies: DataFrame, database: str
) -> DataFrame:
    """Summarise reads of tables not covered by ``active_policies``, per table and role."""
    reads = table_reads(history, database)
    return (
        deduplicate_queries(
            reads, "table_name", "role_name", "user_name", "rows_produced", "start_time"
        )
        .groupBy(
            upper("table_name").alias("table_name"),
            upper("role_name").alias("role_name"),
        )
        .agg(
            count("*").alias("queries"),
            count_distinct("user_name").alias("users"),
            total("rows_produced").alias("rows_produced"),
            F.max("start_time").alias("last_read_at"),
        )
        .join(
            _get_protected_tables(active_policies),
            expr("table_name = protected_table"),
            "left_anti",
        )
    )


def find_unentitled_reads(
    history: DataFrame,
    active_policies: DataFrame,
    entitlements: DataFrame,
    database: str,
) -> DataFrame:
    """Find queries that returned rows from a protected table under a role with no entitlements."""
    entitled_roles = resolve_grants(entitlements).selectExpr(
        "role_name AS entitled_role"
    )
    unentitled_reads = (
        table_reads(history, database)
        .filter("rows_produced > 0")
        .join(
            _get_protected_tables(active_policies),
            expr("upper(table_name) = protected_table"),
            "left_semi",
        )
        .join(entitled_roles, expr("upper(role_name) = entitled_role"), "left_anti")
    )
    return deduplicate_queries(
        unentitled_reads,
        "user_name",
        "role_name",
        "table_name",
        "start_time",
        "rows_produced",
    )


def summarise_entitlement_usage(
    recent_queries: DataFrame, entitlements: DataFrame
) -> DataFrame:
    """Summarise each entitled role's usage in ``recent_queries``. Roles flagged ``unused`` can be revoked."""
    roles = resolve_grants(entitlements).select("role_name", "all_rows").distinct()
    usage = (
        deduplicate_queries(recent_queries, "role_name", "user_name", "start_time")
        .groupBy(upper("role_name").alias("role_name"))
        .agg(
            count("*").alias("queries"),
            count_distinct("user_name").alias("users"),
            F.max("start_time").alias("last_used_at"),
        )
    )
    roles_with_usage = roles.join(usage, "role_name", "left").fillna(
        0, ["queries", "users"]
    )
    return roles_with_usage.withColumn("unused", col("queries") == 0)


def _get_protected_tables(active_policies: DataFrame) -> DataFrame:
    return active_policies.select(upper("table_name").alias("protected_table"))
