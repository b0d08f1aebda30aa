"""Row access policy: regional roles see one continent, administrators see all rows, and other roles see none.

The policy only filters what this library returns. It is not a security boundary: anyone who can read
the warehouse's files can read all rows, so direct access must be restricted with storage permissions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when

from flightmart.operators.joins import null_safe_join

# Regional roles are restricted to one continent; admin roles can see every row.
CONTINENT_BY_ROLE = {"ROLE_JAPAN": "ASIA", "ROLE_USA": "NAM"}
ADMIN_ROLES = ("ACCOUNTADMIN", "SYSADMIN")


def is_admin(role: str) -> bool:
    return role.upper() in ADMIN_ROLES


def may_see(role: str, column: str = "continent_code") -> Column:
    """Return a non-null predicate for whether ``role`` (case-insensitive) can see the continent in ``column``."""
    if continent := CONTINENT_BY_ROLE.get(role.upper()):
        return col(column).eqNullSafe(continent)
    return lit(is_admin(role))


def apply_row_policy(
    df: DataFrame, role: str, column: str = "continent_code"
) -> DataFrame:
    """Return the rows visible to ``role``. The filter is pushed down, or constant-folded for administrators."""
    return df.filter(may_see(role, column))


def filter_facts_for_role(
    facts: DataFrame, airports: DataFrame, role: str
) -> DataFrame:
    """Return the stored facts whose airport row is visible to ``role``. The semi join prevents fan-out."""
    return facts.join(
        apply_row_policy(airports, role), "airport_key", "left_semi"
    ).select(*facts.columns)


def apply_row_policy_per_role(
    df: DataFrame, roles: Sequence[str], column: str = "continent_code"
) -> DataFrame:
    """Apply the row policy for several roles in one pass.

    Each row is emitted once per role that can see it, with ``role_name`` in upper case.
    """
    role_names = dict.fromkeys(role.upper() for role in roles)
    allowed_roles = array(*(when(may_see(name, column), name) for name in role_names))
    return df.select(explode(allowed_roles).alias("role_name"), "*").filter(
        "role_name IS NOT NULL"
    )


def resolve_grants(entitlements: DataFrame) -> DataFrame:
    """Reduce an entitlement table to its effective grants, so that at most one matches a given role and row.

    A role has either one grant with ``all_rows``, or one per continent, or none.
    """
    declared_grants = (
        entitlements.filter(
            "role_name IS NOT NULL AND (all_rows OR continent_code IS NOT NULL)"
        )
        .selectExpr(
            "upper(role_name) AS role_name",
            "IF(all_rows, NULL, continent_code) AS continent_code",
            "all_rows IS TRUE AS all_rows",
        )
        .distinct()
    )
    has_full_access = expr("bool_or(all_rows) OVER (PARTITION BY role_name)")
    return (
        declared_grants.withColumn("widest", has_full_access)
        .filter("all_rows = widest")
        .drop("widest")
    )


def apply_grants(
    df: DataFrame, grants: DataFrame, column: str = "continent_code"
) -> DataFrame:
    """Like ``apply_row_policy_per_role``, but driven by ``grants``, the output of ``resolve_grants``.

    Each row is exploded into two lookup keys, one for its continent and one for all-rows grants. This
    allows an equi-join, whereas an OR condition would compare every row with every grant.
    Streaming DataFrames are also supported.
    """
    keyed_rows = df.withColumn(
        "_all_rows", explode(array(lit(True), lit(False)))
    ).withColumn("_continent", when(~col("_all_rows"), col(column)))
    keyed_grants = grants.selectExpr(
        "role_name", "all_rows AS _all_rows", "continent_code AS _continent"
    )
    return null_safe_join(keyed_rows, keyed_grants, ["_all_rows", "_continent"]).select(
        "role_name", *df.columns
    )


def entitlement_filter(
    df: DataFrame, entitlements: DataFrame, role: str, column: str = "continent_code"
) -> DataFrame:
    """Return the rows visible to ``role`` according to an entitlement table."""
    role_grants = resolve_grants(entitlements).filter(col("role_name") == role.upper())
    return apply_grants(df, role_grants, column).drop("role_name")
