"""Role-scoped access to a warehouse through DataFrames or Spark SQL views."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from flightmart.functions.times import utc_now
from flightmart.operators.joins import union_all
from flightmart.plans.audit.access import recent_queries
from flightmart.plans.marts import staging
from flightmart.plans.marts.star import row_counts
from flightmart.plans.quality.checks import check_marts
from flightmart.plans.reports.airports import (
    busiest_airports,
    count_statuses_from_marts,
)
from flightmart.plans.security.coverage import active_policies
from flightmart.plans.security.policy import (
    is_admin,
    apply_row_policy,
    filter_facts_for_role,
)
from flightmart.sources.datasets import DATABASE, SCHEMAS, read_dataset
from flightmart.sources.table import create_local_df
from flightmart.sources.warehouse import Release, Warehouse
from flightmart.tables import ETL_LOG, MARTS, RAW_FLIGHTS

# Temporary views are shared across the Spark session, so only one statement may register them at a time.
_VIEW_BINDING_LOCK = threading.Lock()


@dataclass(frozen=True)
class AuditExport:
    """A data folder with the query log and policies, the ``database`` to audit, and the reference time."""

    folder: str
    database: str = DATABASE
    now: datetime | None = None


@dataclass
class RoleSession:
    """Runs SQL on a warehouse as ``role``, which may be changed between statements."""

    warehouse: Warehouse
    role: str
    audit: AuditExport | None = None

    def sql(self, statement: str) -> DataFrame:
        """Run a read-only ``statement`` against the role's views (see ``build_role_views``).

        Any other statement type raises a parse error. The views read the latest release and are
        registered for this statement only, so they cannot leak to another role.
        ``current_role()`` returns the role in upper case.
        """
        spark = self.warehouse.spark
        builders = _get_view_builders(self.warehouse.release(), self.role, self.audit)
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            statement.rstrip("; \t\r\n")
        )
        with _VIEW_BINDING_LOCK:
            try:
                _define_current_role(spark, self.role)
                for name in builders.keys() & set(
                    re.findall(r"\w+", statement.lower())
                ):
                    builders[name]().createOrReplaceTempView(name)
                return spark.sql(statement)
            finally:
                for name in builders:
                    spark.catalog.dropTempView(name)


def get_role_marts(release: Release, role: str) -> dict[str, DataFrame]:
    """Return the marts filtered to the role's airports, their fact rows, and the referenced passengers."""
    passengers, airports, facts = map(release.read, MARTS)
    if not is_admin(role):
        airports, facts = apply_row_policy(airports, role), filter_facts_for_role(
            facts, airports, role
        )
        passengers = filter_referenced_passengers(facts, passengers)
    return {
        "dim_passengers": passengers,
        "dim_airports": airports,
        "fact_flights": facts,
    }


def filter_referenced_passengers(facts: DataFrame, passengers: DataFrame) -> DataFrame:
    """Return the passenger dimension rows referenced by ``facts``."""
    return passengers.join(
        facts.select("passenger_key").distinct(), "passenger_key", "left_semi"
    )


def build_role_views(
    warehouse: Warehouse, role: str, audit: AuditExport | None = None
) -> dict[str, DataFrame]:
    """Return the latest release's tables and standard reports by name, with the row access policy applied.

    The raw layer, staging views, ETL log and both views of the ``audit`` export are empty for
    non-admin roles.
    """
    return {
        name: build()
        for name, build in _get_view_builders(warehouse.release(), role, audit).items()
    }


def count_visible_rows(warehouse: Warehouse, roles: Sequence[str]) -> DataFrame:
    """Count visible rows per role and stored mart as (``role_name``, ``table_name``, ``row_count``)."""
    release = warehouse.release()
    return union_all(
        row_counts(get_role_marts(release, role)).select(
            lit(role.upper()).alias("role_name"), "*"
        )
        for role in roles
    )


def _get_view_builders(
    release: Release, role: str, audit: AuditExport | None
) -> dict[str, Callable[[], DataFrame]]:
    spark = release.spark
    admin_filter = lit(is_admin(role))
    database, now = (audit.database, audit.now) if audit else (DATABASE, None)
    marts = cache(lambda: get_role_marts(release, role))

    def read_raw() -> DataFrame:
        return release.read(RAW_FLIGHTS).filter(admin_filter)

    def read_export(name: str) -> DataFrame:
        df = (
            read_dataset(spark, audit.folder, name)
            if audit
            else create_local_df(spark, [], SCHEMAS[name])
        )
        return df.filter(admin_filter)

    def build_access_log() -> DataFrame:
        recent_history = recent_queries(
            read_export("query_history"), database, now or utc_now(), days=30
        )
        return recent_history.drop("execution_status").orderBy(
            desc("start_time"), "query_id"
        )

    return {
        "airline_flights": read_raw,
        "stg_passengers": lambda: staging.stg_passengers(read_raw()),
        "stg_airports": lambda: staging.stg_airports(read_raw()),
        "stg_flights": lambda: staging.stg_flights(read_raw()),
        "dim_passengers": lambda: marts()["dim_passengers"],
        "dim_airports": lambda: marts()["dim_airports"],
        "fact_flights": lambda: marts()["fact_flights"],
        "etl_log": lambda: release.read(ETL_LOG).filter(admin_filter),
        "table_row_counts": lambda: row_counts(
            {**marts(), "raw_airline_flights": read_raw()}
        ),
        "airport_on_time": lambda: busiest_airports(
            count_statuses_from_marts(marts()["fact_flights"], marts()["dim_airports"])
        ),
        "data_quality_checks": lambda: check_marts(
            marts()["dim_airports"], marts()["fact_flights"]
        ),
        "access_log": build_access_log,
        "active_policies": lambda: active_policies(
            read_export("access_policies"), read_export("policy_bindings"), database
        ),
    }


def _define_current_role(spark: SparkSession, role: str) -> None:
    escaped_role = role.upper().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION current_role() RETURNS STRING RETURN '{escaped_role}'"
    )
