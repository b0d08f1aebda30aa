"""Per-role exports of the star schema, so that storage permissions can enforce the row access policy.

Each export is a separate warehouse in the directory ``role=<URL-encoded name>`` and works with every
report. It has the marts' columns and keys, but only the rows that an entitlement table allows.
"""

from __future__ import annotations

from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count_distinct, lit

from flightmart.operators.bags import COPIES
from flightmart.operators.joins import union_all
from flightmart.operators.skew import hot_keys
from flightmart.plans.security.policy import resolve_grants
from flightmart.plans.security.views import filter_referenced_passengers
from flightmart.session import run_concurrently
from flightmart.sources.files import Folder
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Release, Warehouse
from flightmart.tables import (
    DIM_AIRPORTS,
    DIM_PASSENGERS,
    FACT_FLIGHTS,
    MARTS,
    PASSENGER_COLUMNS,
)

_ROLE_PREFIX = "role="
_ROWS_PER_TASK = 500_000


class RoleMartExports:
    """Manages the per-role mart exports under a root directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._root = Folder(spark, location)
        self._opened: dict[str, Warehouse] = {}

    def roles(self) -> list[str]:
        """List the roles that have an export directory."""
        return [
            unquote(path.rpartition(_ROLE_PREFIX)[2])
            for path in self._root.glob(f"{_ROLE_PREFIX}*")
        ]

    def of(self, role: str) -> Warehouse:
        """Return the export warehouse for ``role``, which must be in upper case."""
        location = f"{self._root.path}/{_ROLE_PREFIX}{quote(role, safe='')}"
        return self._opened.setdefault(role, Warehouse(self.spark, location))

    def publish(self, marts: Release, entitlements: DataFrame) -> None:
        """Overwrite every export. Roles that no longer have any entitlements get an empty export.

        Superseded files are deleted if this instance wrote them. Files from earlier runs stay readable
        until an operator removes the export's ``unused_folders``.
        """
        scopes = (
            resolve_grants(entitlements)
            .groupBy("role_name")
            .agg(bool_or("all_rows"), collect_set("continent_code"))
        )
        continents_by_role = {role: [] for role in self.roles()}
        continents_by_role |= {
            role: None if all_rows else codes
            for role, all_rows, codes in scopes.collect()
        }
        run_concurrently(
            self.spark,
            *(
                partial(_export_marts, marts, self.of(role), codes)
                for role, codes in continents_by_role.items()
            ),
        )

    def read(self, table: Table) -> DataFrame:
        """Union ``table`` across all exports, with ``role_name`` as the first column."""
        role_dfs = [
            ("", table.read(self.spark)),
            *((role, self.of(role).read(table)) for role in self.roles()),
        ]
        return union_all(
            df.select(lit(role).alias("role_name"), "*") for role, df in role_dfs
        )

    def passenger_exposure(self) -> DataFrame:
        """Return each export's passenger rows with their counts of ``facts`` and distinct ``airports`` in it."""
        releases = {"": Release(self.spark, {}, {})} | {
            role: self.of(role).release() for role in self.roles()
        }
        return union_all(
            run_concurrently(
                self.spark,
                *(
                    partial(_build_exposure_report, role, release)
                    for role, release in releases.items()
                ),
            )
        )


def _build_exposure_report(role: str, copy: Release) -> DataFrame:
    """Build the passenger exposure report for one export, sizing partitions by row count.

    Spark would size them by shuffle bytes, but these narrow rows take over ten times that in memory.
    """
    passengers, airports, facts = map(copy.read, MARTS)
    # Use at least two partitions, since Spark may reshuffle a single partition for the join.
    num_partitions = 2 + (facts.count() + passengers.count()) // _ROWS_PER_TASK
    passenger_stats = (
        _preaggregate_fact_keys(facts)
        .join(airports.select("airport_key", "airport_code"), "airport_key")
        .repartition(num_partitions, "passenger_key")
        .groupBy("passenger_key")
        .agg(
            F.sum(COPIES).alias("facts"),
            count_distinct("airport_code").alias("airports"),
        )
    )
    exposure = passengers.repartition(num_partitions, "passenger_key").join(
        passenger_stats, "passenger_key", "left"
    )
    count_columns = ["facts", "airports"]
    return exposure.select(
        lit(role).alias("role_name"), *PASSENGER_COLUMNS, *count_columns
    ).fillna(0, count_columns)


def _preaggregate_fact_keys(facts: DataFrame) -> DataFrame:
    """Return weighted passenger and airport key pairs, pre-aggregating hot passenger keys to avoid skew."""
    keys = ["passenger_key", "airport_key"]
    weighted_keys = facts.select(*keys, lit(1).alias(COPIES))
    if not (skewed_keys := hot_keys(facts, "passenger_key")):
        return weighted_keys
    is_skewed = col("passenger_key").isin(skewed_keys)
    return weighted_keys.filter(~is_skewed).union(
        weighted_keys.filter(is_skewed).groupBy(*keys).count()
    )


def _export_marts(
    marts: Release, target: Warehouse, continents: list[str] | None
) -> None:
    """Export the airports in ``continents`` with their facts and passengers, or all rows if it is ``None``."""
    passengers, airports, facts = map(marts.read, MARTS)
    with target.load() as load:
        if continents is None:
            run_concurrently(
                load.spark,
                *(partial(load.replace, table, marts.read(table)) for table in MARTS),
            )
        else:
            airports = load.replace(
                DIM_AIRPORTS, airports.filter(col("continent_code").isin(continents))
            ).rows
            facts = load.replace(
                FACT_FLIGHTS, facts.join(airports, "airport_key", "left_semi")
            ).rows
            load.replace(
                DIM_PASSENGERS, filter_referenced_passengers(facts, passengers)
            )
    target.reclaim()
