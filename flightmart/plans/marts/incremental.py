"""Incremental mart loads that produce the same result as a full rebuild.

Each stored table is scanned at most once and filtered to the batch's keys before any shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit

from flightmart.operators.joins import null_safe_join
from flightmart.operators.key_filters import flag_by_stored_keys, prefilter_by_keys
from flightmart.plans.marts import staging
from flightmart.plans.marts.star import key_lookup_join
from flightmart.session import run_concurrently
from flightmart.sources.snapshots import create_snapshots
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Load
from flightmart.tables import DIM_AIRPORTS, DIM_PASSENGERS, FACT_FLIGHTS, MARTS


class _DimensionUpdate(NamedTuple):
    """The result of an incremental dimension load.

    Attributes:
        rows: The dimension rows for the batch's natural keys.
        twins: A mapping from existing to new surrogate keys, or None if no rows were added for an
            existing natural key.
    """

    rows: DataFrame
    twins: DataFrame | None = None


def extend_marts(load: Load, raw: DataFrame) -> None:
    """Append the new dimension rows and facts from ``raw``, leaving existing rows and keys unchanged.

    A new dimension row for an existing natural key also joins to that key's earlier flights. Those
    facts are backfilled by copying stored facts, so earlier raw rows never need to be reread.
    """
    passenger_update, airport_update = run_concurrently(
        load.spark,
        lambda: _extend_dimension(
            load, DIM_PASSENGERS, staging.stg_passengers(raw), "passenger_id"
        ),
        lambda: _extend_dimension(
            load, DIM_AIRPORTS, staging.stg_airports(raw), "airport_code"
        ),
    )
    facts = key_lookup_join(
        staging.stg_flights(raw), passenger_update.rows, airport_update.rows
    )
    key_mappings = {
        "passenger_key": passenger_update.twins,
        "airport_key": airport_update.twins,
    }
    if key_mappings := {
        key: mapping for key, mapping in key_mappings.items() if mapping is not None
    }:
        facts = facts.union(
            _copies(load.read(FACT_FLIGHTS), key_mappings).select(*facts.columns)
        )
    load.append(FACT_FLIGHTS, facts.sortWithinPartitions("passenger_key"))
    create_snapshots(load, *MARTS)


def _copies(facts: DataFrame, key_mappings: dict[str, DataFrame]) -> DataFrame:
    """Return copies of existing facts that reference the new surrogate keys in ``key_mappings``."""
    for key, mapping in key_mappings.items():
        facts = flag_by_stored_keys(facts, mapping, key, f"{key}_gained")
    facts = facts.filter(
        " OR ".join(f"{key}_gained" for key in key_mappings)
    ).withColumn("is_copy", lit(False))
    for key, mapping in key_mappings.items():
        updates = {
            key: coalesce("new_key", key),
            "is_copy": col("is_copy") | isnotnull("new_key"),
        }
        facts = facts.join(mapping, key, "left").withColumns(updates).drop("new_key")
    return facts.filter("is_copy")


def _extend_dimension(
    load: Load, table: Table, staged: DataFrame, natural_key: str
) -> _DimensionUpdate:
    if not load.stored(table).folders:
        return _DimensionUpdate(load.append(table, staged).rows)

    staged = load.materialize(staged)
    candidates = prefilter_by_keys(load.read(table), staged, natural_key)
    existing = load.materialize(candidates.join(staged, natural_key, "left_semi"))
    inserted = load.append(
        table, null_safe_join(staged, existing, staged.columns, "left_anti")
    ).rows
    key_mapping = load.materialize(
        _map_to_new_keys(existing, inserted, natural_key, table.identity)
    )
    return _DimensionUpdate(
        existing.unionByName(inserted), None if key_mapping.isEmpty() else key_mapping
    )


def _map_to_new_keys(
    existing: DataFrame, inserted: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Map each natural key's oldest ``surrogate_key`` to every inserted ``new_key``, and once to null.

    The oldest dimension row has a fact for every earlier flight, so those are the facts to copy. The
    null entry preserves this dimension's key, allowing copies that change only the other dimension.
    """
    oldest_keys = existing.groupBy(natural_key).agg(
        F.min(surrogate_key).alias(surrogate_key)
    )
    new_keys = inserted.select(
        natural_key, explode(array(surrogate_key, lit(None))).alias("new_key")
    )
    return (
        new_keys.join(oldest_keys, natural_key)
        .select(surrogate_key, "new_key")
        .distinct()
    )
