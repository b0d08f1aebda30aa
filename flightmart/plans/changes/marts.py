"""Apply change sets to the star schema, handling deletes, updates and inserts without a full rebuild.

Inserts are applied first, as in ``plans.marts.incremental``, followed by deletes. A dimension row is
deleted with its last matching raw row. To detect this without scanning the raw table, each dimension
has a *ledger* table of reference counts: signed counts of raw rows per combination of attributes.

If another job modifies the marts, the ledgers become stale; reinitialize with ``start_marts``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from flightmart.operators.bags import COPIES, row_multiplicity, expand_counts
from flightmart.operators.joins import null_safe_join, union_all
from flightmart.operators.key_filters import flag_by_stored_keys, prefilter_by_keys
from flightmart.operators.ordered import with_row_number
from flightmart.plans.audit.load_log import Job, logged_load
from flightmart.plans.changes.capture import advance_change_set
from flightmart.plans.marts import staging
from flightmart.plans.marts.incremental import extend_marts
from flightmart.plans.marts.jobs import LOAD_MARTS, FactOptions, fill_marts
from flightmart.session import run_concurrently
from flightmart.sources.snapshots import create_snapshots
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Load, Warehouse
from flightmart.tables import (
    AIRPORT_COLUMNS,
    DIM_AIRPORTS,
    DIM_PASSENGERS,
    FACT_FLIGHTS,
    FACTS_BY_MONTH,
    FLIGHT_ATTRIBUTES,
    FLIGHT_COLUMNS,
    MARTS,
    PASSENGER_COLUMNS,
)

SYNC_MARTS = Job("sync_marts", "MERGE", MARTS)

_FACT_VALUES = ("passenger_key", "airport_key", "departure_date", *FLIGHT_ATTRIBUTES)


class _Dimension(NamedTuple):
    table: Table
    description: dict[str, str]
    natural_key: str
    records: Callable[[DataFrame], DataFrame]

    @property
    def ledger(self) -> Table:
        return Table(
            f"{self.table.name}_ledger", {**self.description, COPIES: "bigint"}
        )

    def balances(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.description).agg(
            F.sum(row_multiplicity(df)).alias(COPIES)
        )


_DIMENSIONS = (
    _Dimension(
        DIM_PASSENGERS, PASSENGER_COLUMNS, "passenger_id", staging.passenger_records
    ),
    _Dimension(DIM_AIRPORTS, AIRPORT_COLUMNS, "airport_code", staging.airport_records),
)


def start_marts(
    warehouse: Warehouse, raw: DataFrame, number: int = 0, now: datetime | None = None
) -> None:
    """Rebuild the marts and their ledgers from ``raw``, the raw table as of change set ``number``."""
    with logged_load(warehouse, LOAD_MARTS, now) as load:
        run_concurrently(
            load.spark,
            partial(
                fill_marts,
                load,
                load.replace,
                raw,
                FactOptions(partition_by_month=True),
            ),
            *(
                partial(load.replace, dim.ledger, dim.balances(dim.records(raw)))
                for dim in _DIMENSIONS
            ),
        )
        load.positions[FACT_FLIGHTS.name] = number


def sync_marts(
    warehouse: Warehouse, changes: DataFrame, number: int, now: datetime | None = None
) -> bool:
    """Apply the stored change set ``number`` to the marts. Return False if it was already applied.

    The result matches a full rebuild, except that retained rows keep their surrogate keys and keys
    are never reused. The number of rows inserted or deleted in each mart is logged.
    """
    if number <= warehouse.release().positions.get(FACT_FLIGHTS.name, 0):
        return False
    with logged_load(warehouse, SYNC_MARTS, now) as load:
        if not advance_change_set(load, FACT_FLIGHTS, number):
            return False
        extend_marts(load, expand_counts(changes))
        *orphan_keys, retracted_facts = run_concurrently(
            load.spark,
            *(partial(_update_ledger, load, dim, changes) for dim in _DIMENSIONS),
            partial(_find_facts_to_delete, load, changes.filter(col(COPIES) < 0)),
        )
        orphan_facts = (
            _semi_join_keys(load.read(FACT_FLIGHTS), keys) for keys in orphan_keys
        )
        facts_to_delete = load.materialize(
            union_all(
                df.select("flight_key", "departure_date")
                for df in (retracted_facts, *orphan_facts)
            ).distinct()
        )
        affected_dates = load.materialize(
            facts_to_delete.select("departure_date").distinct()
        )
        run_concurrently(
            load.spark,
            *(
                partial(_delete_rows, load, dim.table, keys, keys)
                for dim, keys in zip(_DIMENSIONS, orphan_keys)
            ),
            partial(
                _delete_rows, load, FACTS_BY_MONTH, facts_to_delete, affected_dates
            ),
        )
        create_snapshots(load, *MARTS)
    return True


def _update_ledger(load: Load, dimension: _Dimension, changes: DataFrame) -> DataFrame:
    """Record ``changes`` in the ledger and return the surrogate keys whose reference count fell to zero."""
    entries = load.append(
        dimension.ledger,
        dimension.balances(dimension.records(changes)).filter(col(COPIES) != 0),
    )
    decremented = entries.rows.filter(col(COPIES) < 0).select(dimension.natural_key)
    zeroed = dimension.balances(
        _semi_join_keys(load.read(dimension.ledger), decremented)
    ).filter(col(COPIES) == 0)
    candidates = _semi_join_keys(load.read(dimension.table), decremented)
    orphans = null_safe_join(
        candidates, zeroed, list(dimension.description), "left_semi"
    )
    return load.materialize(orphans.select(dimension.table.identity))


def _find_facts_to_delete(load: Load, deletes: DataFrame) -> DataFrame:
    """Select one fact per deleted copy of a flight and matching pair of dimension keys, newest first."""
    counts = (
        staging.flights_with_airport(deletes)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(F.sum(-col(COPIES)).alias(COPIES))
    )
    targets = deleted_flights = load.materialize(counts)
    for table, _, natural_key, _ in _DIMENSIONS:
        dimension_rows = prefilter_by_keys(
            load.read(table), deleted_flights, natural_key
        )
        targets = targets.join(
            dimension_rows.select(natural_key, table.identity), natural_key
        )
    targets = load.materialize(targets.select(*_FACT_VALUES, COPIES))

    # The key filter can be pushed down to Parquet; the hash filter then drops these passengers' other flights.
    facts = prefilter_by_keys(load.read(FACT_FLIGHTS), targets, "passenger_key")
    fact_hash = xxhash64(*_FACT_VALUES).alias("_fact_hash")
    facts = prefilter_by_keys(
        facts.select("*", fact_hash), targets.select(fact_hash), "_fact_hash"
    ).drop("_fact_hash")
    matched = null_safe_join(facts, targets, _FACT_VALUES)
    candidates = load.materialize(
        matched.withColumn("newest_first", -col("flight_key"))
    )
    return with_row_number(candidates, _FACT_VALUES, ["newest_first"], "place").filter(
        col("place") <= col(COPIES)
    )


def _delete_rows(
    load: Load, table: Table, lost: DataFrame, touching: DataFrame
) -> None:
    """Delete the rows in ``lost`` by surrogate key, rewriting the partitions matched by ``touching``."""
    load.rewrite(
        table, touching, lambda df: _anti_join_keys(df, lost.select(table.identity))
    )
    load.rows_written[table.name] += lost.count()


def _semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    (join_key,) = keys.columns
    return prefilter_by_keys(df, keys, join_key).join(keys, join_key, "left_semi")


def _anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``df`` with ``keys``. Rows that cannot match bypass the shuffle; ``df`` is scanned twice."""
    (join_key,) = keys.columns
    flagged = flag_by_stored_keys(df, keys, join_key, "_may_go")
    false_positives = flagged.filter("_may_go").join(keys, join_key, "left_anti")
    return flagged.filter("NOT _may_go").unionByName(false_positives).drop("_may_go")
