"""Streaming ingestion and change data capture (CDC) for the raw table.

Consumers read its arrivals or its changes from *feeds*: warehouse folders to which numbered Parquet
folders are added atomically. The arrivals feed holds the raw table's own files, so no data is duplicated.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from flightmart.operators.bags import COPIES, expand_changes
from flightmart.plans.audit.load_log import Job, RunClock, publish_with_log_entries
from flightmart.plans.changes.capture import CHANGE_SETS, table_changes
from flightmart.plans.marts.jobs import LAST_ARRIVAL
from flightmart.sources.delimited import Layout
from flightmart.sources.files import Folder
from flightmart.sources.landing import require_no_hidden_files, stream_records
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Load, Warehouse
from flightmart.streaming.runner import read_feed, start_warehouse_sink
from flightmart.tables import DATA_COLUMNS, RAW_FLIGHTS

STREAM_RAW = Job("stream_raw", "COPY_INTO", (RAW_FLIGHTS,))

_CDC_METADATA_COLUMNS = {"consumption_no": "int", "_action": "string"}
RAW_INSERTS = Table(
    "raw.airline_flights_inserts", {**_CDC_METADATA_COLUMNS, **RAW_FLIGHTS.columns}
)
RAW_CHANGES = Table(
    "raw.airline_flights_changes", {**_CDC_METADATA_COLUMNS, **DATA_COLUMNS}
)

# Raw table snapshots at the last two captures. The previous one is kept only until the change set is written.
_CURRENT_CAPTURE = replace(RAW_FLIGHTS, name="raw.airline_flights_captured")
_PREVIOUS_CAPTURE = replace(RAW_FLIGHTS, name="raw.airline_flights_captured_before")


def load_landed_files(
    warehouse: Warehouse,
    landing: str,
    layout: Layout | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each landed file to the raw table exactly once, and log every batch."""

    def append_batch(load: Load, batch: DataFrame) -> None:
        clock = RunClock(load.now)
        require_no_hidden_files(load.spark, landing)
        raw_df = RAW_FLIGHTS.conform(batch, load.now)
        folder = _get_feed_folder(warehouse, "arrivals").create_once(
            str(load.positions[LAST_ARRIVAL]), raw_df.write.parquet
        )
        load.attach(RAW_FLIGHTS, folder)
        load.rows_written[RAW_FLIGHTS.name] = RAW_FLIGHTS.read(
            load.spark, folder
        ).count()
        publish_with_log_entries(warehouse, load, STREAM_RAW, clock)

    landed_df = stream_records(warehouse.spark, landing, layout)
    return start_warehouse_sink(
        landed_df, warehouse, LAST_ARRIVAL, append_batch, every=every
    )


def read_arrivals(warehouse: Warehouse) -> DataFrame:
    """Stream the rows that ``load_landed_files`` appends to the raw table, with their batch ID as ``_arrival``."""
    arrivals_df = read_feed(
        warehouse.spark,
        _get_feed_folder(warehouse, "arrivals").path,
        RAW_FLIGHTS.schema,
    )
    return arrivals_df.withColumn(
        "_arrival", expr("bigint(split_part(_metadata.file_path, '/', -2))")
    )


def consume_inserts(raw: DataFrame, warehouse: Warehouse) -> int:
    """Append the rows added to ``raw`` since the last run to ``RAW_INSERTS``, then stop.

    Returns the run number, which is stored in ``consumption_no``. An interrupted run keeps its
    number and is completed by the next call.
    """
    run_number = warehouse.release().positions.get(RAW_INSERTS.name, 0) + 1
    inserts_df = raw.drop("_arrival").withColumns(
        {"consumption_no": lit(run_number), "_action": lit("INSERT")}
    )
    query = start_warehouse_sink(
        inserts_df,
        warehouse,
        "raw_inserts",
        lambda load, batch: load.append(RAW_INSERTS, batch),
    )
    query.awaitTermination()
    with warehouse.load() as load:
        load.positions[RAW_INSERTS.name] = run_number
    return run_number


def capture_changes(warehouse: Warehouse) -> int:
    """Write the raw table's net changes since the last capture as the next change set, and return its ID.

    Changes are captured regardless of which job made them. Only added and removed folders are compared,
    so after an append each new row is simply copied as a separate insert.
    """
    _write_pending_change_set(warehouse)
    with warehouse.load() as load:
        load.clone(_CURRENT_CAPTURE, _PREVIOUS_CAPTURE)
        load.clone(RAW_FLIGHTS, _CURRENT_CAPTURE)
        load.positions[_CURRENT_CAPTURE.name] = change_set_id = (
            load.positions.get(_CURRENT_CAPTURE.name, 0) + 1
        )
    _write_pending_change_set(warehouse)
    return change_set_id


def read_changes(warehouse: Warehouse) -> DataFrame:
    """Stream the captured change sets, with row counts in ``COPIES`` and the change set ID in ``change_set``."""
    return read_feed(
        warehouse.spark, _get_feed_folder(warehouse, "changes").path, CHANGE_SETS.schema
    )


def consume_changes(warehouse: Warehouse) -> int:
    """Append the raw table's inserts and deletes since the last run to ``RAW_CHANGES``, then stop.

    Returns the run number, which is stored in ``consumption_no``. An interrupted run is completed
    by the next call.
    """
    run_number = capture_changes(warehouse)
    changes_df = read_changes(warehouse).withColumnRenamed(
        "change_set", "consumption_no"
    )
    query = start_warehouse_sink(
        expand_changes(changes_df),
        warehouse,
        "raw_changes",
        lambda load, batch: load.append(RAW_CHANGES, batch),
    )
    query.awaitTermination()
    return run_number


def _write_pending_change_set(warehouse: Warehouse) -> None:
    """Write the change set between the previous and current snapshots, if one is pending.

    Both snapshots are published beforehand, so a retry writes the same changes regardless of later loads.
    """
    with warehouse.load() as load:
        if _PREVIOUS_CAPTURE.name not in load.tables:
            return
        change_set_id = load.positions[_CURRENT_CAPTURE.name]
        before, after = (
            set(load.stored(table).folders)
            for table in (_PREVIOUS_CAPTURE, _CURRENT_CAPTURE)
        )
        removed_df, added_df = (
            RAW_FLIGHTS.read(load.spark, *folders)
            for folders in (before - after, after - before)
        )
        if before <= after:
            # No folders were removed, so there are no deletes to offset the inserts.
            changes_df = added_df.select(*DATA_COLUMNS, lit(1).alias(COPIES))
        else:
            changes_df = table_changes(removed_df, added_df)
        changes_df = CHANGE_SETS.conform(
            changes_df.withColumn("change_set", lit(change_set_id)), load.now
        )
        _get_feed_folder(warehouse, "changes").create_once(
            str(change_set_id), changes_df.write.parquet
        )
        load.drop(_PREVIOUS_CAPTURE)


def _get_feed_folder(warehouse: Warehouse, name: str) -> Folder:
    feed = Folder(
        warehouse.spark,
        f"{warehouse.location}/{RAW_FLIGHTS.layer}/{RAW_FLIGHTS.short_name}/{name}",
    )
    feed.create()
    return feed
