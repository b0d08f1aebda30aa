"""Predefined queries on landing files.

The data directory stores the landing zone as tables of text lines. The load queries first restore
these to files, then write to a temporary warehouse.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightmart.operators.joins import union_all
from flightmart.plans.ingest import inspection
from flightmart.plans.ingest.jobs import upsert_raw, refresh_warehouse, replace_raw
from flightmart.plans.reports import airports
from flightmart.sources.datasets import EXPORTED_AT, dataset_path, read_dataset
from flightmart.sources.delimited import CSV, TSV, Layout
from flightmart.sources.landing import layout_folder, restore_files
from flightmart.sources.scratch import scratch_folder
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import DIM_AIRPORTS, ETL_LOG, FACT_FLIGHTS, RAW_FLIGHTS


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the raw table, skipping malformed lines, and return the table."""
    return _load_raw_table(spark, data_dir, CSV)


def load_raw_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy TSV files into the raw table and return the table."""
    return _load_raw_table(spark, data_dir, TSV)


def reload_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV and TSV files into the existing raw table, replacing rows from redelivered files."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        load.attach(RAW_FLIGHTS, dataset_path(data_dir, "raw_flights"))
    with _temporary_landing_folder(spark, data_dir, CSV, TSV) as landing_dir:
        upsert_raw(warehouse, landing_dir, EXPORTED_AT)
    return warehouse.read(RAW_FLIGHTS)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the raw layer and marts from the CSV files and return the new load log entries."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        load.replace(ETL_LOG, read_dataset(spark, data_dir, "etl_log"))
        last_log_id = load.stored(ETL_LOG).last_key
    with _temporary_landing_folder(spark, data_dir, CSV) as landing_dir:
        refresh_warehouse(warehouse, landing_dir, EXPORTED_AT, CSV)
    new_entries = warehouse.read(ETL_LOG).filter(col("log_id") > last_log_id)
    return new_entries.select(
        "log_id",
        "job_name",
        "layer",
        "table_name",
        "operation",
        "rows_affected",
        "status",
    )


def files_to_on_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the raw layer and marts, then report on the ten busiest airports."""
    warehouse = Warehouse.temporary(spark)
    with _temporary_landing_folder(spark, data_dir, CSV) as landing_dir:
        refresh_warehouse(warehouse, landing_dir, EXPORTED_AT, CSV)
    marts = warehouse.release()
    return airports.busiest_airports(
        airports.count_statuses_from_marts(
            marts.read(FACT_FLIGHTS), marts.read(DIM_AIRPORTS)
        )
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that a load rejects, with their location and rejection reason."""
    return inspection.quarantine_rejected_lines(
        Warehouse.temporary(spark), {CSV: _lines(spark, data_dir, CSV)}
    )


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file before loading for rejected, short and long lines and invalid ages."""
    return union_all(
        inspection.file_report(_lines(spark, data_dir, layout), layout)
        for layout in (CSV, TSV)
    )


def ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that load with too few or too many fields, so they can be corrected at the source."""
    return union_all(
        inspection.ragged_lines(_lines(spark, data_dir, layout), layout)
        for layout in (CSV, TSV)
    )


def _lines(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return read_dataset(spark, data_dir, f"{layout.name}_lines")


@contextmanager
def _temporary_landing_folder(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> Iterator[str]:
    with scratch_folder(spark, "landing") as landing_dir:
        for layout in layouts:
            restore_files(
                _lines(spark, data_dir, layout), layout_folder(landing_dir, layout)
            )
        yield landing_dir


def _load_raw_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    with _temporary_landing_folder(spark, data_dir, layout) as landing_dir:
        replace_raw(warehouse, landing_dir, EXPORTED_AT, layout)
    return warehouse.read(RAW_FLIGHTS)
