"""Predefined queries that run a streaming job over an entire stored table and return its final result.

The table is replayed in batches, pruned to the columns that the job reads, and the job is
restarted for each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from flightmart.plans.marts.star import star_join
from flightmart.sources.datasets import DATABASE, read_dataset
from flightmart.sources.delimited import CSV
from flightmart.sources.landing import restore_files
from flightmart.sources.scratch import materialize, new_scratch_path
from flightmart.sources.warehouse import Load, Warehouse
from flightmart.streaming import access, flights, raw
from flightmart.streaming.backfill import (
    backfill,
    replay_as_stream,
    replay_into_folder,
    split_into_batches,
)
from flightmart.tables import (
    DATA_COLUMNS,
    FLIGHT_ATTRIBUTES,
    PASSENGER_COLUMNS,
    RAW_FLIGHTS,
)

_FLIGHT_KEY_COLUMNS = ("passenger_id", "arrival_airport", "departure_date")


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file exactly once as it lands, and return the raw table."""
    lines_df = read_dataset(spark, data_dir, "csv_lines")
    files_df = materialize(
        lines_df.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    )
    batches = [
        lines_df.join(batch, "source_file", "left_semi")
        for batch in split_into_batches(files_df, "landed_at")
    ]
    warehouse = Warehouse.temporary(spark)
    for landing_path in replay_into_folder(batches, restore_files):
        raw.load_landed_files(warehouse, landing_path, CSV).awaitTermination()
    return warehouse.read(RAW_FLIGHTS).select(*CSV.fields, "_source_file")


def stream_raw_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the raw table's inserts after the pre-2024 loads, after the remaining loads, and with no new data."""
    warehouse = Warehouse.temporary(spark)
    streams = replay_as_stream(
        _split_at_new_year(read_dataset(spark, data_dir, "raw_flights"))
    )
    for stream_df, num_runs in zip(streams, (1, 2), strict=True):
        for _ in range(num_runs):
            raw.consume_inserts(stream_df, warehouse)
    return warehouse.read(raw.RAW_INSERTS)


def stream_raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the raw table's inserts and deletes after each of two overwrites, an append and a final overwrite."""
    prior_df = read_dataset(spark, data_dir, "raw_flights_prior")
    current_df = read_dataset(spark, data_dir, "raw_flights")
    earlier_df, later_df = _split_at_new_year(current_df)
    warehouse = Warehouse.temporary(spark)
    for write, df in (
        (Load.replace, prior_df),
        (Load.replace, earlier_df),
        (Load.append, later_df),
        (Load.replace, current_df),
    ):
        with warehouse.load() as load:
            write(load, RAW_FLIGHTS, df)
        raw.consume_changes(warehouse)
    return warehouse.read(raw.RAW_CHANGES)


def stream_incremental_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate empty marts incrementally from the raw stream, and return the facts joined to their dimensions."""
    warehouse = _run_backfill(
        flights.maintain_marts, _get_raw_batches(spark, data_dir, list(DATA_COLUMNS))
    )
    return star_join(warehouse.release()).select(
        "passenger_id",
        "age",
        "airport_code",
        "airport_name",
        "departure_date",
        *FLIGHT_ATTRIBUTES,
    )


def stream_airport_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain on-time performance per airport and month, including late-arriving records."""
    batches = _get_raw_batches(spark, data_dir, [*_FLIGHT_KEY_COLUMNS, "flight_status"])
    return flights.LIVE_ON_TIME.read(_run_backfill(flights.maintain_on_time, batches))


def stream_dedup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flight records, including those redelivered in later files."""
    batches = _get_raw_batches(
        spark, data_dir, [*_FLIGHT_KEY_COLUMNS, *FLIGHT_ATTRIBUTES]
    )
    return _run_backfill(flights.deduplicate_flights, batches).read(
        flights.DISTINCT_FLIGHTS
    )


def stream_passenger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each passenger from the raw stream."""
    batches = _get_raw_batches(spark, data_dir, [*PASSENGER_COLUMNS, "_loaded_at"])
    return flights.CURRENT_PASSENGERS.read(
        _run_backfill(flights.maintain_passengers, batches)
    )


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the raw stream, and flag each load date with too many invalid rows."""
    batches = _get_raw_batches(
        spark,
        data_dir,
        [*_FLIGHT_KEY_COLUMNS, "age", "airport_continent", "_loaded_at"],
    )
    return _run_backfill(flights.monitor_quality, batches).read(flights.LOAD_QUALITY)


def stream_role_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming flight records to one folder per role, filtered by that role's entitlements."""
    batches = _get_raw_batches(
        spark, data_dir, [*_FLIGHT_KEY_COLUMNS, "airport_continent", "flight_status"]
    )
    entitlements_df = read_dataset(spark, data_dir, "entitlements")
    folder = new_scratch_path(spark, "role-feeds")
    backfill(
        batches,
        lambda stream_df: flights.route_to_roles(stream_df, entitlements_df, folder),
    )
    return flights.read_role_feeds(spark, folder)


def stream_access_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's queries from the query log stream."""
    batches = _get_query_log_batches(
        spark, data_dir, ["database_name", "bytes_scanned"]
    )
    return access.SESSIONS.read(
        _run_backfill(partial(access.track_sessions, database=DATABASE), batches)
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when one user has five or more failed queries within ten minutes."""
    return access.FAILURE_BURSTS.read(
        _run_backfill(
            access.alert_on_failure_bursts, _get_query_log_batches(spark, data_dir, [])
        )
    )


def _split_at_new_year(df: DataFrame) -> list[DataFrame]:
    is_before_cutoff = col("_loaded_at") < expr("TIMESTAMP_NTZ '2024-01-01'")
    return [df.filter(is_before_cutoff), df.filter(~is_before_cutoff)]


def _get_raw_batches(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> list[DataFrame]:
    batches = split_into_batches(
        read_dataset(spark, data_dir, "raw_flights"), "_loaded_at"
    )
    return [batch.select(*columns) for batch in batches]


def _get_query_log_batches(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> list[DataFrame]:
    batches = split_into_batches(
        read_dataset(spark, data_dir, "query_history"), "start_time"
    )
    return [
        batch.select(
            "query_id", "user_name", "start_time", "execution_status", *columns
        )
        for batch in batches
    ]


def _run_backfill(
    job: Callable[[DataFrame, Warehouse], StreamingQuery], batches: Sequence[DataFrame]
) -> Warehouse:
    warehouse = Warehouse.temporary(batches[0].sparkSession)
    backfill(batches, lambda stream_df: job(stream_df, warehouse))
    return warehouse
