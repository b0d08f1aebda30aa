"""Input datasets for the predefined queries: one ``<name>.parquet`` per exported table in a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.files import literal_path
from flightmart.tables import DIM_PASSENGERS, ETL_LOG, RAW_FLIGHTS

# Default export timestamp and source database for the predefined queries.
EXPORTED_AT = datetime(2024, 2, 15)
DATABASE = "FLIGHT_DB"

_LINES_SCHEMA = (
    "source_file string, line_no bigint, landed_at timestamp_ntz, line_text string"
)

SCHEMAS = {
    "raw_flights": RAW_FLIGHTS.schema,
    "raw_flights_prior": RAW_FLIGHTS.schema,
    "csv_lines": _LINES_SCHEMA,
    "tsv_lines": _LINES_SCHEMA,
    "passenger_versions": DIM_PASSENGERS.schema,
    "etl_log": ETL_LOG.schema,
    "query_history": (
        "query_id string, user_name string, role_name string, database_name string, schema_name string, "
        "table_name string, query_text string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "total_elapsed_time bigint, rows_produced bigint, bytes_scanned bigint, execution_status string"
    ),
    "entitlements": "role_name string, continent_code string, all_rows boolean",
    "access_policies": "policy_name string, policy_schema string, policy_database string, signature string",
    "policy_bindings": "constraint_name string, table_name string, column_names string",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(dataset_path(data_dir, name))
    )
