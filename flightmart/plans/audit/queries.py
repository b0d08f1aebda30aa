"""Predefined queries on the ETL log and the query history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.audit import access, load_health, read_timing
from flightmart.sources.datasets import DATABASE, EXPORTED_AT, read_dataset


def etl_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ETL log, ordered by load start time."""
    return load_health.log_history(read_dataset(spark, data_dir, "etl_log"))


def etl_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly success rate, volume and duration per load job and target table."""
    return load_health.job_health(read_dataset(spark, data_dir, "etl_log"))


def etl_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful loads that wrote far fewer or far more rows than the previous seven."""
    return load_health.volume_anomalies(read_dataset(spark, data_dir, "etl_log"))


def etl_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive load failures per job and table, with its recovery time."""
    return load_health.outages(read_dataset(spark, data_dir, "etl_log"))


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that started while another load of the same table was still running."""
    return load_health.overlapping_loads(read_dataset(spark, data_dir, "etl_log"))


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who successfully queried the warehouse in the last 30 days, newest first."""
    return access.access_log(
        read_dataset(spark, data_dir, "query_history"), DATABASE, EXPORTED_AT
    )


def access_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each user read in the last 30 days, with role, frequency and volume."""
    return access.access_by_user(
        read_dataset(spark, data_dir, "query_history"), DATABASE, EXPORTED_AT
    )


def approx_query_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail query latency per role and table."""
    return access.query_latency(
        read_dataset(spark, data_dir, "query_history"), DATABASE
    )


def reads_during_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that ran while their table was being loaded and may have read partial data."""
    query_history = read_dataset(spark, data_dir, "query_history")
    return read_timing.reads_during_loads(
        query_history, read_dataset(spark, data_dir, "etl_log"), DATABASE
    )


def read_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load visible to each query and the age of its data at query time."""
    query_history = read_dataset(spark, data_dir, "query_history")
    return read_timing.read_freshness(
        query_history, read_dataset(spark, data_dir, "etl_log"), DATABASE
    )
