"""Correlate table reads with loads to measure data freshness and detect reads during a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, upper

from flightmart.functions.times import microseconds_since_year_one, seconds_between
from flightmart.operators.intervals import aggregate_overlaps
from flightmart.operators.ordered import as_of_join
from flightmart.plans.audit.access import deduplicate_queries, table_reads
from flightmart.plans.audit.load_health import is_successful


def reads_during_loads(
    query_history: DataFrame, etl_log: DataFrame, database: str
) -> DataFrame:
    """Return reads that overlapped a load of their table, with a summary of the overlapping loads.

    A read whose end time is null or before its start time is treated as having zero duration.
    """
    read_columns = ["user_name", "table_name", "start_time"]
    reads = deduplicate_queries(
        table_reads(query_history, database), *read_columns, "end_time"
    ).select(
        "query_id",
        *read_columns,
        upper("table_name").alias("target"),
        microseconds_since_year_one(col("start_time")).alias("start"),
        microseconds_since_year_one(greatest("start_time", "end_time")).alias("end"),
    )
    loads = etl_log.select(
        upper("table_name").alias("target"),
        microseconds_since_year_one(col("started_at")).alias("start"),
        microseconds_since_year_one(col("finished_at")).alias("end"),
        lit(1).alias("loads"),
        (~is_successful()).cast("int").alias("failed_loads"),
        col("log_id").alias("first_log_id"),
    )
    measures = {"loads": F.sum, "failed_loads": F.sum, "first_log_id": F.min}
    return aggregate_overlaps(reads, loads, ["target"], measures).select(
        "query_id", *read_columns, *measures
    )


def read_freshness(
    query_history: DataFrame, etl_log: DataFrame, database: str
) -> DataFrame:
    """Join each read to the last successful load of its table as of the read, and add the data's age."""
    reads = deduplicate_queries(
        table_reads(query_history, database), "table_name", "start_time"
    )
    target = upper("table_name").alias("target")
    loads = etl_log.filter(is_successful()).select(
        target, col("finished_at").alias("loaded_at"), "log_id"
    )
    return as_of_join(
        reads.select("*", target), loads, ["target"], "start_time", "loaded_at"
    ).select(
        *reads.columns,
        "log_id",
        "loaded_at",
        seconds_between(col("loaded_at"), col("start_time")).alias("age_sec"),
    )
