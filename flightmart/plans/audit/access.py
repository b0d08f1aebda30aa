"""Who read the warehouse, from an export of its query log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    percentile_approx,
    spark_partition_id,
    to_date,
)

from flightmart.functions.numbers import total
from flightmart.functions.times import timestamp

# The execution_status values used by the audits.
QUERY_SUCCEEDED = "SUCCESS"
QUERY_FAILED = "FAIL"

_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def successful_queries(history: DataFrame, database: str) -> DataFrame:
    """Return the log rows of successful queries whose database name exactly matches ``database``."""
    return history.filter(
        (col("database_name") == database)
        & (col("execution_status") == QUERY_SUCCEEDED)
    )


def table_reads(history: DataFrame, database: str) -> DataFrame:
    """Return the ``successful_queries`` that reference a table."""
    return successful_queries(history, database).filter("table_name IS NOT NULL")


def recent_queries(
    history: DataFrame, database: str, now: datetime, days: int
) -> DataFrame:
    """Return the ``successful_queries`` that started no earlier than ``days`` days before ``now``."""
    cutoff = timestamp(now - timedelta(days=days))
    return successful_queries(history, database).filter(col("start_time") >= cutoff)


def deduplicate_queries(history: DataFrame, *columns: str) -> DataFrame:
    """Select ``query_id`` and ``columns``, dropping duplicates caused by overlapping exports.

    Rows with the same id are identical, so only the required columns need to be shuffled.
    """
    return history.select("query_id", *columns).distinct()


def access_log(
    history: DataFrame, database: str, now: datetime, days: int = 30
) -> DataFrame:
    """Return the successful queries on ``database`` since ``days`` days before ``now``, newest first."""
    recent = recent_queries(history, database, now, days)
    # The last sort key acts as a salt, letting duplicates of one query spread across partitions.
    return recent.drop("execution_status").orderBy(
        desc("start_time"), "query_id", spark_partition_id()
    )


def access_by_user(
    history: DataFrame, database: str, now: datetime, days: int = 30
) -> DataFrame:
    """Aggregate the deduplicated ``access_log`` by user, role and table."""
    group_cols = ["user_name", "role_name", "table_name"]
    recent = recent_queries(history, database, now, days)
    return (
        deduplicate_queries(
            recent, *group_cols, "start_time", "rows_produced", "bytes_scanned"
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("queries"),
            count_distinct(to_date("start_time")).alias("active_days"),
            total("rows_produced").alias("rows_produced"),
            total("bytes_scanned").alias("bytes_scanned"),
            F.min("start_time").alias("first_at"),
            F.max("start_time").alias("last_at"),
        )
    )


def query_latency(history: DataFrame, database: str, accuracy: int = 1000) -> DataFrame:
    """Return p50, p95 and p99 latency per role and table, with a relative rank error of at most ``1 / accuracy``."""
    timed_queries = successful_queries(history, database).filter(
        "total_elapsed_time IS NOT NULL"
    )
    quantiles = percentile_approx(
        "total_elapsed_time", list(_LATENCY_QUANTILES.values()), accuracy
    )
    return (
        deduplicate_queries(
            timed_queries, "role_name", "table_name", "total_elapsed_time"
        )
        .groupBy("role_name", "table_name")
        .agg(
            count("*").alias("queries"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LATENCY_QUANTILES)
            ),
        )
    )
