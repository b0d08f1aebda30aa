"""Streaming jobs over the query log. Each returns a started ``StreamingQuery``."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions.numbers import total
from flightmart.functions.times import microseconds_since_year_one, timestamp
from flightmart.plans.audit.access import QUERY_FAILED
from flightmart.sources.warehouse import Load, Warehouse
from flightmart.streaming.runner import start_warehouse_sink
from flightmart.streaming.state import UpsertTable, deduplicate_stream

_SESSION_TOTALS = ("queries", "failed_queries", "bytes_scanned")
_DEDUP_SALT_BUCKETS = 256

SESSIONS = UpsertTable(
    "audit.access_sessions",
    {
        "user_name": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        **dict.fromkeys(_SESSION_TOTALS, "bigint"),
    },
    key=("user_name", "session_start"),
)

FAILURE_BURSTS = UpsertTable(
    "security.failure_bursts",
    {
        "user_name": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "failures": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
    },
    key=("user_name", "window_start"),
)


def track_sessions(
    history: DataFrame,
    warehouse: Warehouse,
    database: str,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's queries into ``SESSIONS``, grouping those that start at most ``gap`` apart.

    A late-arriving query may extend an existing session or merge two sessions.
    """
    queries_df = history.filter(
        (col("database_name") == database) & isnotnull("user_name")
    ).select(
        "query_id",
        "user_name",
        col("start_time").alias("session_start"),
        (col("execution_status") == QUERY_FAILED).cast("int").alias("failed_queries"),
        "bytes_scanned",
    )
    unique_df = deduplicate_stream(queries_df).withColumns(
        {"session_end": col("session_start"), "queries": lit(1)}
    )
    return start_warehouse_sink(
        unique_df,
        warehouse,
        "access_sessions",
        partial(_merge_batch, gap=gap),
        "update",
        every,
    )


def alert_on_failure_bursts(
    history: DataFrame,
    warehouse: Warehouse,
    threshold: int = 5,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``FAILURE_BURSTS``: sliding windows in which a user had at least ``threshold`` failed queries."""
    bursts_df = (
        history.filter(
            (col("execution_status") == QUERY_FAILED) & isnotnull("user_name")
        )
        .select("query_id", "user_name", "start_time")
        # Deduplicate on a salted key first, so a heavily duplicated query ID does not skew a single task.
        .withColumn("salt", spark_partition_id() % _DEDUP_SALT_BUCKETS)
        .dropDuplicates(["query_id", "salt"])
        .dropDuplicates(["query_id"])
        .groupBy("user_name", F.window("start_time", window, slide))
        .agg(
            count("*").alias("failures"),
            F.min("start_time").alias("first_at"),
            F.max("start_time").alias("last_at"),
        )
        .filter(col("failures") >= threshold)
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )
    return start_warehouse_sink(
        bursts_df, warehouse, "failure_bursts", FAILURE_BURSTS.upsert, "update", every
    )


def _merge_batch(load: Load, batch: DataFrame, gap: timedelta) -> None:
    # Queries in the same gap-sized time bucket always share a session. Pre-aggregating them limits
    # even the most active user to one row per bucket.
    start_micros = microseconds_since_year_one(col("session_start"))
    bucket = start_micros - start_micros % (gap // timedelta(microseconds=1))
    partial_sessions_df = load.materialize(
        batch.groupBy("user_name", bucket.alias("slot"))
        .agg(*_session_merge_aggregates())
        .drop("slot")
    )
    if min_start := partial_sessions_df.agg(F.min("session_start")).first()[0]:
        # session_end never decreases, so this filter cannot drop the latest revision while keeping an older one.
        candidates_df = load.read(SESSIONS.revisions).filter(
            col("session_end") >= timestamp(min_start) - lit(gap)
        )
        existing_df = SESSIONS.resolve(
            candidates_df.join(partial_sessions_df, "user_name", "left_semi")
        )
        SESSIONS.upsert(
            load, _compute_session_changes(existing_df, partial_sessions_df, gap)
        )


def _session_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial sessions into one."""
    bounds = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
    return [*bounds, *(total(name).alias(name) for name in _SESSION_TOTALS)]


def _compute_session_changes(
    existing_df: DataFrame, partial_sessions_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return upserts for new or updated sessions, and tombstones for existing sessions merged into them."""
    user_window = Window.partitionBy("user_name").orderBy("session_start", "is_new")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(
        col("session_start") - previous_end <= lit(gap), lit(False)
    )
    sessionized_df = (
        existing_df.withColumn("is_new", lit(False))
        .unionByName(partial_sessions_df.withColumn("is_new", lit(True)))
        .withColumn("opens_at", when(~is_same_session, col("session_start")))
        .withColumn("opened_at", F.max("opens_at").over(user_window))
    )
    upserts_df = (
        sessionized_df.groupBy("user_name", "opened_at")
        .agg(*_session_merge_aggregates(), bool_or("is_new").alias("is_new"))
        .filter("is_new")
        .select(*existing_df.columns, lit(False).alias("_deleted"))
    )
    deletes_df = sessionized_df.filter(
        "NOT is_new AND session_start > opened_at"
    ).select(*existing_df.columns, lit(True))
    return upserts_df.union(deletes_df)
