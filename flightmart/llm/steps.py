"""Utilities for multi-step jobs: materialized intermediate results and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from flightmart.session import get_shuffle_partitions
from flightmart.sources.scratch import materialize, scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

# Session config key: the maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = "spark.flightmart.llm.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000

_STEP_SETTINGS = {
    # A step's shuffle files are never read again once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A task holds several off-heap copies of each batch it sends to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    The write uses small Arrow batches and eager shuffle file cleanup, unless the session already
    sets those options. The session config is restored afterwards.
    """
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STEP_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STEP_SETTINGS[key])
        return materialize(df, path)
    finally:
        for key in unset_keys:
            conf.unset(key)


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function whose tables are deleted when the context exits."""
    table_ids = count()
    with scratch_folder(spark, "steps") as folder:
        yield lambda df: store(df, f"{folder}/{next(table_ids)}")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    return next(
        candidate
        for suffix in count()
        if (candidate := f"_{name}{suffix}") not in existing_cols
    )


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` (computed if omitted) is within the limit."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS, str(_DEFAULT_BROADCAST_ROWS))
    )
    return (
        broadcast(df)
        if (df.count() if row_count is None else row_count) <= max_rows
        else df
    )


def text_hash() -> Column:
    """Hash ``text``. Combined with ``doc_id``, this identifies a document even if IDs are null or duplicated."""
    return xxhash64("text")


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents matching the materialized ``keys`` table on ``doc_id`` and, if present, ``text_hash``."""
    return _filter_by_keys(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents with no match in ``keys``, the complement of ``semi_join_keys``."""
    return _filter_by_keys(docs, keys, "left_anti")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Perform a null-safe inner join on ``key``, salting hot keys to mitigate skew.

    ``key_counts`` has two columns: each distinct key and its output row count. A key that would
    fill more than half of an average partition is spread across several salt values, and its
    ``lookup`` rows are replicated for each. The number of hot keys is less than twice the partition
    count, so they are safe to broadcast. Columns of ``lookup`` replace same-named columns of ``df``.
    """
    key_counts = key_counts.toDF("key", "load")
    threshold = max(
        (key_counts.agg(F.sum("load")).first()[0] or 0)
        / (2 * get_shuffle_partitions(df.sparkSession)),
        1,
    )
    hot_col, salt_col, match_col = (
        unique_column_name(df, name) for name in ("hot", "salt", "match")
    )
    hot_keys = key_counts.filter(col("load") > threshold).select(
        struct("key", ceil(col("load") / threshold).alias("ways")).alias(hot_col)
    )

    def join_hot_keys(side: DataFrame) -> DataFrame:
        return side.join(
            broadcast(hot_keys), col(key).eqNullSafe(col(hot_col)["key"]), "left"
        )

    n_salts = coalesce(col(hot_col)["ways"], lit(1))
    lookup_cols = [name for name in lookup.columns if name != key]
    left = (
        join_hot_keys(df.drop(*lookup_cols))
        .withColumn(salt_col, spark_partition_id() % n_salts)
        .drop(hot_col)
    )
    right = join_hot_keys(lookup).select(
        col(key).alias(match_col),
        explode(sequence(lit(0), n_salts - 1)).alias(hot_col),
        *lookup_cols,
    )
    return left.join(
        right, col(key).eqNullSafe(col(match_col)) & (col(salt_col) == col(hot_col))
    ).drop(salt_col, hot_col, match_col)


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    doc_keys = {"doc_id": col("doc_id"), "text_hash": text_hash()}
    aliases = {name: unique_column_name(docs, name) for name in keys.columns}
    join_condition = reduce(
        and_, (doc_keys[name].eqNullSafe(col(alias)) for name, alias in aliases.items())
    )
    return docs.join(
        broadcast_if_small(keys.withColumnsRenamed(aliases)), join_condition, how
    )
