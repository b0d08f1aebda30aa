"""Surrogate key generation, and uniqueness checks that avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    lit,
    monotonically_increasing_id,
    try_add,
)

from flightmart.functions.numbers import total
from flightmart.operators.ordered import with_row_number


def generate_keys(last_key: int = 0) -> Column:
    """Generate unique keys above ``last_key`` without a shuffle. Each task uses its own range, leaving gaps.

    A retried task may assign its keys in a different order. Use this only in the stage that
    writes the rows, and take foreign keys from the written output. On 64-bit overflow, keys
    are null and the write is rejected.
    """
    return try_add(monotonically_increasing_id() + 1, lit(last_key))


def add_sequential_keys(
    df: DataFrame, key: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Assign consecutive keys from ``start``, sorted by ``order_by`` with nulls first.

    The same input produces the same keys on any cluster, at the cost of a distributed sort.
    """
    return with_row_number(df, [], order_by, key).select(
        (col(key) + (start - 1)).alias(key), *df.columns
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the exact ``row_count`` and ``distinct_keys`` of an integer column."""
    return _key_bitmaps(df, key).agg(
        total("rows").alias("row_count"), total("keys").alias("distinct_keys")
    )


def has_repeated_keys(df: DataFrame, key: str) -> bool:
    """Return whether the integer column ``key`` contains duplicate non-null values."""
    return (
        not _key_bitmaps(df, key)
        .filter("key_range IS NOT NULL AND rows > keys")
        .isEmpty()
    )


def _key_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Count rows and distinct keys per bucket. Adjacent keys share a bitmap, so about one bit per row is shuffled."""
    bitmap = bitmap_construct_agg(bitmap_bit_position(key))
    return df.groupBy(bitmap_bucket_number(key).alias("key_range")).agg(
        count("*").alias("rows"), bitmap_count(bitmap).alias("keys")
    )
