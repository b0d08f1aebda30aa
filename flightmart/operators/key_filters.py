"""Telling, before any shuffle, which rows of a large table may have one of some keys.

A *flag* is a boolean column. It is true for every row whose ``key`` is in that column of ``keys``,
and for few others, so an exact join must follow. Null keys match nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, xxhash64

_BLOOM_CELLS = 2**20
_BITS_PER_KEY = 3
_MOST_LISTED_KEYS = 64


def flag_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, name: str
) -> DataFrame:
    """Look each row up in a Bloom filter, which is a table of 64-bit cells.

    However many keys there are, it has at most ``_BLOOM_CELLS`` rows and is safe to broadcast.
    Five million keys let one other row in a hundred pass, and more keys let more pass.
    """
    cell = expr(f"shiftright(_hash, {6 * _BITS_PER_KEY}) & {_BLOOM_CELLS - 1}")
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    hashed = xxhash64(key).alias("_hash")
    cells = (
        keys.select(hashed)
        .groupBy(cell.alias("_cell"))
        .agg(expr(f"bit_or({bits})").alias("_bits"))
    )
    return (
        rows.select("*", hashed)
        .join(broadcast(cells), cell == col("_cell"), "left")
        # A separate test for a missing cell would make this an inner join, and let later joins be moved before it.
        .withColumn(name, isnotnull(key) & expr(f"({bits}) & ~_bits <=> 0"))
        .drop("_hash", "_cell", "_bits")
    )


def flag_by_stored_keys(
    rows: DataFrame, keys: DataFrame, key: str, name: str
) -> DataFrame:
    """Compare with each key if there are only a few, else use a Bloom filter.

    Comparisons reach the Parquet reader, which then skips most pages of files sorted by ``key``.
    """
    first = keys.select(key).take(_MOST_LISTED_KEYS + 1)
    if len(first) > _MOST_LISTED_KEYS:
        return flag_by_bloom_filter(rows, keys, key, name)
    is_listed = (
        col(key).eqNullSafe(value) for (value,) in set(first) if value is not None
    )
    return rows.withColumn(name, reduce(or_, is_listed, lit(False)))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that ``flag_by_stored_keys`` flags."""
    return (
        flag_by_stored_keys(rows, keys, key, "_is_likely")
        .filter("_is_likely")
        .drop("_is_likely")
    )
