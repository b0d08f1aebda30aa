"""Multiset (bag) operations on DataFrames, in which duplicate rows are significant.

A DataFrame in *counted form* stores each row's multiplicity in a ``_copies`` column, so any
number of duplicates takes up a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_first,
    col,
    explode,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from flightmart.operators.key_filters import flag_by_bloom_filter
from flightmart.session import get_shuffle_partitions

COPIES = "_copies"

_CHUNK_SIZE = 10_000


def row_multiplicity(df: DataFrame) -> Column:
    """Return each row's multiplicity: ``_copies`` in counted form, otherwise 1."""
    return col(COPIES) if COPIES in df.columns else lit(1)


def expand_counts(counted: DataFrame, chunk_size: int = _CHUNK_SIZE) -> DataFrame:
    """Repeat each row ``_copies`` times, dropping non-positive counts. Scans ``counted`` twice."""
    return _repeat_rows(counted.filter(col(COPIES) > 0), chunk_size)


def net_changes(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the diff from ``before`` to ``after`` in counted form: positive for inserts, negative for deletes.

    Rows are compared on ``columns`` with null-safe equality. One shuffle finds both inserts and deletes.
    """
    return _nonzero_net_counts(_signed_union(before, after, columns), columns)


def wide_net_changes(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``net_changes`` for wide, mostly unchanged rows. Scans both inputs twice.

    Unchanged rows cancel out on a 24-byte fingerprint: a 64-bit hash and 128 bits of their SHA-256.
    Only changed rows and Bloom filter false positives are shuffled and compared in full.
    """
    signed = _signed_union(before, after, columns).withColumn(
        "_row_hash", xxhash64(*columns)
    )
    # JSON preserves field boundaries and positions, which xxhash64 loses when values are null.
    row_json = to_json(
        struct(*(col(name).alias(str(index)) for index, name in enumerate(columns)))
    )
    digests = signed.withColumn("_digest", unhex(substring(sha2(row_json, 256), 1, 32)))
    changed = _nonzero_net_counts(digests, ["_row_hash", "_digest"])
    return _nonzero_net_counts(
        flag_by_bloom_filter(signed, changed, "_row_hash", "_may_differ").filter(
            "_may_differ"
        ),
        columns,
    )


def expand_changes(changes: DataFrame) -> DataFrame:
    """Expand ``net_changes`` to one row per copy, with ``_action`` INSERT or DELETE. Scans ``changes`` twice."""
    action = when(col(COPIES) > 0, "INSERT").otherwise("DELETE")
    return _repeat_rows(changes.select(action.alias("_action"), "*"), _CHUNK_SIZE)


def remove_copies(df: DataFrame, removals: DataFrame, generation_col: str) -> DataFrame:
    """Delete from ``df`` the number of copies given by the counted ``removals``, oldest generation first.

    ``df`` has the columns of ``removals`` plus ``generation_col``. The join key is a 64-bit hash, which
    is cheap to broadcast or sort. Only rows with a matching hash are regrouped and compared exactly.
    """
    columns = [name for name in removals.columns if name != COPIES]
    hashes = removals.select(xxhash64(*columns).alias("_hash"))
    hash_matches = xxhash64(*columns) == col("_hash")
    signed = (
        df.join(hashes, hash_matches, "left_semi")
        .withColumn(COPIES, lit(1))
        .unionByName(
            removals.withColumn(COPIES, -col(COPIES)), allowMissingColumns=True
        )
    )
    # Removals have a null generation and sort first, so the running total deducts them from the oldest rows first.
    running_total = F.sum(COPIES).over(
        Window.partitionBy(*columns).orderBy(asc_nulls_first(generation_col))
    )
    counted = signed.groupBy(*df.columns).agg(F.sum(COPIES).alias(COPIES))
    remaining_rows = expand_counts(
        counted.withColumn(COPIES, least(COPIES, running_total))
    )
    return df.join(hashes, hash_matches, "left_anti").unionByName(remaining_rows)


def _signed_union(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return before.select(*columns, lit(-1).alias(COPIES)).union(
        after.select(*columns, lit(1))
    )


def _nonzero_net_counts(signed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        signed.groupBy(*columns)
        .agg(F.sum(COPIES).alias(COPIES))
        .filter(col(COPIES) != 0)
    )


def _repeat_rows(counted: DataFrame, chunk_size: int) -> DataFrame:
    """Repeat each row ``abs(_copies)`` times. Only large counts are chunked and repartitioned, to avoid skew."""
    columns = [name for name in counted.columns if name != COPIES]
    is_small = col(COPIES).between(-chunk_size, chunk_size)
    copies = F.abs(COPIES)
    chunks = (
        counted.filter(~is_small)
        .withColumn("_done", explode(sequence(lit(0), copies - 1, lit(chunk_size))))
        .repartition(get_shuffle_partitions(counted.sparkSession), "_done", *columns)
        .withColumn(COPIES, least(copies - col("_done"), lit(chunk_size)))
        .drop("_done")
    )
    exploded_copies = explode(array_repeat(lit(0), copies.cast("int")))
    return (
        counted.filter(is_small)
        .union(chunks)
        .withColumn("_copy", exploded_copies)
        .select(*columns)
    )
