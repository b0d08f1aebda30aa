"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only built-in functions.

A *bucket* holds the documents that share a hash prefix. Its ID is that prefix with a leading 1
bit, so bucket 1 is the whole corpus and bucket b splits into 2b and 2b + 1. Only buckets over the
size limit are split, and the leaf buckets are the shards. As the corpus grows, a document is
therefore reassigned only if its own shard splits.

The *directory* maps fixed-length hash prefixes to shards. The depth of its first page is estimated
from the total corpus size. Buckets that are still oversized at that depth go to an additional
page, so that a few skewed buckets do not double the size of the whole directory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from flightmart.functions.numbers import total
from flightmart.llm.steps import (
    Materializer,
    broadcast_if_small,
    unique_column_name,
    store,
    temporary_store,
)

SHARD_BYTES = 16 * 1024**2

_HASH_BITS = 61
_MAX_FIRST_PAGE_BITS = 22
_PAGE_BITS = 6


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``shard_id``, ``shard_depth`` (hash prefix length in bits), ``shard_bytes`` and ``shard_rows``.

    A document's size is the UTF-8 byte length of its text, or 0 for null text. Rows with equal
    ``key`` columns, including nulls, go to the same shard. A shard exceeds ``max_bytes`` only if it
    cannot be split, i.e. it contains just one oversized document or the duplicates of a single key.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    address_col, shard_col, entry_col = (
        unique_column_name(docs, name) for name in ("address", "shard", "entry")
    )
    address = shiftrightunsigned(xxhash64(*key), 64 - _HASH_BITS) + lit(1 << _HASH_BITS)
    with temporary_store(docs.sparkSession) as store_temp:
        sizes = store_temp(
            docs.select(address.alias("address"), octet_length("text").alias("bytes"))
        )
        pages = list(_iter_directory_pages(sizes, max_bytes, store_temp))

    sharded = docs.withColumns({address_col: address, shard_col: lit(None)})
    for depth, page in pages:
        entries = broadcast_if_small(
            page.select(struct("prefix", "shard").alias(entry_col))
        )
        sharded = (
            sharded.join(
                entries,
                _hash_prefix(address_col, depth) == col(entry_col)["prefix"],
                "left",
            )
            .withColumn(shard_col, coalesce(shard_col, col(entry_col)["shard"]))
            .drop(entry_col)
        )
    shard_fields = sharded.schema[shard_col].dataType.names
    return sharded.withColumns(
        {name: col(shard_col)[name] for name in shard_fields}
    ).drop(address_col, shard_col)


def repartition_by_shard(sharded: DataFrame) -> DataFrame:
    """Co-locate each shard's rows in one partition, in a deterministic pseudo-random order."""
    return sharded.repartition("shard_id").sortWithinPartitions(
        "shard_id", xxhash64("doc_id")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, under ``shard_id=<n>`` in the new directory ``path``."""
    repartition_by_shard(sharded).write.partitionBy("shard_id").parquet(path)


def _iter_directory_pages(
    sizes: DataFrame, max_bytes: int, store_fn: Materializer
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(depth, page)`` pairs. Each page maps the ``prefix`` values it resolves to their ``shard``."""
    estimated_shards = max(sizes.agg(total("bytes")).first()[0] / max_bytes, 1)
    prev_depth = 0
    depth = min(math.ceil(math.log2(estimated_shards)) + 1, _MAX_FIRST_PAGE_BITS)
    while True:
        buckets = store_fn(_split_buckets(sizes, prev_depth, depth, max_bytes))
        yield depth, store(_build_directory_page(buckets, depth))
        oversized = buckets.filter(col("splits") & (col("depth") == depth)).select(
            "bucket"
        )
        if not (n_oversized := oversized.count()):
            return
        in_bucket = _hash_prefix("address", depth) == col("bucket")
        sizes = store_fn(
            sizes.join(
                broadcast_if_small(oversized, n_oversized), in_bucket, "left_semi"
            )
        )
        prev_depth = depth
        depth = min(depth + _PAGE_BITS, _HASH_BITS)


def _split_buckets(
    sizes: DataFrame, prev_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the non-empty buckets created by splits at depths in (``prev_depth``, ``max_depth``].

    The root bucket is included when ``prev_depth`` is 0.
    """

    def should_split(
        n_bytes: Column, min_address: Column, max_address: Column
    ) -> Column:
        return (n_bytes > max_bytes) & (min_address < max_address)

    prefix_stats = sizes.groupBy(
        _hash_prefix("address", max_depth).alias("prefix")
    ).agg(
        total("bytes").alias("bytes"),
        count("*").alias("rows"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    aggregates = {
        "bytes": F.sum("bytes"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    sibling_window = Window.partitionBy(shiftright("bucket", 1))
    return (
        prefix_stats.withColumn(
            "depth",
            explode(sequence(lit(prev_depth + 1 if prev_depth else 0), lit(max_depth))),
        )
        .groupBy(
            "depth", expr(f"shiftright(prefix, {max_depth} - depth)").alias("bucket")
        )
        .agg(
            F.sum("rows").alias("rows"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .withColumn(
            "parent_splits",
            should_split(*(agg.over(sibling_window) for agg in aggregates.values())),
        )
        .filter("parent_splits OR depth = 0")
        .select(
            "depth",
            "bucket",
            "bytes",
            "rows",
            should_split(*map(col, aggregates)).alias("splits"),
        )
    )


def _build_directory_page(buckets: DataFrame, depth: int) -> DataFrame:
    """Expand leaf buckets into directory entries. A shard k bits shallower than the page gets 2^k entries."""
    return buckets.filter("NOT splits").selectExpr(
        f"explode(sequence(shiftleft(bucket, {depth} - depth), shiftleft(bucket + 1, {depth} - depth) - 1)) AS prefix",
        "struct(bucket AS shard_id, depth AS shard_depth, bytes AS shard_bytes, rows AS shard_rows) AS shard",
    )


def _hash_prefix(address_col: str, depth: int) -> Column:
    return shiftright(address_col, _HASH_BITS - depth)
