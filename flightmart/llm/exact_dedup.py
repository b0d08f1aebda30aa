"""Exact deduplication that keeps the most frequent texts out of the shuffle.

Grouping by digest sends all copies of a text to one task, and a crawl has texts with billions of
copies. A Misra-Gries summary finds the digests that may be that frequent. They are counted exactly,
and the winners of those that are get broadcast, so their copies are settled where they are read.
Only the other rows are shuffled by digest. All of it runs on built-in functions.

Texts are equal if they are identical after lower-casing A-Z; null equals empty. Of equal texts the
row with the largest ``doc_id`` stays, a null id being the smallest. If rows tie, one of them stays.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from flightmart.llm.steps import unique_column_name, store, temporary_store
from flightmart.session import get_shuffle_partitions

_LEAST_COUNTERS, _MOST_COUNTERS = 1_000, 50_000
_BLOCK_ROWS = 50_000
_SUMMARIES_PER_MERGE = 64


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    No group that is shuffled has more than 1 / (``counters`` + 1) of the rows, and at most
    ``counters`` winners are broadcast. The default suits the number of shuffle partitions.
    """
    rows = store(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            monotonically_increasing_id().alias("row"),
        )
    )
    rank = struct("doc_id", "row")
    heavy = broadcast(store(_find_heavy_hitters(rows, rank, counters)))

    same_text = Window.partitionBy("digest")
    light = rows.join(heavy, "digest", "left_anti").withColumns(
        {
            "winner": F.max(rank).over(same_text),
            "group_size": count("*").over(same_text),
        }
    )
    return light.unionByName(rows.join(heavy, "digest")).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("winner.row")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """The rows that stay, with all their columns. The copies of frequent texts go before any shuffle."""
    digest, heavy, place = (
        unique_column_name(docs, name) for name in ("digest", "heavy", "place")
    )
    with temporary_store(docs.sparkSession) as keep:
        rows = keep(docs.select("doc_id", text_digest().alias("digest")))
        winners = store(
            _find_heavy_hitters(rows, col("doc_id"), counters).select(
                struct("*").alias(heavy)
            )
        )
    return (
        docs.withColumn(digest, text_digest())
        .join(broadcast(winners), col(digest) == col(heavy)["digest"], "left")
        .filter(isnull(heavy) | col("doc_id").eqNullSafe(col(heavy)["winner"]))
        .withColumn(
            place, row_number().over(Window.partitionBy(digest).orderBy(desc("doc_id")))
        )
        .filter(col(place) == 1)
        .drop(digest, heavy, place)
    )


def text_digest() -> Column:
    """The SHA-256 of ``text`` with A-Z in lower case, as lower-case hex."""
    text = coalesce("text", lit(""))
    # ``lower`` is many times faster, but would also change letters beyond ASCII.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return sha2(lowered, 256)


def misra_gries(values: DataFrame, counters: int, blocks: int) -> DataFrame:
    """At most ``counters`` rows (``value``, ``count``) that summarise the column ``value``.

    Of n rows, no count is short by more than n / (``counters`` + 1), so every value that is more
    frequent is there. Runs of neighbouring rows are dealt evenly into ``blocks``, whose summaries
    are merged in a tree: add up the counters, then subtract the largest one that does not fit
    from all of them (Agarwal et al., "Mergeable summaries", 2012).
    """
    neighbours = shiftright(monotonically_increasing_id(), 12)
    summaries = values.select(neighbours.alias("block"), "value", lit(1).alias("count"))
    largest_first = Window.partitionBy("block").orderBy(desc("count"))
    whole_block = largest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value("count", counters + 1).over(whole_block), lit(0))
    while True:
        summaries = (
            summaries.groupBy(
                pmod(xxhash64("block"), lit(blocks)).alias("block"), "value"
            )
            .agg(F.sum("count").alias("count"))
            .withColumn("count", col("count") - decrement)
            .filter("count > 0")
        )
        if blocks == 1:
            return summaries.drop("block")
        blocks = -(-blocks // _SUMMARIES_PER_MERGE)


def _find_heavy_hitters(
    rows: DataFrame, rank: Column, counters: int | None
) -> DataFrame:
    """(``digest``, ``winner``, ``group_size``) of exactly the groups above 1 / (``counters`` + 1) of the rows."""
    counters = counters or min(
        max(2 * get_shuffle_partitions(rows.sparkSession), _LEAST_COUNTERS),
        _MOST_COUNTERS,
    )
    row_count = rows.count()
    # Eight bytes stand in for a digest: a collision only adds a candidate, which the recount rejects.
    short_digest = xxhash64("digest")
    blocks = row_count // max(_BLOCK_ROWS, 16 * counters) + 1
    candidates = misra_gries(rows.select(short_digest.alias("value")), counters, blocks)
    return (
        rows.join(broadcast(candidates), short_digest == col("value"), "left_semi")
        .groupBy("digest")
        .agg(F.max(rank).alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") * (counters + 1) > row_count)
    )
