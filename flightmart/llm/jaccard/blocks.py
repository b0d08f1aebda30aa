"""Assign each set to the tiles in which it has candidates, using a join on prefix shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from flightmart.llm.jaccard.threshold import Threshold
from flightmart.llm.steps import Materializer, salted_join


def compute_prefixes(ranked_sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Replace each set's shingles with its ``prefix``, and add two hash keys that group similar sets.

    ``family`` groups sets of similar size with the same minimum shingle hash. ``twins`` groups sets of
    equal size that differ only in private shingles, such as copies of a page with different serial numbers.
    """
    min_overlap = expr(
        f"(size * {threshold.numerator} - 1) DIV {threshold.denominator} + 1"
    )
    return ranked_sets.select(
        *("set_id", "copies", "size", "shared"),
        F.slice("shingles", 1, (col("shared") - min_overlap + 1).cast("int")).alias(
            "prefix"
        ),
        xxhash64(array_min("shingles"), length(F.bin("size"))).alias("family"),
        concat_ws(
            " ", xxhash64("size", "shingles"), xxhash64("shingles", "size")
        ).alias("twins"),
    )


def deal_blocks(
    sets: DataFrame, block_sets: int, block_shingles: int, keep: Materializer
) -> DataFrame:
    """Add a ``block`` column, hashing each family into enough blocks to stay within both limits on average."""
    load = greatest(col("shared") / block_shingles, lit(1 / block_sets))
    families = keep(
        sets.groupBy("family").agg(
            count("*").alias("members"), ceil(F.sum(load)).alias("blocks")
        )
    )
    joined = salted_join(
        sets,
        families.select("family", "blocks"),
        "family",
        families.select("family", "members"),
    )
    return keep(
        joined.withColumn(
            "block", xxhash64("family", pmod(xxhash64("set_id"), col("blocks")))
        )
    )


def assign_tiles(
    ranked_sets: DataFrame,
    blocked_sets: DataFrame,
    threshold: Threshold,
    keep: Materializer,
) -> DataFrame:
    """Return ``blocked_sets`` with their shingles from ``ranked_sets``, once per candidate tile (``low``, ``high``).

    Each set is joined to the blocks that share one of its prefix shingles, rather than to individual
    sets. Per-block min/max statistics allow the length and positional filters to be applied early.
    ``rest`` is the number of shingles in a set from the current position onward.
    """
    postings = blocked_sets.select(
        "*", posexplode("prefix").alias("position", "shingle")
    ).selectExpr(
        "shingle", "set_id", "copies", "block", "size", "shared - position AS rest"
    )
    block_stats = keep(
        postings.groupBy("shingle", col("block").alias("other")).agg(
            count("*").alias("sets"),
            F.min("size").alias("least_size"),
            F.max("size").alias("most_size"),
            F.max("rest").alias("most_rest"),
        )
    )
    size, min_size, max_size = map(col, ("size", "least_size", "most_size"))
    tile_assignments = (
        salted_join(
            postings,
            block_stats,
            "shingle",
            block_stats.groupBy("shingle").agg(F.sum("sets") * count("*")),
        )
        .filter("block != other OR sets > 1")
        .filter(threshold.reached(max_size, size) & threshold.reached(size, min_size))
        .filter(threshold.links(least("rest", "most_rest"), size, min_size))
        .selectExpr(
            "set_id",
            "copies",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .distinct()
    )
    return ranked_sets.drop("copies").join(
        tile_assignments.hint("shuffle_hash"), "set_id"
    )
