"""Resample sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source whose target is 1.4 times its size needs one copy of each document and a second with
probability 0.4. Independent Bernoulli sampling would only meet the target in expectation. Instead,
documents are paired and expected word count is randomly transferred between them until one has
inclusion probability 0 or 1. This preserves each document's marginal probability and the pair's
total. Each block of a source is left with at most one unresolved document, and these are combined
in a tree reduction, so a source of any size can be distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    rint,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from flightmart.functions.numbers import total
from flightmart.llm.steps import (
    Materializer,
    unique_column_name,
    salted_join,
    store,
    temporary_store,
)
from flightmart.llm.words import WORD_PATTERN
from flightmart.operators.joins import union_all
from flightmart.operators.keys import add_sequential_keys

# Fixed-point scale for expected word counts, so that transfers between documents are exact.
_PARTS_PER_WORD = 2**16


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix. ``docs`` must also have a ``source`` column.

    Sizes are word counts. A budget of ``fraction`` times the total word count is allocated to the
    sources in proportion to ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by
    weight. A source's sampled word count differs from its target by at most half of one document:
    the one left unresolved at the root of the tree, which is rounded to the nearest whole copy.

    The result has ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``,
    ``taken`` (size times copies), ``repeats`` and ``identity``. Rows with the same id, source and
    text are collapsed into one, with their count in ``repeats``; each duplicate counts towards the
    source size and is included ``copies`` times. A null source is treated as its own source.
    Documents without words and sources without a positive weight get zero copies. ``fan_in`` is
    the target number of documents per node of the reduction tree.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    with temporary_store(docs.sparkSession) as materialize:
        doc_sizes = docs.select(
            "doc_id",
            "source",
            _document_hash().alias("identity"),
            word_count.alias("size"),
        )
        distinct_docs = materialize(
            doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("repeats"))
        )
        source_stats = materialize(
            _compute_source_stats(distinct_docs, weights, fan_in)
        )
        targets = _with_targets(source_stats, fraction, max_copies).select(
            "source", "source_size", "target", "leaves"
        )

        rate = least(
            when(col("size") > 0, expr("target / source_size")).otherwise(0),
            lit(max_copies),
        )
        capacity = col("size") * col("repeats") * _PARTS_PER_WORD
        candidates = salted_join(
            distinct_docs, targets, "source", source_stats.select("source", "units")
        ).withColumns(
            {
                "copies": floor(rate),
                "capacity": capacity,
                "mass": rint(capacity * (rate - floor(rate))).cast("bigint"),
                "node": pmod(xxhash64(lit(seed), "identity"), col("leaves")),
            }
        )
        rounded = _round_in_tree(
            candidates,
            source_stats.agg(F.max("leaves")).first()[0] or 1,
            fan_in,
            seed,
            materialize,
        )
        copies = col("copies") + (2 * col("mass") > col("capacity")).cast("int")
        return store(
            rounded.select(
                *("doc_id", "source", "size", "source_size", "target"),
                copies.alias("copies"),
                (copies * col("size")).alias("taken"),
                *("repeats", "identity"),
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each row of ``docs`` by its copy count from ``plan_mix``."""
    identity_col, doc_id_col, copies_col = (
        unique_column_name(docs, name) for name in ("identity", "doc_id", "copies")
    )
    selected = (
        plan.filter("copies > 0")
        .select("identity", "doc_id", "copies")
        .toDF(identity_col, doc_id_col, copies_col)
    )
    join_condition = (_document_hash() == col(identity_col)) & col("doc_id").eqNullSafe(
        col(doc_id_col)
    )
    # The plan grows with the corpus, so it is not broadcast. A shuffle hash join avoids sorting the texts.
    joined = docs.join(selected.hint("shuffle_hash"), join_condition)
    return joined.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        identity_col, doc_id_col, copies_col
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    ranked = add_sequential_keys(sources, "rank", ["is_null", "source"], start=0)
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def settle_pairs(node: pa.Table) -> pa.Table:
    """Run pivotal sampling on one node, leaving at most one row whose ``mass`` is neither zero nor its ``capacity``.

    The unresolved pivot row is paired with each remaining row, largest first, so the last unresolved
    row tends to be small. ``coin`` holds each row's uniform random draw between 0 and 1.
    """
    node = node.sort_by([("capacity", "descending"), ("identity", "ascending")])
    capacity, mass, random_draw = (
        node[name].to_pylist() for name in ("capacity", "mass", "coin")
    )
    pivot = 0
    for i in range(1, len(node)):
        pair_mass = mass[pivot] + mass[i]
        min_mass = max(pair_mass - capacity[i], 0)
        max_mass = min(pair_mass, capacity[pivot])
        mass[pivot] = (
            max_mass
            if random_draw[i] * (max_mass - min_mass) < mass[pivot] - min_mass
            else min_mass
        )
        mass[i] = pair_mass - mass[pivot]
        if mass[pivot] in (0, capacity[pivot]):
            pivot = i
    return node.set_column(
        node.schema.get_field_index("mass"), "mass", pa.array(mass, pa.int64())
    )


def _document_hash() -> Column:
    return xxhash64("doc_id", "source", isnull("source"), "text")


def _compute_source_stats(
    distinct_docs: DataFrame, weights: DataFrame, fan_in: int
) -> DataFrame:
    """Return each source's ``weight``, ``source_size``, and counts of documents (``units``) and tree ``leaves``."""
    return (
        distinct_docs.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight"),
            total(col("size") * col("repeats")).alias("source_size"),
            count("size").alias("units"),
            ceil(count("size") / fan_in).alias("leaves"),
        )
    )


def _with_targets(
    source_stats: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling, redistributing the excess of capped sources by weight."""
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining_words, uncapped_weight = source_stats.agg(
            fraction * total("source_size") - total(when(is_capped, cap)),
            total(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return source_stats.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = remaining_words / uncapped_weight


def _round_in_tree(
    df: DataFrame, n_nodes: int, fan_in: int, seed: int, materialize: Materializer
) -> DataFrame:
    """Run pivotal sampling within each ``node``, passing unresolved rows to the parent node up to the root."""
    is_unresolved = (col("mass") > 0) & (col("mass") < col("capacity"))
    resolved_by_level = []
    while True:
        random_draw = (
            shiftrightunsigned(
                xxhash64(lit(seed), lit(len(resolved_by_level)), "identity"), 11
            )
            / 2.0**53
        )
        df = df.withColumn("coin", random_draw)
        df = materialize(
            df.groupBy("source", "node").applyInArrow(settle_pairs, df.schema)
        )
        if n_nodes == 1:
            return union_all([*resolved_by_level, df])
        resolved_by_level.append(df.filter(~is_unresolved))
        df = df.filter(is_unresolved).withColumn("node", expr(f"node DIV {fan_in}"))
        n_nodes = -(-n_nodes // fan_in)
