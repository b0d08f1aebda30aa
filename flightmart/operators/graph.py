"""Graph algorithms implemented as joins and aggregations over an edge list with columns ``src`` and ``dst``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from flightmart.functions.numbers import total
from flightmart.operators.joins import join_summary
from flightmart.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame, passes_by_id: int = 0) -> DataFrame:
    """Return (``node``, ``component``) for every node connected to another. The label is a member's id.

    Each pass merges every node into its lowest-hash neighbor, counting the node itself. Rehashing
    on each pass shrinks any graph by a constant factor in expectation, so even one long chain needs
    only logarithmically many passes, each smaller than the last. This is the randomized
    contraction of Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).

    The first ``passes_by_id`` passes use the lowest id instead. That is slow on chains, but
    collapses a star centered on its lowest id in a single pass.
    """
    edges = _normalize_edges(edges)
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        representatives = materialize(
            _min_neighbours(
                edges,
                seed=None if len(contractions) < passes_by_id else len(contractions),
            )
        )
        contractions.append(representatives)
        edges = _normalize_edges(
            edges.join(representatives.toDF("src", "new_src"), "src")
            .join(representatives.toDF("dst", "new_dst"), "dst")
            .selectExpr("new_src AS src", "new_dst AS dst")
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Return weighted PageRank as (``node``, ``score``) after exactly ``iterations`` steps from uniform scores.

    ``nodes`` must have one non-null ``node`` per row and ``edges`` a positive ``weight``. Both are scanned
    more than once. A dangling node (no outgoing edges) distributes its score across all nodes. Scores
    with an estimated size of at most ``broadcast_bytes`` are broadcast to avoid shuffling the edges.
    """
    row_bytes = octet_length(col("node").cast("string")) + 32
    node_count, score_bytes = nodes.agg(count("*"), total(row_bytes)).first()
    links = materialize(_links_with_dangling_pool(nodes, edges, max(node_count, 1)))

    is_from_pool = isnull("src")
    contribution = col("share") * (
        damping * col("score") + when(is_from_pool, 1 - damping).otherwise(0)
    )
    scores = links.filter(is_from_pool).selectExpr("dst AS node", "share AS score")
    for step in range(iterations):
        if step and step % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        scores = (
            links.join(
                broadcast(scores) if score_bytes <= broadcast_bytes else scores,
                expr("src <=> node"),
                "left",
            )
            .groupBy(col("dst").alias("node"))
            .agg(F.sum(contribution).alias("score"))
        )
    return scores.filter("node IS NOT NULL")


def _links_with_dangling_pool(
    nodes: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Return (``src``, ``dst``, ``share``) for the graph plus a virtual *pool* node with a null id.

    The pool represents all dangling nodes. It receives their incoming contributions and has an edge to
    every node, which also carries the teleport probability. Each iteration is then one join and one
    sum, with no separate step to compute and broadcast the dangling mass.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = join_summary(edges, out_weights, ["src"]).selectExpr(
        "src", "dst", "weight / outgoing AS share"
    )
    links = transitions.union(nodes.select(lit(None), "node", lit(1 / node_count)))
    # The pool always has a self-loop, possibly of zero weight, so that it gets a score in every iteration.
    links_to_pool = (
        join_summary(
            links, out_weights.withColumnRenamed("src", "dst"), ["dst"], "left"
        )
        .filter("outgoing IS NULL OR src IS NULL")
        .groupBy("src")
        .agg(
            lit(None).alias("dst"),
            expr("sum(IF(outgoing IS NULL, share, 0))").alias("share"),
        )
    )
    return links.union(links_to_pool)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the edges as undirected pairs and materialize the result."""
    canonical_edges = edges.filter("src != dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return materialize(canonical_edges.distinct())


def _min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        rank = lit(0) if seed is None else xxhash64(lit(seed), node_col)
        return struct(rank.alias("rank"), col(node_col).alias("node"))

    endpoints = edges.select(
        explode(array("src", "dst")).alias("node"),
        least(sort_key("src"), sort_key("dst")).alias("leader"),
    )
    return endpoints.groupBy("node").agg(F.min("leader")["node"].alias("component"))
