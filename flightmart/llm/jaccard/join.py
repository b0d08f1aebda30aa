"""Near-duplicate detection: connected components, similar pairs and deduplication."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from flightmart.llm.jaccard import blocks, tiles
from flightmart.llm.jaccard.sets import ShingleSets, build_sets, document_rank
from flightmart.llm.jaccard.threshold import Threshold
from flightmart.llm.steps import (
    Materializer,
    unique_column_name,
    semi_join_keys,
    salted_join,
    store,
    temporary_store,
    text_hash,
    anti_join_keys,
)
from flightmart.operators.graph import connected_components


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``width`` words forms a single shingle; null texts and texts without words never match.
    Repeated rows are treated as duplicates. Shingles are compared by their 64-bit hashes.

    A block holds about ``block_sets`` sets or ``block_shingles`` shingles, whichever limit is reached first.
    These limits bound task memory and do not affect the result.
    """

    threshold: float = 0.8
    width: int = 5
    block_sets: int = 512
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

        ``component_id`` is the smallest id in the document's connected component, including its own, and
        is null only if all those ids are null. ``n_links`` counts the other documents directly linked to it.
        """
        with temporary_store(docs.sparkSession) as materialize:
            sets = build_sets(docs, self._threshold, self.width, materialize)
            members = self._labelled_members(sets, materialize).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "first.doc_id AS component_id",
                "n_links",
            )
            return store(
                members.union(sets.loners.select("doc_id", "size", "doc_id", lit(0)))
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns. If rows tie, keep one."""
        with temporary_store(docs.sparkSession) as materialize:
            members = self._labelled_members(
                build_sets(docs, self._threshold, self.width, materialize), materialize
            )
            duplicate_keys = store(
                members.filter("n_links > 0")
                .groupBy("doc_id", "text_hash")
                .agg(
                    bool_or(col("first") == document_rank()).alias("stays"),
                    count("*").alias("rows"),
                )
                .filter("rows > 1 OR NOT stays")
            )
        unique_docs = anti_join_keys(docs, duplicate_keys.select("doc_id", "text_hash"))
        tied_keys = duplicate_keys.filter("stays").select("doc_id", "text_hash")
        if tied_keys.isEmpty():
            return unique_docs
        hash_col = unique_column_name(docs, "hash")
        deduped = (
            semi_join_keys(docs, tied_keys)
            .withColumn(hash_col, text_hash())
            .dropDuplicates(["doc_id", hash_col])
        )
        return unique_docs.union(deduped.drop(hash_col))

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs of distinct sets: ``doc_id``, ``other_id``, ``shared_shingles`` and ``similarity``.

        Documents with identical sets are represented by their smallest id. Unlike ``components``,
        the output grows quadratically with the size of a near-duplicate cluster.
        """
        with temporary_store(docs.sparkSession) as materialize:
            ranked_sets = build_sets(
                docs, self._threshold, self.width, materialize
            ).ranked
            prefixes = blocks.compute_prefixes(ranked_sets, self._threshold)
            return store(
                self._in_tiles(
                    ranked_sets, prefixes, tiles.pairs, tiles.PAIRS_SCHEMA, materialize
                )
            )

    @property
    def _threshold(self) -> Threshold:
        return Threshold.of(self.threshold)

    def _labelled_members(
        self, sets: ShingleSets, materialize: Materializer
    ) -> DataFrame:
        """Return ``sets.members`` with their ``n_links`` and the ``first`` document of their component."""
        classes = materialize(
            sets.classes.join(
                self._linked_sets(sets.ranked, materialize), "set_id", "left"
            ).selectExpr(
                *("digest", "copies", "first"),
                "coalesce(component, set_id) AS component",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
        )
        components = materialize(
            classes.groupBy("component").agg(
                F.min("first").alias("first"), count("*").alias("sets")
            )
        )
        labelled = salted_join(
            classes, components, "component", components.select("component", "sets")
        )
        return salted_join(
            sets.members, labelled, "digest", classes.select("digest", "copies")
        )

    def _linked_sets(
        self, ranked_sets: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return ``set_id``, ``component`` and ``links`` (document count of similar sets) for each matched set.

        Sets with the same ``twins`` key are equally similar to every other set, so only one representative
        is joined. This avoids pairwise comparisons between pages generated from the same template.
        """
        prefixes = materialize(blocks.compute_prefixes(ranked_sets, self._threshold))
        representatives = materialize(
            prefixes.groupBy("twins", "family", "size", "shared", "prefix").agg(
                F.min("set_id").alias("set_id"),
                F.sum("copies").alias("copies"),
                count("*").alias("sets"),
            )
        )
        edges = materialize(
            self._in_tiles(
                ranked_sets,
                representatives,
                tiles.links,
                tiles.LINKS_SCHEMA,
                materialize,
            )
        )
        labels = connected_components(
            edges.selectExpr("set_id AS src", "leader AS dst"), passes_by_id=3
        )
        group_results = (
            representatives.join(labels.toDF("set_id", "label"), "set_id", "left")
            .join(
                edges.groupBy("set_id").agg(F.sum("links").alias("outside")),
                "set_id",
                "left",
            )
            .selectExpr(
                "twins",
                "coalesce(label, set_id) AS component",
                "copies AS all_copies",
                "outside",
            )
        )
        is_clique = self._threshold.links(col("shared"), col("size"), col("size"))
        link_count = coalesce("outside", lit(0)) + when(
            is_clique, expr("all_copies - copies")
        ).otherwise(0)
        return (
            salted_join(
                prefixes,
                group_results,
                "twins",
                representatives.select("twins", "sets"),
            )
            .select("set_id", "component", link_count.alias("links"))
            .filter("links > 0")
        )

    def _in_tiles(
        self,
        ranked_sets: DataFrame,
        prefixes: DataFrame,
        tile_func: Callable[..., pa.Table],
        schema: str,
        materialize: Materializer,
    ) -> DataFrame:
        """Assign the sets in ``prefixes`` to tiles and apply ``tile_func`` to each tile."""
        threshold = self._threshold

        def verify(tile: pa.Table) -> pa.Table:
            return tile_func(tile, threshold)

        blocked_sets = blocks.deal_blocks(
            prefixes, self.block_sets, self.block_shingles, materialize
        )
        return (
            blocks.assign_tiles(ranked_sets, blocked_sets, threshold, materialize)
            .groupBy("low", "high")
            .applyInArrow(verify, schema)
        )
