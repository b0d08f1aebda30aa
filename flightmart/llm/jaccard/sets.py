"""Build the distinct shingle sets that are candidates for the Jaccard join, each sorted by ascending frequency."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from flightmart.llm.jaccard.threshold import Threshold
from flightmart.llm.steps import Materializer, semi_join_keys, salted_join, text_hash
from flightmart.llm.words import filter_lists, map_texts, shingle_sets, split_words


class ShingleSets(NamedTuple):
    """Materialized inputs to the Jaccard join. ``size`` is the number of shingles in a set.

    Attributes:
        loners: ``doc_id`` and ``size`` of the documents known to have no match.
        members: ``doc_id``, ``text_hash``, ``size`` and set ``digest`` of all other documents.
        classes: One row per ``digest``, with a ``set_id``, the document count (``copies``) and the
            ``first`` document by ``document_rank``.
        ranked: The distinct sets with enough shared shingles to reach the threshold: ``set_id``, ``size``,
            ``copies``, the first ``doc_id``, the shared ``shingles``, their count (``shared``) and their
            ``frequencies``. Shingles unique to one set would sort first and can never match, so they
            only count towards ``size``.
    """

    loners: DataFrame
    members: DataFrame
    classes: DataFrame
    ranked: DataFrame


def document_rank() -> Column:
    """Return a sort key that orders documents by id (nulls last), then by text hash."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def build_sets(
    docs: DataFrame, threshold: Threshold, shingle_width: int, materialize: Materializer
) -> ShingleSets:
    """Build shingle sets in two passes: prefilter all documents, then compute full sets for the candidates."""
    prefiltered = materialize(_prefilter_documents(docs, threshold, shingle_width))
    candidates = semi_join_keys(
        docs.select("doc_id", "text"), prefiltered.filter("NOT alone").select("doc_id")
    )
    full_sets = materialize(_build_full_sets(candidates, shingle_width))
    unmatched = (
        prefiltered.filter("alone")
        .select("doc_id", "size")
        .union(full_sets.filter("size = 0").select("doc_id", "size"))
    )
    members = full_sets.filter("size > 0")
    distinct_sets = materialize(
        members.groupBy("digest", "size").agg(
            F.min("set_id").alias("set_id"),
            F.min(document_rank()).alias("first"),
            count("*").alias("copies"),
        )
    )
    ranked = materialize(
        _sort_shingles_by_frequency(members, distinct_sets, materialize).filter(
            threshold.reached(col("shared"), col("size"))
        )
    )
    return ShingleSets(
        unmatched,
        members.select("doc_id", "text_hash", "size", "digest"),
        distinct_sets,
        ranked,
    )


def _prefilter_documents(
    docs: DataFrame, threshold: Threshold, shingle_width: int
) -> DataFrame:
    """Flag a ``doc_id`` as ``alone`` if too many of its shingles are unique to it for any match to be possible.

    A subrange of the shingle hashes is enough to rule out most documents, so only that subrange is
    shuffled. Documents that it cannot rule out, and documents with duplicate ids, go on to the
    full frequency count.
    """
    sample_fraction = min(
        1.5 * (1 - threshold.numerator / threshold.denominator) + 0.01, 0.99
    )
    max_hash = round((sample_fraction - 0.5) * 2**64)

    def sample_shingles(texts: pa.Array) -> pa.Array:
        sets = _compute_shingles(texts, shingle_width)
        sampled = filter_lists(sets, sets.values.to_numpy() <= max_hash)
        return pa.StructArray.from_arrays([_set_sizes(sets), sampled], ["size", "low"])

    singleton_shingles = (
        docs.select(
            "doc_id",
            map_texts(sample_shingles, "size bigint, low array<bigint>").alias(
                "parsed"
            ),
        )
        .select("doc_id", "parsed.size", explode("parsed.low").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
            count("*").alias("frequency"),
        )
        .filter("frequency = 1")
    )
    # In the union below, rows with a size are singleton shingles and rows with a null size are documents.
    can_match = threshold.reached(F.max("size") - count("size"), F.max("size"))
    has_unique_id = count_if(isnull("size")) == 1
    return (
        singleton_shingles.select("doc_id", "size")
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"),
            coalesce(has_unique_id & ~can_match, lit(False)).alias("alone"),
        )
    )


def _build_full_sets(docs: DataFrame, shingle_width: int) -> DataFrame:
    def compute_sets_and_digests(texts: pa.Array) -> pa.Array:
        sets = _compute_shingles(texts, shingle_width)
        shingle_arrays = np.split(sets.values.to_numpy(), sets.offsets.to_numpy()[1:])[
            :-1
        ]
        digests = pa.array(map(xxhash.xxh3_128_digest, shingle_arrays), pa.binary())
        return pa.StructArray.from_arrays(
            [digests, _set_sizes(sets), sets], ["digest", "size", "shingles"]
        )

    parsed = map_texts(
        compute_sets_and_digests, "digest binary, size bigint, shingles array<bigint>"
    )
    return docs.select(
        "doc_id", text_hash().alias("text_hash"), parsed.alias("parsed")
    ).select(
        monotonically_increasing_id().alias("set_id"), "doc_id", "text_hash", "parsed.*"
    )


def _sort_shingles_by_frequency(
    members: DataFrame, distinct_sets: DataFrame, materialize: Materializer
) -> DataFrame:
    deduplicated = members.join(
        distinct_sets.select("set_id").hint("shuffle_hash"), "set_id", "left_semi"
    )
    postings = deduplicated.select("set_id", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    return (
        salted_join(
            postings, shared_shingles.hint("shuffle_hash"), "shingle", shared_shingles
        )
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("frequency", "shingle"))).alias("ranked"))
        .join(distinct_sets.hint("shuffle_hash"), "set_id")
        .selectExpr(
            *("set_id", "size", "copies"),
            "bigint(first.doc_id) AS doc_id",
            "bigint(size(ranked)) AS shared",
            "ranked.shingle AS shingles",
            "ranked.frequency AS frequencies",
        )
    )


def _compute_shingles(texts: pa.Array, shingle_width: int) -> pa.ListArray:
    return shingle_sets(split_words(pc.ascii_lower(texts)), [shingle_width])


def _set_sizes(sets: pa.ListArray) -> pa.Array:
    return pc.list_value_length(sets).cast(pa.int64())
