"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

*Containment* is the fraction of an item's word shingles that occur in a document. Jaccard similarity
would miss a short item in a long document, as would a fixed-length document signature.
Instead, an item's signature is its k smallest shingle hashes, a uniform sample of the item. The
fraction of them found in a document estimates containment regardless of document length
(Broder, "On the resemblance and containment of documents", 1997).

Items are partitioned by size, and each partition uses the signature length and match count
required by its largest item (as in Zhu et al., "LSH Ensemble", 2016). The corpus is scanned once
without a shuffle: a Bloom filter over the signatures selects candidate documents, and a second one
over all item shingles prunes their irrelevant shingles. Candidate documents are joined with the
signatures, and each candidate pair is then verified against all of the item's shingles.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
)

from flightmart.functions.numbers import total
from flightmart.llm.steps import (
    broadcast_if_small,
    store,
    temporary_store,
    text_hash,
    anti_join_keys,
)
from flightmart.llm.words import (
    Words,
    normalize_words,
    filter_lists,
    map_texts,
    shingle_sets,
    split_words,
)

_MISS_PROBABILITY = 1e-12
_EXTRA_MATCHES = 3
# A Bloom filter has at most 2^22 64-bit cells. Each hash selects a cell, and three bits in it using these shifts.
_LEAST_CELL_BITS, _MOST_CELL_BITS = 16, 22
_BIT_SHIFTS = (22, 28, 34)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return one row per document and item (``item_id``, ``text``) with containment of at least ``threshold``.

    The columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles``, the exact
    ``containment`` and its MinHash ``estimate``. Words are lowercased and stripped of surrounding
    punctuation. Items with fewer than ``width`` words must match in full; null items and items
    without words never match. Duplicate documents and items each produce their own row.
    """
    return _matches(docs, benchmark, threshold, width).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, preserving all columns."""
    return anti_join_keys(
        docs, _matches(docs, benchmark, threshold, width).select("doc_id", "text_hash")
    )


def compute_signature_params(max_shingles: int, threshold: Fraction) -> tuple[int, int]:
    """Return the signature length and allowed number of missing hashes for items of up to ``max_shingles``.

    For small items, the signature is longer than the allowed number of missing shingles, so there are no
    false negatives. For large items, Hoeffding's bound keeps their probability below ``_MISS_PROBABILITY``.
    """
    max_missing = math.floor((1 - threshold) * max_shingles)
    sample_size = math.ceil(-2 * math.log(_MISS_PROBABILITY) / threshold**2)
    if max_missing + _EXTRA_MATCHES <= sample_size:
        return max_missing + _EXTRA_MATCHES, max_missing
    return sample_size, sample_size - math.ceil(sample_size * threshold / 2)


def _matches(
    docs: DataFrame, benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_ratio = Fraction(threshold).limit_denominator(10_000)
    with temporary_store(docs.sparkSession) as materialize:
        items = materialize(_build_item_signatures(benchmark, min_ratio, width))
        widths, shingle_count, signature_count = items.agg(
            collect_set("width"), total("item_shingles"), total(F.size("signature"))
        ).first()
        signatures = items.select(
            "item", "matches_needed", explode("signature").alias("shingle")
        )
        signature_bloom = _build_bloom_filter(signatures, signature_count)
        item_bloom = _build_bloom_filter(
            items.select(explode("shingles").alias("shingle")), shingle_count
        )
        candidate_docs = materialize(
            _find_candidates(docs, signature_bloom, item_bloom, widths or [width])
        )

        candidate_pairs = (
            candidate_docs.select("row", explode("hits").alias("shingle"))
            .join(broadcast_if_small(signatures, signature_count), "shingle")
            .groupBy("row", "item", "matches_needed")
            .agg(count("*").alias("matches"))
            .filter("matches >= matches_needed")
        )
        item_shingles = candidate_pairs.join(
            broadcast_if_small(items, shingle_count), "item"
        ).select(
            *("row", "item", "item_id", "item_shingles"),
            expr("matches / size(signature)").alias("estimate"),
            explode("shingles").alias("shingle"),
        )
        doc_shingles = candidate_docs.select(
            "row", "doc_id", "text_hash", explode("shingles").alias("shingle")
        )
        return store(
            item_shingles.hint("shuffle_hash")
            .join(doc_shingles, ["row", "shingle"])
            .groupBy(
                "row",
                "doc_id",
                "text_hash",
                "item",
                "item_id",
                "item_shingles",
                "estimate",
            )
            .agg(count("*").alias("shared_shingles"))
            .filter(
                col("shared_shingles") * min_ratio.denominator
                >= col("item_shingles") * min_ratio.numerator
            )
            .withColumn("containment", expr("shared_shingles / item_shingles"))
            .select(
                "doc_id",
                "item_id",
                "item_shingles",
                "shared_shingles",
                "containment",
                "estimate",
                "text_hash",
            )
        )


def _split_normalized_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words.respelled(normalize_words(words.vocabulary))


def _build_item_signatures(
    benchmark: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Compute each item's ``shingles`` and ``signature``. Size partition p holds items with up to 2^p shingles."""

    def shingle_items(texts: pa.Array) -> pa.Array:
        words = _split_normalized_words(texts)
        fields = [np.minimum(words.lengths, width), shingle_sets(words, [width])]
        return pa.StructArray.from_arrays(fields, ["width", "shingles"])

    lengths, max_missing = zip(
        *(compute_signature_params(2**partition, threshold) for partition in range(32))
    )
    size = F.size("shingles").cast("bigint")
    partition = length(F.bin(size - 1))
    return (
        benchmark.select(
            "item_id",
            map_texts(shingle_items, "width bigint, shingles array<bigint>").alias(
                "parsed"
            ),
        )
        .select(monotonically_increasing_id().alias("item"), "item_id", "parsed.*")
        .filter(size > 0)
        .withColumns(
            {
                "item_shingles": size,
                "signature": F.slice("shingles", 1, lit(list(lengths))[partition]),
            }
        )
        .withColumn(
            "matches_needed", F.size("signature") - lit(list(max_missing))[partition]
        )
    )


def _build_bloom_filter(
    shingles: DataFrame, shingle_count: int
) -> Broadcast[np.ndarray]:
    """Broadcast a size-capped Bloom filter. Saturation only adds false positives, which the exact joins remove."""
    cells = np.zeros(
        1
        << min(
            max((4 * shingle_count).bit_length(), _LEAST_CELL_BITS), _MOST_CELL_BITS
        ),
        np.int64,
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    cell_masks = (
        shingles.groupBy(expr(f"shingle & {len(cells) - 1}"))
        .agg(expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(cells)


def _apply_bloom_filter(sets: pa.ListArray, cells: np.ndarray) -> pa.ListArray:
    hashes = sets.values.to_numpy()
    cell_masks = cells[hashes & (len(cells) - 1)]
    is_hit = cell_masks != 0
    for shift in _BIT_SHIFTS:
        is_hit[is_hit] = cell_masks[is_hit] >> (hashes[is_hit] >> shift & 63) & 1
    return filter_lists(sets, is_hit)


def _find_candidates(
    docs: DataFrame,
    signature_bloom: Broadcast,
    item_bloom: Broadcast,
    widths: Collection[int],
) -> DataFrame:
    """Return documents with ``hits`` in ``signature_bloom``, plus a ``row`` id and ``shingles`` in ``item_bloom``."""

    def prefilter(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(_split_normalized_words(texts), widths)
        hits = _apply_bloom_filter(sets, signature_bloom.value)
        candidate_mask = np.repeat(
            pc.list_value_length(hits).to_numpy() > 0, pc.list_value_length(sets)
        )
        shingles = _apply_bloom_filter(
            filter_lists(sets, candidate_mask), item_bloom.value
        )
        return pa.StructArray.from_arrays([hits, shingles], ["hits", "shingles"])

    bloom_matches = map_texts(prefilter, "hits array<bigint>, shingles array<bigint>")
    return (
        docs.select(
            "doc_id", text_hash().alias("text_hash"), bloom_matches.alias("screened")
        )
        .filter("size(screened.hits) > 0")
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_hash",
            "screened.*",
        )
    )
