"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, min_by, xxhash64

from flightmart.llm.words import map_texts, shingle_sets, split_words


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_expr: Column, max_rows: int
) -> DataFrame:
    """Return (``doc_id``, ``text``, ``label``) for at most ``max_rows`` documents, sampled by a hash of their ID.

    Null labels, null IDs and labels with no matching document are ignored. If an ID has several
    labels or texts, the maximum is used. Exact duplicates and most near-duplicates are removed
    within each label, so that a model does not overfit to a heavily duplicated text.
    """

    def min_hash(texts: pa.Array) -> pa.Array:
        return pc.list_slice(shingle_sets(split_words(texts), [5]), 0, 1)

    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(label_expr).alias("label"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("family", map_texts(min_hash, "array<bigint>"))
        .groupBy("family", "label")
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text"))
        .select("doc_id", "text", "label")
    )
