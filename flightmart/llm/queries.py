"""Queries that run each operator with its production settings on the text tables in a data directory."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, size

from flightmart.llm import toxicity
from flightmart.llm.corpus import is_held_out, read_table, training_labels
from flightmart.llm.decontamination import find_contamination
from flightmart.llm.exact_dedup import mark_exact_duplicates
from flightmart.llm.jaccard.join import JaccardJoin
from flightmart.llm.mixing import assign_cyclic_weights, plan_mix
from flightmart.llm.pseudonyms import pseudonymise
from flightmart.llm.quality import train_quality
from flightmart.llm.sharding import assign_shards
from flightmart.llm.token_counts import count_tokens
from flightmart.llm.url_filter import Rule, fails_content_check, classify_urls
from flightmart.operators.bags import COPIES, expand_counts

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Session config key. Spark redacts values from its logs when the key contains "secret".
PSEUDONYM_SECRET = "spark.flightmart.llm.pseudonymSecret"
_DEMO_SECRET = "a public secret, for trial runs only"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document and report how much of each item it contains."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard and report the document and shard sizes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "shard_id",
        "shard_depth",
        "shard_bytes",
        "shard_rows",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's content check failure rate."""
    pages = read_table(spark, data_dir, "pages")
    check_results = pages.select("url", fails_content_check().alias("bad"))
    return classify_urls(pages, check_results, URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "domain",
        "labelled_pages",
        "bad_rate",
        "bad_rate_bound",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.train_toxicity(docs, training_labels(spark, data_dir)).score(docs)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source-reweighted corpus of the same size."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).withColumnRenamed("repeats", COPIES)
    return expand_counts(plan).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade: 0 is low quality, 1 is well written but toxic, and 2 is good.

    ``kept`` is false for documents that are more likely than not to be grade 0.
    """
    docs = read_table(spark, data_dir, "documents")
    grade = expr("CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END")
    model = train_quality(
        docs, training_labels(spark, data_dir).withColumn("grade", grade), grades=3
    )
    return model.rate(docs).select(
        "doc_id",
        (col("at_least")[1] >= 0.5).alias("kept"),
        "expected_grade",
        col("at_least")[1].alias("p_at_least_1"),
        col("at_least")[2].alias("p_at_least_2"),
        is_held_out().alias("held_out"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret from the ``PSEUDONYM_SECRET`` config key."""
    secret = spark.conf.get(PSEUDONYM_SECRET, _DEMO_SECRET)
    if secret == _DEMO_SECRET:
        warnings.warn(
            f"{PSEUDONYM_SECRET} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    pseudonymised = pseudonymise(
        read_table(spark, data_dir, "documents"), secret.encode()
    )
    return pseudonymised.select(
        "doc_id", "text", size("pii_spans").alias("n_replaced"), "pii_spans"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the documents with identical text and identify the one kept by deduplication."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates and the number of documents it matches."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        ignores_white_space=True,
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )
