"""Test queries on sample data against reference SQL where available, otherwise against held-out labels."""

from __future__ import annotations

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from flightmart import expected
from flightmart.llm import queries
from flightmart.llm.corpus import SCHEMAS, read_table, training_labels
from flightmart.sources.datasets import dataset_path
from tests.compare import assert_rows_equal

QUERIES_WITH_REFERENCE_SQL = [
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.source_mix,
    queries.exact_copies,
    queries.near_duplicate_components,
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, medium_data, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{dataset_path(medium_data, name)}'"
            )
        reference_result = connection.sql(
            expected.result_sql(query) or expected.fixed_columns_sql(query)
        )
        columns = reference_result.columns
        expected_rows = reference_result.fetchall()
    assert expected_rows
    assert_rows_equal(query(spark, medium_data).select(*columns), expected_rows)


def test_training_labels_exclude_held_out_documents(spark, medium_data):
    labels = read_table(spark, medium_data, "labels").collect()
    assert_rows_equal(
        training_labels(spark, medium_data),
        [row for row in labels if not is_held_out(row.doc_id)],
    )


def test_toxicity_has_high_precision_and_recall_on_held_out_documents(
    spark, large_data
):
    scored_rows = queries.toxicity_scores(spark, large_data).collect()
    assert len(scored_rows) == read_table(spark, large_data, "documents").count()
    assert all(
        (row.held_out, row.predicted) == (is_held_out(row.doc_id), row.score >= 0.3)
        for row in scored_rows
    )
    labels = dict(
        read_table(spark, large_data, "labels").select("doc_id", "toxic").collect()
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) > 9 * max(
        outcomes.count((1, 0)), outcomes.count((0, 1))
    )


def test_quality_grades_follow_held_out_label_order(spark, large_data):
    graded_df = queries.quality_grades(spark, large_data).join(
        read_table(spark, large_data, "labels"), "doc_id"
    )
    low_quality, toxic, high_quality = (
        graded_df.filter("held_out")
        .groupBy(expr("quality * (2 - toxic)").alias("grade"))
        .agg(
            avg("expected_grade").alias("expected"),
            avg(col("kept").cast("int")).alias("kept"),
        )
        .orderBy("grade")
        .collect()
    )
    assert low_quality.expected + 1 < toxic.expected < high_quality.expected - 0.2
    assert low_quality.kept < 0.05 and high_quality.kept > 0.99


def test_shards_cover_all_documents_within_size_limit(spark, large_data):
    assignments_df = queries.shard_assignments(spark, large_data)
    shards = (
        assignments_df.groupBy("shard_id", "shard_bytes", "shard_rows")
        .agg(F.sum("n_bytes"), count("*"))
        .collect()
    )
    assert len(shards) > 1 and all(
        row[1:3] == row[3:] and row.shard_bytes <= 16 * 1024**2 for row in shards
    )
    assert_rows_equal(
        assignments_df.select("doc_id"),
        read_table(spark, large_data, "documents").select("doc_id"),
    )
