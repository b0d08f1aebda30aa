from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from flightmart.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_other_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.plans import get_final_plan

ADDED_COLUMNS = ("shard_id", "shard_depth", "shard_bytes", "shard_rows")


def reference_shards(docs: DataFrame, max_bytes: int) -> list[tuple]:
    """Compute expected shard assignments by recursively splitting oversized buckets on the next hash bit."""

    def split_bucket(rows: list[tuple], prefix: str) -> list[tuple]:
        bucket_bytes = sum(row[1] for row in rows)
        if bucket_bytes <= max_bytes or len({row[2] for row in rows}) == 1:
            return [
                (row[0], int(f"1{prefix}", 2), len(prefix), bucket_bytes, len(rows))
                for row in rows
            ]
        child_prefixes = (prefix + bit for bit in "01")
        return [
            assignment
            for child in child_prefixes
            for assignment in split_bucket(
                [row for row in rows if row[2].startswith(child)], child
            )
        ]

    hashed_rows = docs.select("doc_id", "text", xxhash64("doc_id", "text")).collect()
    return split_bucket(
        [
            (doc_id, len((text or "").encode()), f"{row_hash % 2**64:064b}")
            for doc_id, text, row_hash in hashed_rows
        ],
        "",
    )


def make_skewed_documents(spark, count: int) -> DataFrame:
    rng = random.Random(0)
    return documents(
        spark,
        [(doc_id, "é" * int(10 * rng.paretovariate(1.2))) for doc_id in range(count)],
    )


@pytest.mark.parametrize("max_bytes", [300, 10_000, 10**9])
def test_only_oversized_buckets_split(spark, max_bytes):
    docs = make_skewed_documents(spark, 2000)
    sharded_df = assign_shards(docs, max_bytes).select("doc_id", *ADDED_COLUMNS)
    assert_rows_equal(sharded_df, reference_shards(docs, max_bytes))
    assert all(
        row.shard_bytes <= max_bytes or row.shard_rows == 1
        for row in sharded_df.collect()
    )
    assert "Python" not in get_final_plan(sharded_df)


@pytest.mark.parametrize("rows", [None, []], ids=["odd", "empty"])
def test_assigns_shard_to_every_row_and_preserves_columns(spark, rows):
    docs = make_edge_case_documents(spark, rows)
    sharded_df = assign_shards(docs, max_bytes=500)
    assert_rows_equal(
        sharded_df.select("doc_id", *ADDED_COLUMNS), reference_shards(docs, 500)
    )
    assert_other_columns_preserved(sharded_df, docs, ADDED_COLUMNS)


def test_shard_size_limit_is_inclusive(spark):
    docs = documents(spark, [(1, "abc"), (2, "de")])
    assert_rows_equal(
        assign_shards(docs, max_bytes=5).select(*ADDED_COLUMNS), [(1, 0, 5, 2)] * 2
    )


def test_corpus_growth_only_moves_documents_to_descendant_shards(spark):
    before, after = (
        dict(
            assign_shards(make_skewed_documents(spark, count), 10_000)
            .select("doc_id", F.bin("shard_id"))
            .collect()
        )
        for count in (1500, 2000)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before)
    )


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    sharded_df = assign_shards(make_skewed_documents(spark, 500), 10_000)
    write_shards(sharded_df, str(tmp_path / "shards"))
    file_counts = [
        len(list(shard_dir.glob("part-*")))
        for shard_dir in (tmp_path / "shards").glob("shard_id=*")
    ]
    assert len(file_counts) > 2 and set(file_counts) == {1}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns),
        sharded_df,
    )
