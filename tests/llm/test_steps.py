from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, rpad, spark_partition_id

from flightmart.llm import steps
from tests.compare import assert_rows_equal
from tests.llm.samples import make_edge_case_documents, make_edge_case_rows
from tests.plans import get_final_plan


def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    join_key = expr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END")
    skewed_df = spark.range(0, 3000, 1, 16).withColumn("key", join_key)
    counts_df = steps.store(skewed_df.groupBy("key").count())
    joined_df = steps.salted_join(
        skewed_df.withColumn("count", lit("replaced")), counts_df, "key", counts_df
    )
    joined_rows = joined_df.select(
        "id", "key", "count", spark_partition_id().alias("task")
    ).collect()
    expected = [(n, [None, -1, n][n % 3], [1000, 1000, 1][n % 3]) for n in range(3000)]
    assert_rows_equal([row[:3] for row in joined_rows], expected)
    for hot_key in (None, -1):
        assert len({row.task for row in joined_rows if row.key == hot_key}) >= 3


@pytest.mark.parametrize(("limit", "is_broadcast"), [("2", True), ("1", False)])
def test_key_joins_respect_broadcast_limit_and_are_null_safe(
    spark, configure, limit, is_broadcast
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", steps.BROADCAST_ROWS: limit}
    )
    docs = make_edge_case_documents(spark)
    keys_df = steps.store(
        docs.filter("text IS NULL").select(
            "doc_id", steps.text_hash().alias("text_hash")
        )
    )
    assert_rows_equal(
        steps.semi_join_keys(docs, keys_df).select("doc_id", "text"),
        [(1, None), (None, None)],
    )
    unmatched_df = steps.anti_join_keys(docs, keys_df).select("doc_id", "text")
    assert_rows_equal(
        unmatched_df, [row[:2] for row in make_edge_case_rows() if row[1] is not None]
    )
    assert ("Broadcast" in get_final_plan(unmatched_df)) is is_broadcast


def test_temporary_store_deletes_files_on_exit_and_preserves_config(spark):
    original_conf = spark.conf.getAll
    with steps.temporary_store(spark) as store:
        files = [
            Path(urlsplit(file).path)
            for file in store(spark.range(3).distinct()).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert spark.conf.getAll == original_conf


def test_store_limits_arrow_batch_size_unless_session_overrides_it(spark, configure):
    @arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    def measure_max_batch_mb() -> float:
        texts_df = spark.range(0, 200, 1, 1).select(
            rpad(col("id").cast("string"), 100_000, "x").alias("text")
        )
        return (
            steps.store(texts_df.select(batch_bytes("text").alias("bytes")))
            .agg(F.max("bytes"))
            .first()[0]
            / 1e6
        )

    assert measure_max_batch_mb() < 5
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "32m"})
    assert measure_max_batch_mb() >= 20
