from __future__ import annotations

import random
from collections import Counter
from functools import cache

import pytest

import corpus_pipeline
from flightmart.llm.corpus import SCHEMAS, read_table
from flightmart.llm.steps import store
from flightmart.sources.datasets import dataset_path
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal
from tests.llm import samples

SHARD_COLUMNS = ["shard_id", "shard_depth", "shard_bytes", "shard_rows"]
TOXIC = set(range(400, 460))
COPIES = {500, 501}
LEAKS = {502}


@cache
def planted_tables() -> dict[str, list[tuple]]:
    """Build input tables of clean documents seeded with synthetic toxic text, duplicates and a benchmark leak."""
    rng = random.Random(0)
    texts = {doc_id: samples.generate_text(rng, 100) for doc_id in range(100, 460)}
    texts |= {doc_id: f"{texts[doc_id]} you stupid idiot" for doc_id in TOXIC}
    benchmark_text = samples.generate_text(rng, 20)
    texts |= {
        500: texts[100].upper(),
        501: f"{texts[101]} again",
        502: f"{samples.generate_text(rng, 900)} {benchmark_text}",
    }
    return {
        "documents": [
            (doc_id, text, "en", "abc"[doc_id % 3], len(text))
            for doc_id, text in texts.items()
        ],
        "labels": [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(100, 450)],
        "benchmark": [(1, benchmark_text)],
    }


def write_input_tables(spark, data_dir, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).write.parquet(
            dataset_path(data_dir, name)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    return write_input_tables(
        spark, tmp_path_factory.mktemp("planted"), planted_tables()
    )


def test_each_stage_drops_expected_rows_with_edge_case_input(spark, planted):
    docs_df = samples.make_edge_case_documents(
        spark, planted_tables()["documents"] + samples.make_edge_case_rows()
    )
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, planted))
        samples.assert_other_columns_preserved(
            docs_df, input_df, SHARD_COLUMNS if name == "sharding" else []
        )
        assert docs_df.columns[: len(input_df.columns)] == input_df.columns
        dropped_by_stage[name] = Counter(
            row.doc_id for row in input_df.collect()
        ) - Counter(row.doc_id for row in docs_df.collect())
    assert dropped_by_stage["toxicity"] == Counter(TOXIC)
    assert dropped_by_stage["near_duplicates"] == Counter(
        [*COPIES, 5, 6, 10, 13, 13, 14, None]
    )
    assert dropped_by_stage["decontamination"] == Counter(LEAKS)
    assert {1, 2, 3} < dropped_by_stage["mixing"].keys() and not dropped_by_stage[
        "sharding"
    ]


def test_cli_writes_clean_reweighted_corpus(spark, planted, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", planted, str(tmp_path / "shards")]
    )
    corpus_pipeline.main()
    corpus_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {row.doc_id for row in corpus_rows} <= set(range(100, 400))
    source_shares = {
        source: count / len(corpus_rows)
        for source, count in Counter(row.source for row in corpus_rows).items()
    }
    assert source_shares == pytest.approx(
        {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}, abs=0.005
    )
    assert len(corpus_rows) == pytest.approx(300, abs=2)


def test_empty_inputs_produce_empty_corpus(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path, {})
    corpus_df = corpus_pipeline.run(spark, data_dir)
    assert (
        corpus_df.columns
        == read_table(spark, data_dir, "documents").columns + SHARD_COLUMNS
    )
    assert_rows_equal(corpus_df, [])
