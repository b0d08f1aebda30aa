from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from flightmart.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_other_columns_preserved,
    documents,
    lower_ascii,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.plans import get_final_plan, count_shuffled_rows


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_digest[hashlib.sha256(lower_ascii(text).encode()).hexdigest()].append(
            doc_id
        )
    marked_rows = []
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        marked_rows += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return marked_rows


@pytest.mark.parametrize(
    "counters", [1, 6, None], ids=["none heavy", "some heavy", "all heavy"]
)
def test_mark_and_drop_match_reference_on_edge_cases(spark, counters):
    docs_df = make_edge_case_documents(spark)
    expected = reference_exact_dedup(make_edge_case_rows())
    assert_rows_equal(mark_exact_duplicates(docs_df, counters), expected)
    deduplicated_df = drop_exact_duplicates(docs_df, counters)
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )
    assert_other_columns_preserved(deduplicated_df, docs_df)


def test_empty_input_produces_empty_output(spark):
    docs_df = make_edge_case_documents(spark, [])
    assert (
        mark_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )


def test_heavy_hitter_duplicates_are_not_shuffled(spark):
    rows = [
        (doc_id, "HOT" if doc_id % 3 else f"text {doc_id // 6}")
        for doc_id in range(3000)
    ]
    marked_df = mark_exact_duplicates(documents(spark, rows), counters=10)
    assert_rows_equal(marked_df, reference_exact_dedup(rows))
    assert count_shuffled_rows(marked_df) == 1000
    assert "Python" not in get_final_plan(marked_df)


@pytest.mark.parametrize("blocks", [1, 5, 100])
def test_misra_gries_respects_size_and_error_bounds(spark, blocks):
    rng, num_counters = random.Random(blocks), 20
    values = [int(rng.paretovariate(0.4)) % 10**9 for _ in range(40_000)]
    values_df = create_local_df(spark, [(value,) for value in values], "value bigint")
    summary = dict(misra_gries(values_df, num_counters, blocks).collect())
    assert 3 <= len(summary) <= num_counters
    for value, count in Counter(values).items():
        assert (
            count - len(values) / (num_counters + 1) <= summary.get(value, 0) <= count
        )
