from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm import steps
from flightmart.llm.jaccard import blocks, tiles
from flightmart.llm.jaccard.join import JaccardJoin
from flightmart.llm.jaccard.threshold import Threshold
from tests.compare import assert_rows_equal
from tests.llm import samples


def reference_jaccard_pairs(
    rows: list[tuple], join: JaccardJoin = JaccardJoin()
) -> tuple[list[set], list[tuple[int, int]]]:
    sets = [
        samples.build_shingles(
            samples.words_of(samples.lower_ascii(row[1])), join.width
        )
        for row in rows
    ]
    return sets, [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= Fraction(str(join.threshold)) * len(sets[a] | sets[b])
    ]


def reference_components(
    rows: list[tuple], join: JaccardJoin = JaccardJoin()
) -> list[tuple]:
    sets, edges = reference_jaccard_pairs(rows, join)
    components = [{index} for index in range(len(rows))]
    for a, b in edges:
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    degrees = Counter(node for edge in edges for node in edge)
    min_doc_ids = [
        min({rows[node][0] for node in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(sets[index]), min_doc_ids[index], degrees[index])
        for index, row in enumerate(rows)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build clusters above and below the threshold, a chain, boilerplate, templates and pairs exactly at the threshold."""
    rng = random.Random(0)
    footer, texts = samples.generate_text(rng, 30), []
    for length, num_copies in (
        (60, 120),
        (200, 20),
        (25, 20),
        (8, 10),
        (3, 5),
        *[(100, 3)] * 15,
    ):
        original = samples.generate_text(rng, length)
        texts += [
            samples.apply_random_edits(rng, original, rng.randrange(2 + length // 25))
            for _ in range(num_copies)
        ]
    texts += [
        f"{samples.generate_text(rng, rng.choice([0, 1, 3, 6, 80]))}\n{footer}"
        for _ in range(60)
    ]
    for suffix_length, include_template in ((2, False), (6, False), (6, True)):
        template = samples.generate_text(rng, 34)
        texts += [
            f"{template} {samples.generate_text(rng, suffix_length)}" for _ in range(4)
        ] * 2 + [template] * include_template
    chain_words = samples.generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    boundary_words = samples.generate_text(rng, 54).split()
    texts += [" ".join(boundary_words[:length]) for length in (54, 44, 35)] + [
        samples.generate_text(rng, 40, 2) for _ in range(20)
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


JOIN_CONFIGS = {
    "defaults": JaccardJoin(),
    "small blocks": JaccardJoin(block_sets=8, block_shingles=500),
    "loose pairs of words": JaccardJoin(threshold=0.3, width=2, block_sets=16),
    "equal sets only": JaccardJoin(threshold=1.0),
}


@pytest.mark.parametrize("name", JOIN_CONFIGS)
def test_components_and_degrees_match_brute_force(spark, configure, name):
    if name == "small blocks":
        configure(
            {steps.BROADCAST_ROWS: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
    rows = make_near_duplicate_corpus()
    assert_rows_equal(
        JOIN_CONFIGS[name].components(samples.documents(spark, rows)),
        reference_components(rows, JOIN_CONFIGS[name]),
    )


def test_tile_split_across_arrow_batches_preserves_all_edges(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "2k"})
    rows = make_near_duplicate_corpus()
    assert_rows_equal(
        JaccardJoin().components(samples.documents(spark, rows)),
        reference_components(rows),
    )


def test_each_pair_of_distinct_sets_is_reported_once(spark):
    rows = sorted(make_near_duplicate_corpus())
    sets, edges = reference_jaccard_pairs(rows)
    representatives = {sets.index(shingles) for shingles in sets}
    expected = [
        (
            rows[a][0],
            rows[b][0],
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in edges
        if {a, b} <= representatives
    ]
    assert min(pair[3] for pair in expected) == 0.8
    assert_rows_equal(
        JOIN_CONFIGS["small blocks"].pairs(samples.documents(spark, rows)), expected
    )


@pytest.mark.parametrize(
    "rows", [samples.make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_assigns_component_to_every_row(spark, rows):
    assert_rows_equal(
        JaccardJoin().components(samples.make_edge_case_documents(spark, rows)),
        reference_components(rows),
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    docs_df = samples.make_edge_case_documents(spark)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 7, 8, 9, -11, 2**62, 13, 13, None, None)],
    )
    samples.assert_other_columns_preserved(deduplicated_df, docs_df)


def test_templated_pages_collapse_to_one_set_before_join(spark, monkeypatch):
    template = samples.generate_text(random.Random(0), 60)
    input_counts = []
    deal_blocks = blocks.deal_blocks
    monkeypatch.setattr(
        blocks,
        "deal_blocks",
        lambda *args: input_counts.append(args[0].count()) or deal_blocks(*args),
    )
    pages_df = spark.range(5000).selectExpr(
        "id AS doc_id", f"'{template} request ' || id AS text"
    )
    assert_rows_equal(
        JaccardJoin().components(pages_df),
        [(doc_id, 58, 0, 4999) for doc_id in range(5000)],
    )
    assert input_counts == [1]


def make_tile(sets: list[set[int]], block_ids: list[int]) -> pa.Table:
    frequency = Counter(shingle for shingles in sets for shingle in shingles)
    ranked_sets = [
        sorted(
            (frequency[shingle], shingle)
            for shingle in shingles
            if frequency[shingle] > 1
        )
        for shingles in sets
    ]
    int_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "doc_id": range(len(sets)),
            "size": list(map(len, sets)),
            "block": block_ids,
            "frequencies": pa.array(
                [[count for count, _ in entries] for entries in ranked_sets],
                int_list_type,
            ),
            "shingles": pa.array(
                [[shingle for _, shingle in entries] for entries in ranked_sets],
                int_list_type,
            ),
        }
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(-6, 9), min_size=1), st.integers(0, 1)),
        min_size=1,
        max_size=12,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5)]),
    st.sampled_from([3, 10_000]),
)
def test_tile_filters_have_no_false_negatives(tile_rows, threshold, chunk_size):
    sets, block_ids = map(list, zip(*tile_rows))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "_ELEMENTS_AT_ONCE", chunk_size)
        actual_pairs = tiles.pairs(
            make_tile(sets, block_ids), Threshold.of(threshold)
        ).to_pylist()
    assert sorted(
        (pair["doc_id"], pair["other_id"], pair["shared_shingles"])
        for pair in actual_pairs
    ) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if (block_ids[a] != block_ids[b] or len(set(block_ids)) == 1)
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def test_filters_prune_most_pairs_and_candidates_are_verified_once(monkeypatch):
    rng = random.Random(0)
    verified_pairs = []
    original_verify = tiles._Tile._verified
    sets = [set(rng.sample(range(60), rng.randrange(20, 50))) for _ in range(100)]
    monkeypatch.setattr(
        tiles._Tile,
        "_verified",
        lambda tile, x, y: verified_pairs.extend(zip(x, y))
        or original_verify(tile, x, y),
    )
    tiles.pairs(make_tile(sets, [0] * 100), Threshold.of(0.8))
    assert (
        0
        < len(verified_pairs)
        == len(set(map(frozenset, verified_pairs)))
        < 100 * 99 / 2 / 4
    )
