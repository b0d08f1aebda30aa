from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from flightmart.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    settle_pairs,
)
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_other_columns_preserved,
    make_edge_case_documents,
    make_edge_case_rows,
    words_of,
)


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate ``budget`` by weight, cap each source at three times its size, and redistribute the excess."""
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while uncapped_sources and budget > 1e-9:
        words_per_weight = budget / sum(weights[source] for source in uncapped_sources)
        proposed_targets = {
            source: targets[source] + words_per_weight * weights[source]
            for source in uncapped_sources
        }
        targets |= {
            source: min(num_words, 3.0 * sizes[source])
            for source, num_words in proposed_targets.items()
        }
        budget = sum(
            num_words - targets[source]
            for source, num_words in proposed_targets.items()
        )
        uncapped_sources = {
            source for source in uncapped_sources if targets[source] < 3 * sizes[source]
        }
    return targets


def assert_valid_mix(
    plan_rows: list[Row], rows: list[tuple], weights: dict, share: float = 1.0
) -> None:
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, _, source, _ in rows:
        sizes[source] += len(words_of(text))
    for row in plan_rows:
        plan_by_source[row.source].append(row)
    assert sum(row.repeats for row in plan_rows) == len(rows)
    for source, target in reference_targets(
        sizes, weights, share * sum(sizes.values())
    ).items():
        source_rows, sampling_rate = plan_by_source[source], target / (
            sizes[source] or 1
        )
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.copies
            in (
                (math.floor(sampling_rate), math.ceil(sampling_rate))
                if row.size
                else (0,)
            )
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size <= 3 * row.size for row in source_rows
        )
        max_size = max(row.size * row.repeats for row in source_rows)
        assert (
            abs(sum(row.taken * row.repeats for row in source_rows) - target)
            <= max_size / 2 + 0.1
        )


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "a", "b", "tiny", "unweighted", None], [40, 20, 20, 1, 5, 10], k=3000
    )
    return [
        (doc_id, "w " * rng.randrange(60), "en", source, 0)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(("share", "fan_in"), [(1.0, 8), (0.25, 4096), (9.0, 4096)])
def test_sources_reach_capped_targets_regardless_of_partitioning(spark, share, fan_in):
    rows = make_skewed_rows()
    weights = {"hot": 1.0, "a": 5.0, "b": 2.0, "tiny": 5.0, None: 4.0, "absent": 9.0}
    docs_df = make_edge_case_documents(spark, rows)
    weights_df = create_local_df(
        spark, list(weights.items()), "source string, weight double"
    )
    plan_rows = plan_mix(docs_df, weights_df, share, fan_in=fan_in).collect()
    assert_valid_mix(plan_rows, rows, weights, share)
    if fan_in == 8:
        assert_rows_equal(
            plan_mix(
                make_edge_case_documents(spark, rows[::-1]).repartition(3),
                weights_df,
                share,
                fan_in=fan_in,
            ),
            plan_rows,
        )
        assert set(
            plan_mix(docs_df, weights_df, share, seed=1, fan_in=fan_in).collect()
        ) != set(plan_rows)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_edge_case_rows()[:3], []],
    ids=["odd", "wordless", "empty"],
)
def test_apply_mix_replicates_rows_according_to_plan(spark, rows):
    docs_df = make_edge_case_documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_df = plan_mix(docs_df, weights_df)
    assert_valid_mix(plan_df.collect(), rows, dict(weights_df.collect()))
    mixed_df = apply_mix(docs_df, plan_df)
    assert_rows_equal(
        [
            (row.doc_id, row.source, len(words_of(row.text)))
            for row in mixed_df.collect()
        ],
        [
            (row.doc_id, row.source, row.size)
            for row in plan_df.collect()
            for _ in range(row.copies * row.repeats)
        ],
    )
    assert_other_columns_preserved(mixed_df, docs_df)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "\uffff", "\U0001f600", None]
    docs_df = create_local_df(
        spark, [(source,) for source in sources[::-1] * 2], "source string"
    )
    assert_rows_equal(
        assign_cyclic_weights(docs_df, (5, 2, 1)), zip(sources, [5.0, 2.0, 1.0] * 3)
    )


def test_settle_pairs_preserves_total_mass_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    capacity = np.array([900, 500, 500, 300, 200, 100, 100, 0])
    mass = np.array([90, 400, 0, 150, 200, 33, 70, 0])
    outcomes = np.array(
        [
            settle_pairs(
                pa.table(
                    {
                        "identity": range(8),
                        "capacity": capacity,
                        "mass": mass,
                        "coin": draws,
                    }
                )
            )["mass"]
            for draws in rng.random((5000, 8))
        ]
    )
    assert (outcomes.sum(axis=1) == mass.sum()).all()
    assert ((outcomes >= 0) & (outcomes <= capacity)).all()
    assert (((outcomes > 0) & (outcomes < capacity)).sum(axis=1) <= 1).all()
    assert (abs(outcomes.mean(axis=0) - mass) <= 0.03 * capacity).all()
