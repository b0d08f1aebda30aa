"""Compare the generic operators with brute-force results, using groups that span many partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    when,
)

from flightmart.operators import bags, graph, key_filters, keys, ordered
from flightmart.operators.intervals import aggregate_overlaps
from flightmart.operators.skew import hot_keys
from flightmart.plans.marts import staging
from flightmart.plans.reports import routes
from flightmart.sources.datasets import read_dataset
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal, select

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_series(length: int) -> list[tuple]:
    """Return ordered (key, position, value) rows for a hot key, a null key and a single-row key."""
    rng = random.Random(length)
    sizes = {"hot": length, None: length // 4, "single": 1}
    return [
        (key, position, rng.randrange(1000))
        for key, size in sizes.items()
        for position in range(size)
    ]


def with_earlier_values(rows: list[tuple]) -> list[tuple[tuple, list[int]]]:
    groups = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
    return [
        (row, [value for _, _, value in group[:index]])
        for group in groups
        for index, row in enumerate(group)
    ]


@pytest.mark.parametrize("length", [12, 300])
def test_window_operators_include_preceding_rows_across_partitions(spark, length):
    rows = make_skewed_series(length)
    df = create_local_df(
        spark,
        random.Random(1).sample(rows, len(rows)),
        "key string, position int, value int",
    )
    window_args = (["key"], ["position"])
    history = with_earlier_values(rows)
    sparse_value = when(col("value") < 100, col("value"))

    assert_rows_equal(
        ordered.with_row_number(df, *window_args, "number"),
        [(*row, len(prior) + 1) for row, prior in history],
    )
    assert_rows_equal(
        ordered.with_preceding_max(df, *window_args, sparse_value, "peak"),
        [
            (*row, max((value for value in prior if value < 100), default=None))
            for row, prior in history
        ],
    )
    assert_rows_equal(
        ordered.with_preceding_values(df, *window_args, "value", 7, "recent"),
        [(*row, prior[-7:]) for row, prior in history],
    )


def test_as_of_join_matches_latest_event_and_preserves_all_rows(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "a", "b", "c", None]), rng.choice([None, *range(40)]))
        for _ in range(300)
    ]
    events = [
        (rng.choice(["a", "b", None]), rng.choice([None, 5, 6, 30]), number)
        for number in range(40)
    ]

    def get_latest_event(key, time):
        matches = [
            (ts, number)
            for k, ts, number in events
            if None not in (key, time, ts) and k == key and ts <= time
        ]
        return max(matches, default=(None, None))

    joined_df = ordered.as_of_join(
        create_local_df(spark, rows, "key string, time int"),
        create_local_df(spark, events, "key string, at int, number int"),
        ["key"],
        "time",
        "at",
    )
    assert_rows_equal(joined_df, [(*row, *get_latest_event(*row)) for row in rows])


@pytest.mark.parametrize("spread", [20, 3000, 2**50])
def test_aggregate_overlaps_matches_brute_force(spark, spread):
    rng = random.Random(spread)

    def make_interval(*signs: int) -> tuple:
        start = rng.randrange(-spread, spread)
        length = int(spread ** rng.random()) * rng.choice(signs)
        return rng.choice(["a", "a", "a", "b", None]), start, start + length

    probes = [(number, *make_interval(0, 1, 1)) for number in range(400)]
    intervals = [
        (*make_interval(1, 1, 1, 0, -1), 1, rng.randrange(10**6)) for _ in range(1500)
    ]
    expected = []
    for number, key, start, end in probes:
        matches = [
            value
            for k, lower, upper, _, value in intervals
            if k == key and lower <= end and upper > start
        ]
        if matches and key is not None:
            expected.append((number, key, start, end, len(matches), min(matches)))

    overlaps_df = aggregate_overlaps(
        create_local_df(
            spark, probes, "number int, key string, start bigint, end bigint"
        ),
        create_local_df(
            spark, intervals, "key string, start bigint, end bigint, met int, least int"
        ),
        ["key"],
        {"met": F.sum, "least": F.min},
    )
    assert_rows_equal(overlaps_df, expected)


@pytest.mark.parametrize("passes_by_id", [0, 3])
def test_connected_components_handles_long_chains_and_large_stars(spark, passes_by_id):
    chain = range(300)
    star = range(1000, 1200)
    cycle = [2000, 2001, 2002]
    edges = [
        *pairwise(chain),
        *((leaf, star[7]) for leaf in star),
        *pairwise(cycle * 2),
        (3000, 3000),
        (3001, None),
    ]
    labels_df = graph.connected_components(
        create_local_df(spark, edges, "src int, dst int"), passes_by_id
    )
    members_df = (
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(members_df, [(list(chain),), (list(star),), (cycle,)])


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 3), ("a", "", 1), ("b", "a", 1), ("c", "b", 2)],
        [
            ("a", "b", 1),
            ("b", "c", 1),
            ("c", "d", 5),
            ("c", "a", 1),
            ("d", "", 1),
            ("", "a", 1),
        ],
    ],
    ids=["dead ends", "no dead end"],
)
@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_page_rank_matches_reference_power_iteration(spark, edges, broadcast_bytes):
    scores = dict.fromkeys(["a", "b", "c", "d", ""], 1 / 5)
    out_weights = {
        node: sum(weight for src, _, weight in edges if src == node) for node in scores
    }
    for _ in range(20):
        contributions = dict.fromkeys(
            scores, sum(scores[node] for node in scores if not out_weights[node]) / 5
        )
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / 5 + 0.85 * contribution
            for node, contribution in contributions.items()
        }

    nodes_df = create_local_df(spark, [(node,) for node in scores], "node string")
    edges_df = create_local_df(spark, edges, "src string, dst string, weight int")
    assert_rows_equal(
        graph.page_rank(nodes_df, edges_df, broadcast_bytes=broadcast_bytes),
        scores.items(),
    )


def test_expand_counts_distributes_large_counts_across_tasks(spark):
    counts_df = create_local_df(
        spark,
        [("hot", 10_001), (None, 1), ("none", 0), ("less", -2)],
        "row string, _copies bigint",
    )
    records = (
        bags.expand_counts(counts_df, chunk_size=100)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(record.row for record in records) == {"hot": 10_001, None: 1}
    assert max(Counter(record.task for record in records).values()) < 2500


def test_net_changes_handles_duplicates_and_nulls(spark):
    rng = random.Random(3)
    before, after = (
        [(rng.choice(["a", "A", "", None]), rng.choice([0, None])) for _ in range(40)]
        for _ in range(2)
    )
    snapshot_dfs = [
        create_local_df(spark, rows, "text string, number int")
        for rows in (before, after)
    ]
    inserts = Counter(after) - Counter(before)
    deletes = Counter(before) - Counter(after)
    assert_rows_equal(
        bags.expand_changes(bags.net_changes(*snapshot_dfs, ["text", "number"])),
        [("INSERT", *row) for row in inserts.elements()]
        + [("DELETE", *row) for row in deletes.elements()],
    )


def test_remove_copies_deletes_oldest_duplicates_first(spark):
    rows = [
        (None, 0),
        (None, 0),
        (None, 1),
        (None, 1),
        (None, 2),
        ("all", 0),
        ("other", 0),
        ("other", 0),
    ]
    removals_df = create_local_df(
        spark, [(None, 3), ("all", 5), ("absent", 1)], "text string, _copies bigint"
    )
    remaining_df = bags.remove_copies(
        create_local_df(spark, rows, "text string, age int"), removals_df, "age"
    )
    assert_rows_equal(remaining_df, [(None, 1), (None, 2), ("other", 0), ("other", 0)])


@pytest.mark.parametrize("partitions", [1, 5])
def test_sequential_keys_do_not_depend_on_partitioning(spark, partitions):
    values = [None, *sorted([*range(50), *range(10)])]
    df = create_local_df(
        spark, [(value,) for value in reversed(values)], "value int"
    ).repartition(partitions)
    assert_rows_equal(
        keys.add_sequential_keys(df, "key", ["value"], start=100),
        enumerate(values, start=100),
    )


def test_key_counts_are_exact_across_bigint_range(spark):
    values = [
        0,
        1,
        -1,
        32767,
        32768,
        32769,
        -32767,
        -32768,
        -32769,
        2**63 - 1,
        1 - 2**63,
    ]
    keys_df = create_local_df(
        spark, [(value,) for value in [*values, None, None]], "key bigint"
    )
    assert_rows_equal(keys.key_counts(keys_df, "key"), [(len(values) + 2, len(values))])
    assert not keys.has_repeated_keys(keys_df, "key")
    assert keys.has_repeated_keys(keys_df.union(keys_df.filter("key = -32768")), "key")


def test_hot_keys_returns_only_keys_that_skew_a_partition(spark):
    df = spark.range(9000).selectExpr(
        "CASE WHEN id < 3000 THEN 'hot' WHEN id < 6000 THEN string(id) END AS key"
    )
    assert hot_keys(df, "key") == ["hot"]
    assert hot_keys(df.filter("false"), "key") == []


@pytest.mark.parametrize("count", [0, 5, 5000])
def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark, count):
    keys_df = create_local_df(
        spark, [(f"k{number}",) for number in range(count)] + [(None,)], "key string"
    )
    df = spark.range(-1, 20_000).selectExpr("IF(id < 0, NULL, 'k' || id) AS key")
    matched_keys = {
        row.key for row in key_filters.prefilter_by_keys(df, keys_df, "key").collect()
    }
    assert matched_keys >= {f"k{number}" for number in range(count)}
    assert len(matched_keys) <= count + 2 and None not in matched_keys


@pytest.mark.parametrize("share_of_hot_ids", [0, 0.5, 1])
def test_moves_do_not_depend_on_hot_key_selection(
    spark, awkward_data, monkeypatch, share_of_hot_ids
):
    arrivals_df = staging.flights_with_airport(
        read_dataset(spark, awkward_data, "raw_flights")
    )
    ids = sorted({row.passenger_id for row in arrivals_df.collect()})
    monkeypatch.setattr(
        routes, "hot_keys", lambda df, key: ids[: round(share_of_hot_ids * len(ids))]
    )
    assert_rows_equal(routes.moves(arrivals_df), select(awkward_data, "FROM moves"))
