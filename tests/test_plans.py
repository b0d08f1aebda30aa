"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from flightmart.catalog import QUERIES
from flightmart.operators import key_filters
from flightmart.operators.bags import expand_counts
from flightmart.plans.changes.marts import start_marts, sync_marts
from flightmart.plans.history.point_in_time import flights_with_versions
from flightmart.plans.marts import staging, star
from flightmart.plans.marts.incremental import extend_marts
from flightmart.plans.marts.jobs import rebuild_marts
from flightmart.plans.reports.airports import count_statuses_from_raw
from flightmart.plans.security.policy import apply_row_policy
from flightmart.plans.security.visibility import get_visible_flights
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Load, Release, Warehouse
from flightmart.tables import DIM_AIRPORTS, DIM_PASSENGERS, FACT_FLIGHTS, RAW_FLIGHTS
from tests.plans import (
    get_final_plan,
    walk_plan,
    count_shuffled_rows,
    get_shuffle_nodes,
)
from tests.samples import NOW, make_raw_df


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture(scope="module")
def skewed(spark) -> Release:
    """Return a warehouse release where one passenger has half of all flights and each passenger ID has two dimension rows."""
    numbered_df = make_raw_df(spark, {}, {"age": 31}).withColumn(
        "n", explode(sequence(lit(1), lit(6000)))
    )
    raw_df = numbered_df.withColumns(
        {
            "passenger_id": expr("IF(n <= 3000, 'hot', md5(string(n)))"),
            "arrival_airport": expr("md5(string(n))"),
        }
    )
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        load.replace(RAW_FLIGHTS, raw_df.drop("n").repartition(8))
    rebuild_marts(warehouse, warehouse.read(RAW_FLIGHTS), NOW)
    return warehouse.release()


PASSENGER_JOINS = {
    "facts": lambda raw, passengers, airports: star.key_lookup_join(
        staging.stg_flights(raw), passengers, airports
    ),
    "tallies": lambda raw, passengers, airports: count_statuses_from_raw(raw),
    "visible flights": lambda raw, passengers, airports: get_visible_flights(
        raw, ["SYSADMIN"]
    ),
    "point in time": lambda raw, passengers, airports: flights_with_versions(
        staging.flights(raw), passengers
    ),
}


@pytest.mark.parametrize("name", PASSENGER_JOINS)
def test_hot_passenger_key_triggers_skew_join_when_broadcast_is_disabled(
    skewed, configure, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    joined_df = PASSENGER_JOINS[name](
        *map(skewed.read, (RAW_FLIGHTS, DIM_PASSENGERS, DIM_AIRPORTS))
    )
    assert "SortMergeJoin(skew=true) [passenger_id" in get_final_plan(joined_df)


FACT_COUNT_QUERIES = (
    "airport_on_time on_time_rollup on_time_by_role entitlement_filter table_row_counts dq_flights "
    "data_quality_checks load_reconciliation"
).split()


@pytest.mark.parametrize("name", FACT_COUNT_QUERIES)
def test_fact_count_queries_aggregate_before_every_shuffle(
    spark, small_data, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for shuffle in get_shuffle_nodes(QUERIES[name](spark, small_data)):
        node_names = (node.nodeName() for node in walk_plan(shuffle))
        assert "Aggregate" in next(
            name
            for name in node_names
            if "Aggregate" in name or name.startswith("Scan")
        )


@pytest.mark.parametrize("listed_keys", [0, 64], ids=["bloom filter", "listed keys"])
def test_new_dimension_row_avoids_shuffling_unrelated_facts(
    spark, warehouse, configure, monkeypatch, listed_keys
):
    numbered_df = make_raw_df(spark, {}, {}, {}).withColumn(
        "n", explode(sequence(lit(1), lit(2000)))
    )
    rebuild_marts(
        warehouse,
        numbered_df.withColumn("passenger_id", expr("'P' || n")).drop("n"),
        NOW,
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(key_filters, "_MOST_LISTED_KEYS", listed_keys)
    shuffled_counts = []

    def track_shuffled_rows(method):
        return lambda *args: shuffled_counts.append(
            count_shuffled_rows(args[-1])
        ) or method(*args)

    monkeypatch.setattr(Load, "append", track_shuffled_rows(Load.append))
    monkeypatch.setattr(Load, "materialize", track_shuffled_rows(Load.materialize))
    with warehouse.load(NOW) as load:
        extend_marts(load, make_raw_df(spark, {"age": 31, "departure_date": None}))
    assert load.rows_written[FACT_FLIGHTS.name] == 3
    assert sum(shuffled_counts) < 40


@pytest.mark.parametrize("listed_keys", [0, 64], ids=["bloom filter", "listed keys"])
def test_flight_deletion_avoids_shuffling_remaining_facts(
    spark, warehouse, configure, monkeypatch, listed_keys
):
    pilots = explode(sequence(lit(1), lit(2000)).cast("array<string>"))
    start_marts(warehouse, make_raw_df(spark, {}).withColumn("pilot_name", pilots))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(key_filters, "_MOST_LISTED_KEYS", listed_keys)
    shuffled_counts = []

    def track_shuffled_rows(method):
        return lambda self, df, *args: shuffled_counts.append(
            count_shuffled_rows(df)
        ) or method(self, df, *args)

    monkeypatch.setattr(Table, "write", track_shuffled_rows(Table.write))
    monkeypatch.setattr(Load, "materialize", track_shuffled_rows(Load.materialize))
    assert sync_marts(
        warehouse,
        make_raw_df(spark, {"pilot_name": "1"}).withColumn("_copies", lit(-1)),
        1,
    )
    assert sorted(
        int(fact.pilot_name) for fact in warehouse.read(FACT_FLIGHTS).collect()
    ) == list(range(2, 2001))
    assert sum(shuffled_counts) < 200


def test_expand_counts_shuffles_only_rows_with_large_counts(spark):
    expanded_df = expand_counts(
        spark.range(1000).selectExpr("id", "IF(id = 0, 250L, 1L) AS _copies"),
        chunk_size=100,
    )
    assert (expanded_df.count(), count_shuffled_rows(expanded_df)) == (1249, 3)


def test_airport_on_time_prunes_columns_and_avoids_global_sort(spark, small_data):
    plan = get_final_plan(QUERIES["airport_on_time"](spark, small_data))
    assert sorted(
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ) == [4, 6, 6]
    assert "TakeOrderedAndProject" in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_role_scoped_flights_broadcast_only_dimensions(spark, small_data):
    assert "BuildLeft" not in get_final_plan(
        QUERIES["secure_flights"](spark, small_data)
    )


def test_row_policy_is_pushed_down_to_scan(golden_warehouse):
    airports_df = golden_warehouse.read(DIM_AIRPORTS)
    assert "PushedFilters: [EqualNullSafe(continent_code,ASIA)]" in get_final_plan(
        apply_row_policy(airports_df, "role_japan")
    )
    assert "PushedFilters: []" in get_final_plan(
        apply_row_policy(airports_df, "sysadmin")
    )
    assert "FileScan" not in get_final_plan(apply_row_policy(airports_df, "public"))


def test_frequent_flyers_applies_window_group_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_final_plan(QUERIES["frequent_flyers"](spark, small_data)),
    )


def test_access_log_pushes_down_filters_and_sorts_newest_first(spark, small_data):
    log_df = QUERIES["access_log"](spark, small_data)
    assert re.search(
        r"PushedFilters: .*EqualTo\(database_name.*GreaterThanOrEqual\(start_time",
        get_final_plan(log_df),
    )
    start_times = [row.start_time for row in log_df.collect()]
    assert start_times == sorted(start_times, reverse=True)


def test_etl_log_history_is_sorted_by_start_time(spark, awkward_data):
    sort_keys = [
        (row.started_at, row.log_id)
        for row in QUERIES["etl_log_history"](spark, awkward_data).collect()
    ]
    assert sort_keys == sorted(sort_keys)
