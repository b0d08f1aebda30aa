from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from flightmart import expected
from flightmart.plans.history import queries, versions
from flightmart.plans.history.point_in_time import flights_with_versions
from flightmart.plans.marts import staging
from flightmart.plans.marts.jobs import append_to_marts, rebuild_marts
from flightmart.sources.datasets import read_dataset
from flightmart.sources.snapshots import Snapshots
from flightmart.sources.table import Table, create_local_df
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import DIM_PASSENGERS, FACT_FLIGHTS
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import NOW, make_raw_df

AGES = Table("history.ages", {"days_old": "int"})


def days_ago(days: float):
    return NOW - timedelta(days=days)


@pytest.mark.parametrize(
    "job", [versions.merge_versions, versions.append_new_descriptions]
)
def test_version_load_preserves_surrogate_keys_and_is_idempotent(
    spark, warehouse, awkward_data, job
):
    raw_df = read_dataset(spark, awkward_data, "raw_flights")
    with warehouse.load() as load:
        initial_write = load.replace(
            DIM_PASSENGERS, read_dataset(spark, awkward_data, "passenger_versions")
        )
    job(warehouse, raw_df, NOW)
    updated_df = warehouse.read(DIM_PASSENGERS)

    mutable_columns = (
        ["_valid_to", "_is_current"] if job is versions.merge_versions else []
    )
    existing_versions_df = updated_df.filter(
        updated_df.passenger_key <= initial_write.greatest_key
    )
    assert_rows_equal(
        existing_versions_df.drop(*mutable_columns),
        initial_write.rows.drop(*mutable_columns),
    )
    assert (
        updated_df.select("passenger_key").distinct().count()
        == updated_df.count()
        > initial_write.count
    )
    assert_rows_equal(
        Snapshots(warehouse, DIM_PASSENGERS)
        .as_of(NOW, NOW + timedelta(days=2))
        .drop("snapshot_at"),
        updated_df,
    )
    job(warehouse, raw_df, NOW + timedelta(days=1))
    assert_rows_equal(warehouse.read(DIM_PASSENGERS), updated_df)


@pytest.mark.parametrize("short_history", [0, 2, 1000])
def test_point_in_time_join_is_independent_of_short_history_threshold(
    spark, awkward_data, short_history
):
    flights_df = staging.flights(read_dataset(spark, awkward_data, "raw_flights"))
    joined_df = flights_with_versions(
        flights_df,
        read_dataset(spark, awkward_data, "passenger_versions"),
        short_history,
    )
    assert_matches_sql(
        joined_df, expected.result_sql(queries.flights_point_in_time), awkward_data
    )


@pytest.fixture
def snapshots(spark, warehouse) -> Snapshots:
    """Create 50-, 40- and 20-day-old snapshots that each store their age, plus an empty 10-day-old one."""
    snapshots = Snapshots(warehouse, AGES)
    for days in (50, 40, 20, 10):
        snapshots.store(
            create_local_df(spark, [(days,)], AGES.schema).filter("days_old > 10"),
            days_ago(days),
        )
    return snapshots


def read_ages_as_of(snapshots: Snapshots) -> dict[float, list[int]]:
    return {
        days: [row.days_old for row in snapshots.as_of(days_ago(days), NOW).collect()]
        for days in (30.001, 30, 20.001, 20, 5)
    }


def test_as_of_reads_effective_snapshot_and_snapshots_are_immutable(spark, snapshots):
    snapshots.store(create_local_df(spark, [(-1,)], AGES.schema), days_ago(20))
    assert read_ages_as_of(snapshots) == {
        30.001: [],
        30: [40],
        20.001: [40],
        20: [20],
        5: [],
    }


def test_expire_removes_only_unreachable_snapshots(snapshots):
    root = Path(snapshots.warehouse.location.removeprefix("file:"))
    ages_before = read_ages_as_of(snapshots)
    oldest_folder, *retained_folders = sorted(root.glob("history/*/load-*"))
    assert f"{days_ago(50):%Y%m%d}" in str(oldest_folder) and retained_folders

    assert snapshots.expire(NOW) == [days_ago(50)]
    assert snapshots.expire(NOW) == []
    assert read_ages_as_of(snapshots) == ages_before
    assert sorted(root.glob("history/*/load-*")) == retained_folders


def test_expire_in_later_run_leaves_files_for_manual_cleanup(spark, snapshots):
    reopened_snapshots = Snapshots(Warehouse(spark, snapshots.warehouse.location), AGES)
    assert reopened_snapshots.expire(NOW) == [days_ago(50)]
    assert reopened_snapshots.read(days_ago(50)).isEmpty()
    assert len(reopened_snapshots.warehouse.unused_folders()) == 1


def test_mart_loads_support_time_travel_and_expire_keeps_shared_folders(
    spark, warehouse
):
    rebuild_marts(warehouse, make_raw_df(spark, {"pilot_name": "first"}), days_ago(50))
    appended_flight = {
        "passenger_id": "P2",
        "arrival_airport": "HND",
        "pilot_name": "second",
    }
    append_to_marts(warehouse, make_raw_df(spark, appended_flight), days_ago(40))
    rebuild_marts(warehouse, make_raw_df(spark, {"pilot_name": "third"}), days_ago(10))
    fact_snapshots = Snapshots(warehouse, FACT_FLIGHTS)
    assert fact_snapshots.expire(NOW) == [days_ago(50)]
    assert_rows_equal(
        fact_snapshots.as_of(days_ago(20), NOW).select("pilot_name"),
        [("first",), ("second",)],
    )
    assert_rows_equal(
        fact_snapshots.as_of(NOW, NOW).drop("snapshot_at"), warehouse.read(FACT_FLIGHTS)
    )
