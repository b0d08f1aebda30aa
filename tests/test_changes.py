from __future__ import annotations

from datetime import date

import pytest

from flightmart.plans.changes import capture, corrections, marts
from flightmart.plans.marts.jobs import rebuild_marts
from flightmart.plans.marts.star import star_join
from flightmart.sources.snapshots import Snapshots
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import DIM_AIRPORTS, DIM_PASSENGERS, ETL_LOG, FACT_FLIGHTS, MARTS
from tests.compare import assert_rows_equal
from tests.samples import NOW, make_raw_df

DELAYED_OVERRIDES = {"flight_status": "Delayed"}
OTHER_AIRPORT_OVERRIDES = {"arrival_airport": "HND", "age": None}


def test_replica_and_summary_apply_each_change_set_exactly_once(spark, warehouse):
    raw_versions = [
        make_raw_df(spark, {}, {}, {}, OTHER_AIRPORT_OVERRIDES),
        make_raw_df(
            spark,
            {"_loaded_at": NOW},
            {},
            {},
            OTHER_AIRPORT_OVERRIDES,
            DELAYED_OVERRIDES,
        ),
        make_raw_df(spark, {}, DELAYED_OVERRIDES, DELAYED_OVERRIDES),
    ]
    capture.start_replica(warehouse, raw_versions[0])
    capture.initialize_summary(warehouse, raw_versions[0])
    for sync_no in (1, 2):
        for run_warehouse, is_first_attempt in (
            (warehouse, True),
            (Warehouse(spark, warehouse.location), False),
        ):
            changes = capture.store_change_set(
                run_warehouse,
                capture.table_changes(*raw_versions[sync_no - 1 : sync_no + 1]),
                sync_no,
            )
            assert (
                capture.sync_replica(run_warehouse, changes, sync_no)
                is is_first_attempt
            )
            assert (
                capture.sync_summary(run_warehouse, changes, sync_no)
                is is_first_attempt
            )

    replica_df = warehouse.read(capture.REPLICA).select("flight_status", "sync_no")
    assert_rows_equal(replica_df, [("On Time", 0), ("Delayed", 1), ("Delayed", 2)])
    assert_rows_equal(
        warehouse.read(capture.MONTHLY_SUMMARY),
        [("NRT", date(2023, 6, 1), 3, 1, 2, -1, -2)],
    )


@pytest.mark.parametrize(
    ("start", "sync", "table"),
    [
        (capture.start_replica, capture.sync_replica, capture.REPLICA),
        (marts.start_marts, marts.sync_marts, FACT_FLIGHTS),
    ],
    ids=["replica", "facts"],
)
def test_delete_does_not_rewrite_other_month_partitions(
    spark, warehouse, start, sync, table
):
    flights = [
        {"departure_date": f"{month}/{day}/2023", "pilot_name": month}
        for month in "567"
        for day in "12"
    ]
    start(warehouse, make_raw_df(spark, *flights))
    before_rows = warehouse.read(table).select("*", "_metadata.file_path").collect()
    changes = capture.table_changes(
        make_raw_df(spark, *flights), make_raw_df(spark, *flights[1:])
    )
    sync(warehouse, capture.store_change_set(warehouse, changes, 1), 1)
    after_df = warehouse.read(table).select("*", "_metadata.file_path")
    assert_rows_equal(
        after_df.filter("pilot_name != '5'"),
        [row for row in before_rows if row.pilot_name != "5"],
    )
    assert after_df.count() == 5


def test_synced_marts_match_full_rebuild_without_changing_or_reusing_keys(
    spark, warehouse
):
    older_passenger = {"age": 31}
    undated_flight = {
        "passenger_id": "P2",
        "arrival_airport": "KIX",
        "departure_date": None,
    }
    raw_versions = [
        make_raw_df(spark, {}, {}, {}, older_passenger, undated_flight),
        make_raw_df(spark, {}, {}, DELAYED_OVERRIDES, {"airport_name": "Tokyo"}),
        make_raw_df(spark, older_passenger, undated_flight, undated_flight),
    ]
    marts.start_marts(warehouse, raw_versions[0])
    rebuilt_warehouse = Warehouse.temporary(spark)
    ignored_columns = [
        *(table.identity for table in MARTS),
        "_loaded_at",
        "_valid_from",
    ]
    for sync_no in (1, 2):
        previous_release = warehouse.release()
        changes = capture.store_change_set(
            warehouse,
            capture.table_changes(*raw_versions[sync_no - 1 : sync_no + 1]),
            sync_no,
        )
        assert marts.sync_marts(warehouse, changes, sync_no, NOW)
        assert not marts.sync_marts(
            Warehouse(spark, warehouse.location), changes, sync_no
        )

        rebuild_marts(rebuilt_warehouse, raw_versions[sync_no])
        assert_rows_equal(
            *(
                star_join(wh.release()).drop(*ignored_columns)
                for wh in (warehouse, rebuilt_warehouse)
            )
        )
        for table in (DIM_PASSENGERS, DIM_AIRPORTS):
            assert_rows_equal(
                *(
                    wh.read(table).drop(*ignored_columns)
                    for wh in (warehouse, rebuilt_warehouse)
                )
            )
            old_keys = {
                row[1:7]: row[0] for row in previous_release.read(table).collect()
            }
            for row in warehouse.read(table).collect():
                assert (
                    row[0] == old_keys[row[1:7]]
                    if row[1:7] in old_keys
                    else row[0] > previous_release.stored(table).last_key
                )
        assert_rows_equal(
            Snapshots(warehouse, FACT_FLIGHTS).read(NOW).drop("snapshot_at"),
            warehouse.read(FACT_FLIGHTS),
        )
    merge_log_df = warehouse.read(ETL_LOG).filter(
        "operation = 'MERGE' AND table_name = 'dim_passengers'"
    )
    assert warehouse.read(ETL_LOG).count() == 9
    assert_rows_equal(merge_log_df.select("rows_affected"), [(2,), (3,)])


def test_skipping_a_change_set_raises(spark, warehouse):
    capture.start_replica(warehouse, make_raw_df(spark, {}))
    with pytest.raises(ValueError, match="needs change set 1"):
        capture.sync_replica(
            warehouse,
            capture.table_changes(
                make_raw_df(spark), make_raw_df(spark, DELAYED_OVERRIDES)
            ),
            number=2,
        )


def test_merge_flights_is_idempotent(spark, warehouse):
    def merge_and_read(*records):
        corrections.merge_flights(warehouse, make_raw_df(spark, *records))
        return warehouse.read(corrections.FLIGHTS).select(
            "passenger_id", "pilot_name", "outcome"
        )

    merge_and_read(
        {"passenger_id": "kept"},
        {"passenger_id": "same", "pilot_name": None},
        {"passenger_id": "changed"},
    )
    outcomes = {"same": "UNCHANGED", "changed": "UPDATED", "new": "INSERTED"}
    batch = [
        {"passenger_id": passenger_id, "pilot_name": None} for passenger_id in outcomes
    ]
    target_only_row = ("kept", "Lee", "KEPT")
    assert_rows_equal(
        merge_and_read(*batch),
        [
            target_only_row,
            *(
                (passenger_id, None, outcome)
                for passenger_id, outcome in outcomes.items()
            ),
        ],
    )
    assert_rows_equal(
        merge_and_read(*batch),
        [
            target_only_row,
            *((passenger_id, None, "UNCHANGED") for passenger_id in outcomes),
        ],
    )
