from __future__ import annotations

import os
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit, sequence

from flightmart import expected
from flightmart.functions.times import utc_now
from flightmart.plans.changes.capture import table_changes
from flightmart.plans.marts.star import star_join
from flightmart.session import get_shuffle_partitions
from flightmart.sources.datasets import DATABASE, SCHEMAS, read_dataset
from flightmart.sources.files import Folder
from flightmart.sources.landing import HiddenDeliveries
from flightmart.sources.snapshots import Snapshots
from flightmart.sources.table import create_local_df
from flightmart.sources.warehouse import Warehouse
from flightmart.streaming import access, flights, queries, raw
from flightmart.streaming.backfill import backfill
from flightmart.streaming.runner import read_feed
from flightmart.streaming.state import UpsertTable
from flightmart.tables import ETL_LOG, MARTS, RAW_FLIGHTS
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.plans import get_shuffle_nodes
from tests.samples import NOW, write_landing_files, make_raw_df


class CrashingWarehouse(Warehouse):
    """A made-up crash at the worst moment: the load is published, but Spark does not learn of it."""

    def _publish(self, load):
        super()._publish(load)
        raise OSError("made-up crash")


def track_sessions(stream, warehouse):
    return access.track_sessions(stream, warehouse, DATABASE)


def stored(table):
    return lambda warehouse: warehouse.read(table)


JOBS = {
    queries.stream_incremental_marts: (
        flights.maintain_marts,
        "raw_flights",
        lambda marts: star_join(marts.release()),
    ),
    queries.stream_airport_on_time: (
        flights.maintain_on_time,
        "raw_flights",
        flights.LIVE_ON_TIME.read,
    ),
    queries.stream_passenger_upsert: (
        flights.maintain_passengers,
        "raw_flights",
        flights.CURRENT_PASSENGERS.read,
    ),
    queries.stream_dedup_flights: (
        flights.deduplicate_flights,
        "raw_flights",
        stored(flights.DISTINCT_FLIGHTS),
    ),
    queries.stream_load_quality: (
        flights.monitor_quality,
        "raw_flights",
        stored(flights.LOAD_QUALITY),
    ),
    queries.stream_access_sessions: (
        track_sessions,
        "query_history",
        access.SESSIONS.read,
    ),
    queries.stream_failure_bursts: (
        access.alert_on_failure_bursts,
        "query_history",
        access.FAILURE_BURSTS.read,
    ),
}


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_out_of_order_data_and_batch_replay_do_not_change_result(
    spark, warehouse, awkward_data, tmp_path, query
):
    job, table, read_result = JOBS[query]
    feed_path = str(tmp_path / "feed")
    for index, batch_df in enumerate(
        read_dataset(spark, awkward_data, table).randomSplit([1.0, 2.0, 6.0], seed=1)
    ):
        batch_df.write.mode("append").parquet(feed_path)
        stream = read_feed(spark, feed_path, SCHEMAS[table])
        if index == 1:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(
                    stream, CrashingWarehouse(spark, warehouse.location)
                ).awaitTermination()
        else:
            job(stream, Warehouse(spark, warehouse.location)).awaitTermination()
    assert_matches_sql(
        read_result(warehouse), expected.result_sql(query), awkward_data, whole=False
    )


def test_marts_are_append_only_and_late_dimension_rows_join_earlier_flights(
    spark, warehouse, tmp_path
):
    feed_path = str(tmp_path / "feed")
    releases = []
    timestamps = []
    for records in (
        [{}, {}],
        [{"age": 31, "airport_name": "Tokyo", "departure_date": None}],
    ):
        make_raw_df(spark, *records).write.mode("append").parquet(feed_path)
        flights.maintain_marts(
            read_feed(spark, feed_path, RAW_FLIGHTS.schema), warehouse
        ).awaitTermination()
        releases.append(warehouse.release())
        timestamps.append(utc_now())
    for table in MARTS:
        snapshots = Snapshots(Warehouse(spark, warehouse.location), table)
        for timestamp, release in zip(timestamps, releases):
            assert_rows_equal(
                snapshots.as_of(timestamp, utc_now()).drop("snapshot_at"),
                release.read(table),
            )
        assert releases[0].read(table).exceptAll(releases[1].read(table)).isEmpty()
    pairs = [(age, name) for age in (30, 31) for name in ("Narita", "Tokyo")]
    assert_rows_equal(star_join(releases[1]).select("age", "airport_name"), 2 * pairs)


def test_late_query_merges_two_sessions_at_gap_boundary(spark, warehouse):
    def make_queries_df(*minutes: float):
        rows = [
            (f"q{minute}", "U", DATABASE, NOW + timedelta(minutes=minute), None, "FAIL")
            for minute in minutes
        ]
        base_schema = "query_id string, user_name string, database_name string, start_time timestamp_ntz"
        return create_local_df(
            spark, rows, f"{base_schema}, bytes_scanned bigint, execution_status string"
        )

    backfill(
        [make_queries_df(0, 60, 90.001), make_queries_df(30, 60)],
        lambda stream: track_sessions(stream, warehouse),
    )
    last_query_time = NOW + timedelta(minutes=90.001)
    sessions = [
        ("U", NOW, NOW + timedelta(hours=1), 3, 3, 0),
        ("U", last_query_time, last_query_time, 1, 1, 0),
    ]
    assert_rows_equal(access.SESSIONS.read(warehouse), sessions)


def test_landed_files_are_consumed_exactly_once_regardless_of_file_age(
    spark, warehouse, tmp_path
):
    old_mtime = datetime(2020, 1, 1).timestamp()
    for files in (
        {"day 1.csv": "h\n1,A\n1,A"},
        {},
        {"day 2.csv": 'h\n1,A\n2,"unclosed\n3,B'},
    ):
        landing = write_landing_files(tmp_path / "landing", files)
        if "day 2.csv" in files:
            os.utime(f"{landing}/day 2.csv", (old_mtime, old_mtime))
        raw.load_landed_files(warehouse, landing).awaitTermination()
        raw.consume_inserts(
            raw.read_arrivals(warehouse), Warehouse(spark, warehouse.location)
        )
    inserts_df = warehouse.read(raw.RAW_INSERTS)
    assert_rows_equal(
        inserts_df.select(*RAW_FLIGHTS.columns), warehouse.read(RAW_FLIGHTS)
    )
    assert_rows_equal(
        inserts_df.select("consumption_no", "passenger_id", "_source_file"),
        [
            (1, "A", "day 1.csv"),
            (1, "A", "day 1.csv"),
            (3, "A", "day 2.csv"),
            (3, "B", "day 2.csv"),
        ],
    )
    assert (
        inserts_df.filter(col("_loaded_at") > datetime(2025, 1, 1))
        .select("_loaded_at")
        .distinct()
        .count()
        == 2
    )


def inject_crash_after_feed_write(monkeypatch) -> None:
    original_create_once = Folder.create_once

    def create_then_crash(*args):
        monkeypatch.undo()
        original_create_once(*args)
        raise OSError("made-up crash")

    monkeypatch.setattr(Folder, "create_once", create_then_crash)


def test_landed_files_are_ingested_exactly_once_across_crashes(
    spark, warehouse, tmp_path, monkeypatch
):
    landing = write_landing_files(
        tmp_path / "landing", {"a.csv": "h\n1,A", "b.tsv": "h\nB"}
    )
    inject_crash_after_feed_write(monkeypatch)
    for target_warehouse in (warehouse, CrashingWarehouse(spark, warehouse.location)):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            raw.load_landed_files(target_warehouse, landing).awaitTermination()
    raw.load_landed_files(
        warehouse, write_landing_files(tmp_path / "landing", {"c.csv": "h\n1,C"})
    ).awaitTermination()
    assert_rows_equal(
        warehouse.read(RAW_FLIGHTS).select("passenger_id"), [("A",), ("B",), ("C",)]
    )
    assert_rows_equal(
        warehouse.read(ETL_LOG).select("log_id", "rows_affected"), [(1, 2), (2, 1)]
    )


def test_hidden_file_fails_stream_until_renamed(warehouse, tmp_path):
    landing = write_landing_files(tmp_path / "landing", {})
    query = raw.load_landed_files(warehouse, landing, every="100 milliseconds")
    os.rename(
        write_landing_files(
            tmp_path / "day", {"_late.csv": "h\n1,A", "b.csv": "h\n1,B"}
        ),
        f"{landing}/day",
    )
    with pytest.raises(StreamingQueryException, match="_late.csv"):
        query.awaitTermination(120)
    with pytest.raises(HiddenDeliveries, match="_late.csv"):
        raw.load_landed_files(warehouse, landing)
    assert warehouse.read(RAW_FLIGHTS).isEmpty()

    os.rename(f"{landing}/day/_late.csv", f"{landing}/day/late.csv")
    raw.load_landed_files(warehouse, landing).awaitTermination()
    assert_rows_equal(
        warehouse.read(RAW_FLIGHTS).select("passenger_id"), [("A",), ("B",)]
    )


def test_cdc_delivers_changes_exactly_once_after_interrupted_capture(
    spark, warehouse, monkeypatch
):
    def reload(ids: str) -> None:
        with warehouse.load() as load:
            load.replace(
                RAW_FLIGHTS,
                make_raw_df(
                    spark, *({"passenger_id": id_, "_source_file": ids} for id_ in ids)
                ),
            )
        warehouse.reclaim()

    reload("AAB")
    assert raw.consume_changes(warehouse) == 1
    reload("ABC")
    inject_crash_after_feed_write(monkeypatch)
    with pytest.raises(OSError, match="made-up crash"):
        raw.consume_changes(warehouse)
    reload("CC")
    assert [
        raw.consume_changes(Warehouse(spark, warehouse.location)) for _ in range(2)
    ] == [3, 4]
    expected = {
        (1, "INSERT"): "AAB",
        (2, "DELETE"): "A",
        (2, "INSERT"): "C",
        (3, "DELETE"): "AB",
        (3, "INSERT"): "C",
    }
    assert_rows_equal(
        warehouse.read(raw.RAW_CHANGES).select(
            "consumption_no", "_action", "passenger_id"
        ),
        [(*change, id_) for change, ids in expected.items() for id_ in ids],
    )


def test_running_stream_reclaims_superseded_folders(spark, warehouse, tmp_path):
    feed_path = str(tmp_path / "feed")
    make_raw_df(spark, {}).write.parquet(feed_path)
    query = flights.monitor_quality(
        read_feed(spark, feed_path, RAW_FLIGHTS.schema),
        warehouse,
        every="100 milliseconds",
    )
    try:
        for _ in range(4):
            make_raw_df(spark, {}).write.mode("append").parquet(feed_path)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(warehouse.read(flights.LOAD_QUALITY).select("total_rows"), [(5,)])
    assert len(warehouse.unused_folders()) == 1


def test_state_partition_count_ignores_initial_cluster_parallelism(spark, configure):
    configure({"spark.sql.shuffle.partitions": "4000"})
    fake_spark = SimpleNamespace(
        conf=spark.conf,
        sparkContext=SimpleNamespace(master="yarn", defaultParallelism=2),
    )
    assert get_shuffle_partitions(fake_spark) == 4000
    spark.conf.unset("spark.sql.shuffle.partitions")
    assert get_shuffle_partitions(fake_spark) == 200


def test_each_role_partition_contains_only_entitled_rows(spark, tmp_path):
    entitlements_df = create_local_df(
        spark, [("east", "ASIA", False), ("all", None, True)], SCHEMAS["entitlements"]
    )
    batches = [make_raw_df(spark, {}, {"airport_continent": None})]
    backfill(
        batches,
        lambda stream: flights.route_to_roles(stream, entitlements_df, str(tmp_path)),
    )
    for role, continents in {"EAST": ["ASIA"], "ALL": ["ASIA", None]}.items():
        feed_df = spark.read.parquet(str(tmp_path / f"feed={role}"))
        assert_rows_equal(
            feed_df.select("role_name", "continent_code"),
            [(role, code) for code in continents],
        )


def test_job_with_trigger_interval_keeps_running_and_preserves_session_conf(
    spark, warehouse, tmp_path
):
    feed_path = str(tmp_path / "feed")
    original_conf = spark.conf.getAll
    make_raw_df(spark, {}).write.parquet(feed_path)
    query = flights.maintain_on_time(
        read_feed(spark, feed_path, RAW_FLIGHTS.schema),
        warehouse,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        make_raw_df(spark, {"flight_status": "Delayed"}).write.mode("append").parquet(
            feed_path
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        flights.LIVE_ON_TIME.read(warehouse).drop("flight_month"),
        [("NRT", 2, 1, 1, 50.0)],
    )
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_upsert_updates_deletes_and_compacts_rows(spark, warehouse):
    table = UpsertTable(
        "test.scores",
        {"name": "string", "score": "int"},
        key=("name",),
        compact_every=3,
    )
    steps = [
        ([("a", 1, False), ("b", 1, False)], [("a", 1), ("b", 1)], 2),
        ([("a", None, False), ("b", None, True)], [("a", None)], 4),
        ([("c", 3, False)], [("a", None), ("c", 3)], 2),
        ([("b", 4, False), ("c", 4, False)], [("a", None), ("b", 4), ("c", 4)], 4),
    ]
    for changes, expected_rows, expected_revision_count in steps:
        with warehouse.load() as load:
            table.upsert(
                load,
                create_local_df(
                    spark, changes, "name string, score int, _deleted boolean"
                ),
            )
        assert_rows_equal(table.read(warehouse), expected_rows)
        assert warehouse.read(table.revisions).count() == expected_revision_count


def test_cdc_on_reload_shuffles_all_columns_only_for_changed_rows(spark):
    unchanged_df = make_raw_df(spark, {}).withColumn(
        "age", explode(sequence(lit(1), lit(2000)))
    )
    # Spark's hash functions skip nulls, so these two records have the same hash.
    deleted = {"first_name": "Kim", "last_name": None}
    inserted = {"first_name": None, "last_name": "Kim"}
    duplicate = {"first_name": "", "last_name": ""}
    before_df = unchanged_df.union(
        make_raw_df(spark, deleted, duplicate, duplicate, duplicate)
    )
    changes_df = table_changes(
        before_df, unchanged_df.union(make_raw_df(spark, inserted, duplicate))
    )

    names_df = changes_df.select("first_name", "last_name", "_copies")
    assert_rows_equal(names_df, [("Kim", None, -1), (None, "Kim", 1), ("", "", -2)])
    full_row_shuffles = [
        node
        for node in get_shuffle_nodes(changes_df)
        if "pilot_name" in node.schema().simpleString()
    ]
    assert (
        0
        < sum(
            node.metrics().apply("shuffleRecordsWritten").value()
            for node in full_row_shuffles
        )
        < 10
    )


def test_cdc_delivers_appended_rows_without_diffing(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        raw,
        "table_changes",
        lambda before, after: pytest.fail("there is nothing to compare"),
    )
    for _ in range(2):
        with warehouse.load() as load:
            load.append(
                RAW_FLIGHTS, make_raw_df(spark, {"age": 7}, {"age": 7}, {"age": None})
            )
        raw.consume_changes(warehouse)
    changes_df = warehouse.read(raw.RAW_CHANGES).select(
        "consumption_no", "_action", "age"
    )
    assert_rows_equal(
        changes_df,
        [(batch_no, "INSERT", age) for batch_no in (1, 2) for age in (7, 7, None)],
    )
