"""End-to-end tests for the load jobs, using a small file with hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, raise_error

from flightmart.plans.audit.load_health import log_history
from flightmart.plans.audit.load_log import logged_load
from flightmart.plans.ingest.jobs import (
    LOAD_RAW,
    upsert_raw,
    refresh_warehouse,
    replace_raw,
)
from flightmart.plans.marts.jobs import FactOptions, append_to_marts, rebuild_marts
from flightmart.plans.marts.star import star_join
from flightmart.plans.quality.checks import check_flights, check_marts
from flightmart.plans.quality.losses import quarantine_dropped_flights
from flightmart.plans.reports.airports import busiest_airports, count_statuses_from_raw
from flightmart.plans.security.views import build_role_views
from flightmart.sources.delimited import TSV
from flightmart.sources.landing import HiddenDeliveries
from flightmart.sources.table import Table, create_local_df
from flightmart.sources.warehouse import ConcurrentLoadError, Warehouse
from flightmart.tables import ETL_LOG, FACT_FLIGHTS, MARTS, RAW_FLIGHTS
from tests.compare import assert_rows_equal
from tests.samples import GOLDEN_FILE, NOW, write_landing_files, make_raw_df

GOLDEN_REPORT = [
    ("Narita", "Japan", 3, 2, 1, 66.7),
    ("North Field", "Chile", 2, 1, 0, 50.0),
    ("South Field", "Chile", 2, 1, 0, 50.0),
    ("Delhi", "India", 1, 0, 0, 0.0),
    ("Kennedy, NY", "United States", 1, 1, 0, 100.0),
]


def test_golden_file_produces_expected_tables_and_report(golden_warehouse):
    views = build_role_views(golden_warehouse, "sysadmin")
    expected_counts = {
        "raw_airline_flights": 10,
        "dim_passengers": 7,
        "dim_airports": 7,
        "fact_flights": 9,
    }
    assert_rows_equal(views["table_row_counts"], expected_counts.items())
    assert views["stg_flights"].count() == 8
    assert_rows_equal(
        views["data_quality_checks"],
        [("dim_airports", 7, 0, 1), ("fact_flights", 9, 0, 0)],
    )
    assert views["airport_on_time"].collect() == GOLDEN_REPORT
    assert (
        busiest_airports(count_statuses_from_raw(views["airline_flights"])).collect()
        == GOLDEN_REPORT
    )


def test_surrogate_keys_are_positive_and_unique_with_no_orphan_facts(golden_warehouse):
    for table in MARTS:
        keys = [
            key
            for (key,) in golden_warehouse.read(table).select(table.identity).collect()
        ]
        assert len(set(keys)) == len(keys) and min(keys) > 0
    assert (
        star_join(golden_warehouse.release()).count()
        == golden_warehouse.read(FACT_FLIGHTS).count()
    )


def test_dropped_rows_are_quarantined_with_all_columns(golden_warehouse, warehouse):
    quarantined_df = quarantine_dropped_flights(
        warehouse, golden_warehouse.read(RAW_FLIGHTS)
    )
    assert quarantined_df.columns == ["reason", *RAW_FLIGHTS.columns]
    assert_rows_equal(
        quarantined_df.select("row_no", "reason"),
        [("4", "bad_date"), ("5", "no_passenger"), ("6", "no_airport")],
    )


def test_check_flights_detects_negative_passenger_counts(golden_warehouse):
    facts_df = golden_warehouse.read(FACT_FLIGHTS).withColumn(
        "seats", expr("IF(pilot_name = 'Lee', -1, 1)")
    )
    assert_rows_equal(check_flights(facts_df, passenger_count="seats"), [(9, 0, 3)])


def test_check_marts_counts_null_codes_and_dates(spark):
    codes = [(None, "EU"), (None, None), ("NRT", "AS")]
    airports_df = create_local_df(
        spark, codes, "airport_code string, continent_code string"
    )
    facts_df = create_local_df(
        spark, [(None, 3), (NOW.date(), 2)], "departure_date date, _copies bigint"
    )
    assert_rows_equal(
        check_marts(airports_df, facts_df),
        [("dim_airports", 3, 2, 1), ("fact_flights", 5, 3, 0)],
    )


def test_refresh_is_idempotent_and_logs_each_run(spark, warehouse, tmp_path):
    landing = write_landing_files(
        tmp_path / "landing", {"all flights.csv": GOLDEN_FILE}
    )
    messages = [
        "Loaded 10 rows into raw.airline_flights",
        "Marts loaded: passengers=7, airports=7, flights=9",
    ]
    assert refresh_warehouse(warehouse, landing, NOW) == messages
    first_release = warehouse.release()
    assert (
        refresh_warehouse(
            Warehouse(spark, warehouse.location), landing, NOW + timedelta(days=1)
        )
        == messages
    )

    ignored_columns = [
        "flight_key",
        "passenger_key",
        "airport_key",
        "_loaded_at",
        "_valid_from",
    ]
    assert_rows_equal(
        star_join(warehouse.release()).drop(*ignored_columns),
        star_join(first_release).drop(*ignored_columns),
    )
    log = log_history(warehouse.read(ETL_LOG)).collect()
    assert_rows_equal(log[:4], first_release.read(ETL_LOG))
    assert [entry.log_id for entry in log] == list(range(1, 9))
    assert [(entry.table_name, entry.rows_affected) for entry in log] == 2 * [
        ("airline_flights", 10),
        ("dim_passengers", 7),
        ("dim_airports", 7),
        ("fact_flights", 9),
    ]
    assert log[0].started_at == NOW < log[0].finished_at <= log[1].started_at
    assert len({(entry.started_at, entry.finished_at) for entry in log[1:4]}) == 1
    for entry in log:
        duration = entry.finished_at.replace(microsecond=0) - entry.started_at.replace(
            microsecond=0
        )
        assert (entry.status, entry.execution_time_sec) == (
            "SUCCESS",
            duration.total_seconds(),
        )


def test_failed_rebuild_preserves_marts_logs_error_and_can_be_retried(spark, warehouse):
    rebuild_marts(warehouse, make_raw_df(spark, {"passenger_id": "old"}), NOW)
    raw_df = make_raw_df(spark, {"passenger_id": "new"}, {"passenger_id": "newer"})
    # Inject a failure into a column that only the fact table reads.
    failing_df = raw_df.withColumn(
        "pilot_name", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        rebuild_marts(warehouse, failing_df, NOW)
    assert_rows_equal(star_join(warehouse.release()).select("passenger_id"), [("old",)])

    rebuild_marts(Warehouse(spark, warehouse.location), raw_df, NOW)
    assert_rows_equal(
        star_join(warehouse.release()).select("passenger_id"), [("new",), ("newer",)]
    )
    log = log_history(warehouse.read(ETL_LOG)).collect()
    assert [entry.status for entry in log] == ["SUCCESS"] * 3 + ["FAILED"] * 3 + [
        "SUCCESS"
    ] * 3
    assert all(
        "disk full" in entry.error_message and entry.rows_affected == 0
        for entry in log[3:6]
    )


def test_jobs_on_different_tables_run_concurrently_despite_shared_log(spark, warehouse):
    with logged_load(warehouse, LOAD_RAW, NOW) as raw_load:
        raw_load.replace(RAW_FLIGHTS, make_raw_df(spark, {}))
        rebuild_marts(Warehouse(spark, warehouse.location), make_raw_df(spark, {}), NOW)
    layers_df = warehouse.read(ETL_LOG).select("log_id", "layer")
    assert_rows_equal(layers_df, [(1, "MARTS"), (2, "MARTS"), (3, "MARTS"), (4, "RAW")])


def test_both_loads_publish_when_raw_load_commits_during_rebuild_key_check(
    spark, warehouse, monkeypatch
):
    original_check_identity = Table.check_identity

    def check_with_concurrent_load(table, df):
        if table is FACT_FLIGHTS:
            with logged_load(
                Warehouse(spark, warehouse.location), LOAD_RAW, NOW
            ) as raw_load:
                raw_load.replace(RAW_FLIGHTS, make_raw_df(spark, {}))
        original_check_identity(table, df)

    monkeypatch.setattr(Table, "check_identity", check_with_concurrent_load)
    rebuild_marts(warehouse, make_raw_df(spark, {}, {}), NOW)
    assert (
        warehouse.read(RAW_FLIGHTS).count(),
        warehouse.read(FACT_FLIGHTS).count(),
    ) == (1, 2)
    assert_rows_equal(
        warehouse.read(ETL_LOG).select("log_id", "layer"),
        enumerate(["RAW", "MARTS", "MARTS", "MARTS"], 1),
    )


def inject_concurrent_load(warehouse, monkeypatch, concurrent_job) -> None:
    """Patch ``warehouse`` to run ``concurrent_job`` immediately before its next load is published."""

    def publish(load):
        monkeypatch.undo()
        concurrent_job(Warehouse(warehouse.spark, warehouse.location))
        warehouse.publish(load)

    monkeypatch.setattr(warehouse, "publish", publish)


def test_log_only_write_conflict_retries_only_log_entries(
    spark, warehouse, tmp_path, monkeypatch
):
    landing = write_landing_files(tmp_path / "landing", {"one.csv": "h\n1,A"})
    inject_concurrent_load(
        warehouse, monkeypatch, lambda other: replace_raw(other, landing, NOW)
    )
    rebuild_marts(warehouse, make_raw_df(spark, {}), NOW)
    assert (
        warehouse.read(RAW_FLIGHTS).count(),
        warehouse.read(FACT_FLIGHTS).count(),
    ) == (1, 1)
    assert_rows_equal(
        warehouse.read(ETL_LOG).select("log_id", "status"),
        enumerate(["SUCCESS"] * 4, 1),
    )
    assert warehouse.unused_folders() == []


def test_mart_write_conflict_is_logged_and_leaves_no_orphan_folders(
    spark, warehouse, monkeypatch
):
    inject_concurrent_load(
        warehouse,
        monkeypatch,
        lambda other: rebuild_marts(other, make_raw_df(spark, {"age": 1}), NOW),
    )
    with pytest.raises(ConcurrentLoadError, match="fact_flights"):
        rebuild_marts(warehouse, make_raw_df(spark, {"age": 2}), NOW)
    assert_rows_equal(star_join(warehouse.release()).select("age"), [(1,)])
    assert_rows_equal(
        warehouse.read(ETL_LOG).select("log_id", "status"),
        enumerate(["SUCCESS"] * 3 + ["FAILED"] * 3, 1),
    )
    assert warehouse.unused_folders() == []


@pytest.mark.parametrize(
    ("name", "named"), [("_late.csv", False), ("_late.csv", True), (".late.csv", False)]
)
def test_hidden_file_fails_load_with_file_name_in_error(
    warehouse, tmp_path, name, named
):
    landing = write_landing_files(
        tmp_path / "landing", {"a.csv": "h\n1,A", "_SUCCESS": "", ".gone.csv.crc": ""}
    )
    replace_raw(warehouse, landing, NOW)
    write_landing_files(tmp_path / "landing" / "day 2", {name: "h\n2,B"})
    with pytest.raises(HiddenDeliveries, match=f"day 2/{name}"):
        replace_raw(
            warehouse, landing, NOW, file_name=f"day 2/{name}" if named else None
        )
    assert_rows_equal(warehouse.read(RAW_FLIGHTS).select("passenger_id"), [("A",)])
    assert_rows_equal(
        warehouse.read(ETL_LOG).select("log_id", "status"),
        [(1, "SUCCESS"), (2, "FAILED")],
    )


def test_mixed_format_files_are_each_read_once_with_detected_layout(
    warehouse, tmp_path
):
    landing = write_landing_files(
        tmp_path / "landing", {"a.csv": "h\n1,A,Al", "b.csv.TSV": "h\nB\tBo"}
    )
    write_landing_files(tmp_path / "landing" / "layout=tsv", {"c.csv": "h\nC\tCy"})
    expected = [
        ("1", "A", "Al", "a.csv"),
        (None, "B", "Bo", "b.csv.TSV"),
        (None, "C", "Cy", "c.csv"),
    ]
    upsert_raw(warehouse, landing, NOW)
    write_landing_files(tmp_path / "landing", {"d.txt": "h\nD\tDi"})
    with pytest.raises(Exception, match="cannot tell the layout of d.txt"):
        upsert_raw(warehouse, landing, NOW)
    assert_rows_equal(
        warehouse.read(RAW_FLIGHTS).select(
            "row_no", "passenger_id", "first_name", "_source_file"
        ),
        expected,
    )
    assert (
        replace_raw(warehouse, landing, NOW, TSV, "d.txt")
        == "Loaded 1 rows into raw.airline_flights"
    )


def test_upsert_does_not_rewrite_unaffected_partitions(warehouse, tmp_path):
    replace_raw(
        warehouse,
        write_landing_files(
            tmp_path / "all", {f"{day}.csv": f"h\n{day},old" for day in range(8)}
        ),
        NOW,
    )
    files_before = set(warehouse.read(RAW_FLIGHTS).inputFiles())
    upsert_raw(
        warehouse, write_landing_files(tmp_path / "again", {"3.csv": "h\n3,new"}), NOW
    )
    raw_df = warehouse.read(RAW_FLIGHTS)
    assert_rows_equal(
        raw_df.select("row_no", "passenger_id"),
        [(str(day), "new" if day == 3 else "old") for day in range(8)],
    )
    assert len(files_before & set(raw_df.inputFiles())) >= 6
    assert len(warehouse.unused_folders()) == 1
    warehouse.reclaim()
    assert warehouse.unused_folders() == [] and raw_df.count() == 8


def test_loads_single_file_by_name_and_logs_missing_file(warehouse, tmp_path):
    landing = write_landing_files(
        tmp_path / "landing",
        {"all flights.csv": GOLDEN_FILE, "one more.csv": "head\n11,P8"},
    )
    assert (
        replace_raw(warehouse, landing, NOW, file_name="one more.csv")
        == "Loaded 1 rows into raw.airline_flights"
    )
    with pytest.raises(AnalysisException):
        replace_raw(warehouse, landing, NOW, file_name="absent.csv")
    lineage_df = warehouse.read(RAW_FLIGHTS).select(
        "passenger_id", "_loaded_at", "_source_file"
    )
    assert_rows_equal(lineage_df, [("P8", NOW, "one more.csv")])
    assert_rows_equal(
        warehouse.read(ETL_LOG).select("log_id", "status"),
        [(1, "SUCCESS"), (2, "FAILED")],
    )


def test_upsert_replaces_rows_from_redelivered_files(warehouse, tmp_path):
    yesterday = NOW - timedelta(days=1)
    initial_files = {
        "kept.csv": "h\n1,kept\n1,kept",
        "corrected.csv": "h\n1,wrong",
        "withdrawn.csv": "h\n1,gone",
    }
    upsert_raw(
        warehouse, write_landing_files(tmp_path / "first", initial_files), yesterday
    )
    landing = write_landing_files(
        tmp_path / "second",
        {"corrected.csv": "h\n1,right", "withdrawn.csv": "h", "new.tsv": "h\nadded"},
    )
    for _ in range(2):
        assert (
            upsert_raw(warehouse, landing, NOW)
            == "Loaded 2 rows into raw.airline_flights"
        )
        assert_rows_equal(
            warehouse.read(RAW_FLIGHTS).select("passenger_id", "_loaded_at"),
            [("kept", yesterday), ("kept", yesterday), ("right", NOW), ("added", NOW)],
        )
    assert_rows_equal(
        warehouse.read(ETL_LOG).select("rows_affected"), [(4,), (2,), (2,)]
    )


def test_facts_include_passenger_status_only_when_enabled(spark, warehouse):
    raw_df = make_raw_df(spark, {"passenger_status": " Gold "})
    append_to_marts(warehouse, raw_df, NOW)
    rows_written = append_to_marts(
        warehouse, raw_df, NOW, FactOptions(keep_passenger_status=True)
    )
    assert rows_written[FACT_FLIGHTS.name] == 4
    assert_rows_equal(
        warehouse.read(FACT_FLIGHTS).select("passenger_status"),
        [(None,)] + [("Gold",)] * 4,
    )


def test_facts_can_be_clustered_by_date(spark, warehouse, many_partitions):
    raw_df = make_raw_df(
        spark, *[{"departure_date": f"6/{day}/2023"} for day in range(1, 21)] * 8
    )
    rebuild_marts(warehouse, raw_df, NOW, FactOptions(cluster_by_date=True))
    date_files_df = warehouse.read(FACT_FLIGHTS).select(
        "departure_date", "_metadata.file_name"
    )
    assert [
        row["count"]
        for row in date_files_df.groupBy(*date_files_df.columns).count().collect()
    ] == [8] * 20
    assert len(date_files_df.inputFiles()) > 1
