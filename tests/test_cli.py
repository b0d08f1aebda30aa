from __future__ import annotations

from flightmart.catalog import QUERIES
from flightmart.cli import main
from flightmart.plans.ingest.inspection import REJECTED_LINES
from flightmart.plans.marts.star import star_join
from flightmart.streaming.raw import RAW_CHANGES
from flightmart.tables import ETL_LOG, FACT_FLIGHTS, RAW_FLIGHTS
from tests.compare import assert_rows_equal
from tests.samples import GOLDEN_FILE, write_landing_files


def test_batch_pipeline_from_landing_to_role_report(warehouse, tmp_path, capsys):
    # The last line is intentionally malformed.
    landing_args = [
        "--landing",
        write_landing_files(
            tmp_path / "landing", {"all flights.csv": GOLDEN_FILE + '11,"P8'}
        ),
    ]

    def run_command(name: str, *options: str, exit_code: int = 0) -> str:
        assert main([name, "--warehouse", warehouse.location, *options]) == exit_code
        return capsys.readouterr().out

    assert "all flights.csv" in run_command("check-landing", *landing_args)
    assert_rows_equal(
        warehouse.read(REJECTED_LINES),
        [("all flights.csv", 12, "unclosed_quote", '11,"P8')],
    )
    assert "Loaded 10 rows" in run_command(
        "load-raw", *landing_args, "--file", "all flights.csv", "--now", "2024-02-15"
    )
    assert "Loaded 10 rows" in run_command("add-raw", *landing_args)
    assert "flights=9" in run_command("load-marts")
    assert "flights=9" in run_command("refresh", *landing_args)
    assert "PASSED" in run_command("verify-rls", "--expected-total", "7")
    assert "FAILED" in run_command("verify-rls", exit_code=1)
    report = run_command("sql", "--role", "role_japan", "SELECT * FROM airport_on_time")
    assert "Narita" in report and "Kennedy" not in report
    assert len(run_command("unused").splitlines()) == 2
    assert (
        run_command("expire", "--now", "2999-01-01").count("1 snapshots expired") == 3
    )
    assert len(run_command("unused").splitlines()) == 5

    log_df = warehouse.read(ETL_LOG)
    run_command("compact", ETL_LOG.name)
    assert len(warehouse.release().stored(ETL_LOG).folders) == 1
    assert_rows_equal(warehouse.read(ETL_LOG), log_df)


def test_streaming_pipeline_from_landing_to_marts(warehouse, tmp_path):
    warehouse_args = ["--warehouse", warehouse.location]
    main(
        [
            "stream-landing",
            *warehouse_args,
            "--landing",
            write_landing_files(tmp_path / "landing", {"all flights.csv": GOLDEN_FILE}),
        ]
    )
    main(["stream", "marts", *warehouse_args])
    main(["stream-changes", *warehouse_args])
    assert [
        warehouse.read(table).count()
        for table in (RAW_FLIGHTS, RAW_CHANGES, FACT_FLIGHTS)
    ] == [10, 10, 9]
    assert_rows_equal(
        warehouse.read(ETL_LOG).select("table_name", "rows_affected"),
        [("airline_flights", 10)],
    )

    streamed_release = warehouse.release()
    main(["load-marts", *warehouse_args])
    ignored_columns = [
        "flight_key",
        "passenger_key",
        "airport_key",
        "_loaded_at",
        "_valid_from",
    ]
    assert_rows_equal(
        star_join(warehouse.release()).drop(*ignored_columns),
        star_join(streamed_release).drop(*ignored_columns),
    )


def test_stream_skips_rows_already_loaded_by_rebuild(warehouse, tmp_path):
    warehouse_args = ["--warehouse", warehouse.location]
    for file_name, marts_command in (
        ("first.csv", ["load-marts"]),
        ("second.csv", ["stream", "marts"]),
    ):
        main(
            [
                "stream-landing",
                *warehouse_args,
                "--landing",
                write_landing_files(tmp_path / "landing", {file_name: GOLDEN_FILE}),
            ]
        )
        main([*marts_command, *warehouse_args])
    assert warehouse.read(FACT_FLIGHTS).count() == 18


def test_role_copies_and_audit_views_use_exported_tables(
    golden_warehouse, small_data, tmp_path, capsys
):
    main(
        [
            "copy-for-roles",
            "--warehouse",
            golden_warehouse.location,
            "--data",
            small_data,
            "--copies",
            str(tmp_path),
        ]
    )
    admin_sql_args = [
        "sql",
        "--warehouse",
        str(tmp_path / "role=ROLE_JAPAN"),
        "--role",
        "sysadmin",
    ]
    main([*admin_sql_args, "SELECT * FROM airport_on_time"])
    main(
        [
            *admin_sql_args,
            "--audit",
            small_data,
            "--now",
            "2024-02-15",
            "SELECT DISTINCT database_name FROM access_log",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Narita" in stdout and "Kennedy" not in stdout and "FLIGHT_DB" in stdout


def test_lists_catalog_queries_and_saves_results(spark, small_data, tmp_path, capsys):
    main(["queries"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    main(
        [
            "run",
            "airport_on_time",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 10
