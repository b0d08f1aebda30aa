from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from flightmart.catalog import QUERIES
from flightmart.plans.marts.jobs import rebuild_marts
from flightmart.plans.security import policy, visibility
from flightmart.plans.security.copies import RoleMartExports
from flightmart.plans.security.views import AuditExport, RoleSession, build_role_views
from flightmart.sources.datasets import DATABASE, SCHEMAS
from flightmart.sources.table import create_local_df
from flightmart.tables import DIM_AIRPORTS, FLIGHT_ATTRIBUTES, MARTS, RAW_FLIGHTS
from tests.compare import assert_rows_equal
from tests.plans import count_shuffled_rows
from tests.samples import NOW, make_raw_df, write_data_folder


@pytest.mark.parametrize(
    ("role", "visible"),
    [
        ("accountadmin", (7, 9, 7, 10)),
        ("role_japan", (1, 3, 2, 0)),
        ("ROLE_USA", (1, 1, 1, 0)),
        ("PUBLIC", (0, 0, 0, 0)),
        (" SYSADMIN", (0, 0, 0, 0)),
        ("it's a \\ role", (0, 0, 0, 0)),
    ],
)
def test_role_session_enforces_row_level_security(golden_warehouse, role, visible):
    session = RoleSession(golden_warehouse, role)
    assert_rows_equal(session.sql("SELECT current_role()"), [(role.upper(),)])
    tables = ("dim_airports", "FACT_FLIGHTS", "`dim_passengers`", "airline_flights")
    assert_rows_equal(
        session.sql(
            "SELECT " + ", ".join(f"(SELECT count(*) FROM {name})" for name in tables)
        ),
        [visible],
    )


def test_role_session_reads_latest_release_and_does_not_leak_views(spark, warehouse):
    session = RoleSession(warehouse, "sysadmin")
    statement = "SELECT count(*) FROM fact_flights;"
    for flight_count in (1, 3):
        rebuild_marts(warehouse, make_raw_df(spark, *[{}] * flight_count), NOW)
        assert_rows_equal(session.sql(statement), [(flight_count,)])
    session.role = "public"
    assert_rows_equal(session.sql(statement), [(0,)])
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        spark.sql(statement)
    with pytest.raises(ParseException):
        session.sql("CREATE TEMPORARY VIEW kept AS SELECT * FROM fact_flights")


@pytest.mark.parametrize("view", ["access_log", "active_policies"])
def test_audit_views_return_rows_only_for_admins(spark, warehouse, small_data, view):
    audit = AuditExport(small_data, now=NOW)
    expected_df = QUERIES[view](spark, small_data)
    actual_df = RoleSession(warehouse, "sysadmin", audit).sql(f"TABLE {view}")
    assert actual_df.dtypes == expected_df.dtypes and not actual_df.isEmpty()
    assert_rows_equal(actual_df, expected_df)
    assert RoleSession(warehouse, "role_usa", audit).sql(f"TABLE {view}").isEmpty()


def test_audit_views_reflect_source_table_updates(warehouse, tmp_path):
    session = RoleSession(warehouse, "sysadmin", AuditExport(str(tmp_path)))
    for binding_count in (1, 2):
        tables = {
            "access_policies": [("P", "S", DATABASE, "")],
            "policy_bindings": [("P", "T", "")] * binding_count,
        }
        write_data_folder(tmp_path, tables)
        assert session.sql("SELECT * FROM active_policies").count() == binding_count


def test_role_exports_preserve_rows_and_keys_and_are_overwritten_on_publish(
    spark, golden_warehouse, tmp_path
):
    exports = RoleMartExports(spark, str(tmp_path))

    def publish_and_verify(entitlements: list[tuple], role_map: dict[str, str]) -> None:
        exports.publish(
            golden_warehouse.release(),
            create_local_df(spark, entitlements, SCHEMAS["entitlements"]),
        )
        assert sorted(exports.roles()) == sorted(role_map)
        for role, equivalent_role in role_map.items():
            expected = build_role_views(golden_warehouse, equivalent_role)
            for table in MARTS:
                assert_rows_equal(
                    exports.of(role).read(table),
                    expected[table.short_name].select(*table.columns),
                )
            assert exports.of(role).unused_folders() == []

    publish_and_verify(
        [("east/100%", "ASIA", None), ("audit", None, True)],
        role_map={"EAST/100%": "role_japan", "AUDIT": "sysadmin"},
    )
    publish_and_verify(
        [("East/100%", "NAM", False)] * 2,
        role_map={"EAST/100%": "role_usa", "AUDIT": "public"},
    )


def test_passenger_exposure_report_limits_rows_per_task(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "flightmart.plans.security.copies._ROWS_PER_TASK", 300, raising=False
    )
    numbers = explode(sequence(lit(1), lit(1400)))
    numbered_df = make_raw_df(spark, {}, {"arrival_airport": "HND"}).withColumn(
        "n", numbers
    )
    rebuild_marts(
        warehouse,
        numbered_df.withColumn(
            "passenger_id", expr("IF(n > 400, 'hot', 'P' || n)")
        ).drop("n"),
    )
    exports = RoleMartExports(spark, str(tmp_path / "copies"))
    assert exports.passenger_exposure().isEmpty()
    exports.publish(
        warehouse.release(),
        create_local_df(spark, [("audit", None, True)], SCHEMAS["entitlements"]),
    )

    report_df = exports.passenger_exposure().withColumn("task", spark_partition_id())
    rows = report_df.collect()
    assert Counter((row.facts, row.airports) for row in rows) == {
        (2, 2): 400,
        (2000, 2): 1,
    }
    assert max(Counter(row.task for row in rows).values()) < 100
    assert count_shuffled_rows(report_df) < 1300


def test_visible_flights_match_between_marts_and_staging(golden_warehouse):
    columns = ["departure_date", *FLIGHT_ATTRIBUTES]
    staged_df = visibility.get_visible_flights(
        golden_warehouse.read(RAW_FLIGHTS), ["role_japan", "ROLE_JAPAN"]
    )
    assert_rows_equal(
        staged_df.select(*columns),
        build_role_views(golden_warehouse, "role_japan")["fact_flights"].select(
            *columns
        ),
    )


def test_verify_policy_result_depends_on_expected_total(golden_warehouse):
    airports_df = golden_warehouse.read(DIM_AIRPORTS)
    counts = "Japan=1, USA=1, Admin=7"
    assert_rows_equal(
        visibility.verify_policy(airports_df, 7),
        [(1, 1, 7, 0, True, f"RLS VERIFICATION PASSED: {counts}")],
    )
    assert_rows_equal(
        visibility.verify_policy(airports_df),
        [(1, 1, 7, 0, False, f"RLS VERIFICATION FAILED: {counts}")],
    )


def test_verify_policy_counts_leaked_rows_when_policy_is_disabled(
    golden_warehouse, monkeypatch
):
    monkeypatch.setattr(policy, "may_see", lambda role: lit(True))
    assert (
        visibility.verify_policy(golden_warehouse.read(DIM_AIRPORTS))
        .first()
        .leaked_rows
        == 7
    )


@pytest.mark.parametrize(
    ("role", "continents"),
    [
        ("pacific", ["ASIA", "OC", "OC"]),
        ("AUDIT", ["ASIA", "OC", "OC", "EU", None]),
        ("IDLE", []),
        ("UNKNOWN", []),
    ],
)
def test_overlapping_entitlements_do_not_duplicate_rows(spark, role, continents):
    entitlements = [
        ("PACIFIC", "OC", False),
        ("Pacific", "OC", None),
        ("pacific", "ASIA", False),
        ("PACIFIC", "eu", False),
    ]
    entitlements += [
        ("AUDIT", "EU", False),
        ("AUDIT", "EU", True),
        ("AUDIT", None, True),
        ("IDLE", None, False),
    ]
    df = create_local_df(
        spark, [("ASIA",), ("OC",), ("OC",), ("EU",), (None,)], "region string"
    )
    visible_df = policy.entitlement_filter(
        df,
        create_local_df(spark, entitlements, SCHEMAS["entitlements"]),
        role,
        "region",
    )
    assert_rows_equal(visible_df, [(continent,) for continent in continents])
