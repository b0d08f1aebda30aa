from __future__ import annotations

import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation

from flightmart.operators.constraints import (
    ConstraintViolation,
    check_not_null,
    check_unique,
    enforce_constraints,
)
from flightmart.sources.scratch import materialize, get_shared_root
from flightmart.sources.table import Table, create_local_df
from flightmart.sources.warehouse import ConcurrentLoadError, Warehouse
from tests.compare import assert_rows_equal
from tests.samples import NOW

PEOPLE = Table(
    "test.people",
    {
        "key": "bigint",
        "name": "string",
        "since": "timestamp_ntz",
        "active": "boolean",
        "note": "string",
    },
    identity="key",
    required=("name",),
    stamped=("since",),
    defaults={"active": True},
)
NAMES = Table("test.names", {"name": "string"})


def names(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "name string")


def append(warehouse, table, df):
    with warehouse.load(NOW) as load:
        load.append(table, df)


def exists_on_disk(folder: str) -> bool:
    return Path(folder.removeprefix("file:")).exists()


def test_never_loaded_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(PEOPLE).dtypes == list(PEOPLE.columns.items())
    assert warehouse.read(PEOPLE).isEmpty()


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, warehouse):
    append(warehouse, PEOPLE, names(spark, "omitted"))
    append(
        warehouse,
        PEOPLE,
        create_local_df(spark, [("given", None)], "name string, active boolean"),
    )
    assert_rows_equal(
        warehouse.read(PEOPLE).drop("key"),
        [("omitted", NOW, True, None), ("given", NOW, None, None)],
    )


def test_unknown_column_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="nmae"):
        append(warehouse, PEOPLE, names(spark, "a").toDF("nmae"))


def test_identity_keys_increase_across_runs(spark, warehouse):
    append(warehouse, PEOPLE, names(spark, *["first"] * 20))
    append(Warehouse(spark, warehouse.location), PEOPLE, names(spark, *["second"] * 20))
    rows = warehouse.read(PEOPLE).orderBy("key").collect()
    assert [row.name for row in rows] == ["first"] * 20 + ["second"] * 20
    assert len({row.key for row in rows}) == 40 and rows[0].key > 0


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(8, None)], "null in required column name"),
        ([(None, "b")], "null in required column key"),
        ([(8, "b"), (8, "c")], "repeated key"),
        ([(5, "b")], "repeated key"),
    ],
)
def test_constraint_violation_rolls_back_load(spark, warehouse, rows, complaint):
    append(
        warehouse, PEOPLE, create_local_df(spark, [(5, "a")], "key bigint, name string")
    )
    with pytest.raises(ConstraintViolation, match=complaint), warehouse.load() as load:
        load.append(NAMES, names(spark, "lost with the load"))
        load.append(PEOPLE, create_local_df(spark, rows, "key bigint, name string"))
    assert_rows_equal(warehouse.read(PEOPLE).select("key", "name"), [(5, "a")])
    assert warehouse.read(NAMES).isEmpty()
    assert warehouse.unused_folders() == []


def test_enforce_constraints_blocks_load_with_violations(spark, warehouse):
    with warehouse.load() as load:
        enforce_constraints(
            check_unique(
                load.replace(NAMES, names(spark, "a", None, None)).rows,
                "names",
                ["name"],
            )
        )
    with pytest.raises(
        ConstraintViolation, match=r"not_null\(name\) has 2 .*unique\(name\) has 1 "
    ):
        with warehouse.load() as load:
            load.append(NAMES, names(spark, "a", "a"))
            df = load.read(NAMES)
            enforce_constraints(
                check_not_null(df, "names", ["name"]).union(
                    check_unique(df, "names", ["name"])
                )
            )
    assert warehouse.read(NAMES).count() == 3


def test_unpublished_rows_are_visible_only_within_load(spark, warehouse):
    append(warehouse, NAMES, names(spark, "old"))
    with warehouse.load() as load:
        load.replace(NAMES, load.read(NAMES).selectExpr("upper(name) AS name"))
        assert_rows_equal(load.read(NAMES), [("OLD",)])
        assert_rows_equal(Warehouse(spark, warehouse.location).read(NAMES), [("old",)])
    assert_rows_equal(Warehouse(spark, warehouse.location).read(NAMES), [("OLD",)])


def test_concurrent_loads_conflict_only_on_same_table(spark, warehouse):
    other_warehouse = Warehouse(spark, warehouse.location)
    with warehouse.load() as load:
        load.append(NAMES, names(spark, "slow"))
        append(other_warehouse, PEOPLE, names(spark, "elsewhere"))
    with pytest.raises(ConcurrentLoadError), warehouse.load() as load:
        load.append(NAMES, names(spark, "too slow"))
        append(other_warehouse, NAMES, names(spark, "quick"))
    assert_rows_equal(warehouse.read(NAMES), [("slow",), ("quick",)])
    assert warehouse.read(PEOPLE).count() == 1


def test_delete_rewrites_only_affected_folders(spark, warehouse):
    append(warehouse, NAMES, names(spark, "a", "b", "b", None))
    append(warehouse, NAMES, names(spark, "c"))
    affected_folder, unaffected_folder = warehouse.release().stored(NAMES).folders
    with warehouse.load() as load:
        load.delete(NAMES, matching=names(spark, "b", "absent"))
    assert_rows_equal(warehouse.read(NAMES), [("a",), ("c",), (None,)])
    assert unaffected_folder in warehouse.release().stored(NAMES).folders
    assert warehouse.unused_folders() == [affected_folder]


def test_reclaim_removes_only_folders_written_by_current_run(
    spark, warehouse, tmp_path
):
    attached_path = str(tmp_path / "attached")
    names(spark, "attached").write.parquet(attached_path)
    with Warehouse(spark, warehouse.location).load() as previous_load:
        previous_load.attach(NAMES, attached_path)
        previous_load.append(NAMES, names(spark, "earlier run"))
    append(warehouse, NAMES, names(spark, "this run"))
    folders = warehouse.release().stored(NAMES).folders
    with warehouse.load() as load:
        load.replace(NAMES, names(spark, "latest"))
    warehouse.reclaim()
    assert [exists_on_disk(folder) for folder in folders] == [True, True, False]
    assert warehouse.unused_folders() == [folders[1]]
    assert_rows_equal(warehouse.read(NAMES), [("latest",)])


def test_copied_warehouse_uses_its_own_files(spark, warehouse, tmp_path):
    append(warehouse, NAMES, names(spark, "a"))
    copy = Warehouse(
        spark,
        str(
            shutil.copytree(
                warehouse.location.removeprefix("file:"), tmp_path / "copy [1]"
            )
        ),
    )
    assert copy.unused_folders() == []
    assert all(
        folder.startswith(copy.location)
        for folder in copy.release().stored(NAMES).folders
    )
    assert_rows_equal(copy.read(NAMES), [("a",)])


def test_write_task_retries_preserve_row_counts_and_unique_keys(spark, warehouse):
    def fail_midway_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch

    df = spark.range(0, 80_000, 1, 2).selectExpr("string(id) AS name")
    with warehouse.load(NOW) as load:
        write_result = load.replace(
            PEOPLE, df.mapInArrow(fail_midway_on_first_attempt, df.schema)
        )
    stored_counts = (
        warehouse.read(PEOPLE)
        .selectExpr("count(*)", "count(DISTINCT key)", "count(DISTINCT name)")
        .first()
    )
    assert (write_result.count, *stored_counts) == (80_000,) * 4


def test_constraints_are_enforced_when_observed_metrics_time_out(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        Observation, "get", property(lambda observation: time.sleep(5) or {})
    )
    monkeypatch.setattr("flightmart.sources.table._METRICS_TIMEOUT_SECONDS", 0.01)
    with warehouse.load() as load:
        assert load.append(PEOPLE, names(spark, "a", "b")).count == 2
    with pytest.raises(ConstraintViolation, match="null in required column name"):
        append(warehouse, PEOPLE, names(spark, None))


def test_materialize_writes_under_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
