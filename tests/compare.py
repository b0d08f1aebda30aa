"""Compare Spark results with expected rows as multisets: order is ignored and duplicates count."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from flightmart.expected import with_shared_views
from flightmart.sources.datasets import SCHEMAS, dataset_path

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = dataset_path(data_dir, name)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared views, and return its rows."""
    with database(data_dir) as connection:
        return connection.sql(with_shared_views(sql)).fetchall()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, comparing floats last so that rounding errors cannot reorder otherwise distinct rows."""

    def sort_key(row: tuple) -> list[tuple]:
        non_float_keys = [
            (value is None, value)
            for value in (None if isinstance(v, float) else v for v in row)
        ]
        return [
            *non_float_keys,
            *((False, value) for value in row if isinstance(value, float)),
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same multiset of rows, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert (
            rows_match
        ), f"{row} != {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, whole: bool = True
) -> None:
    """Assert that ``result_df`` matches the query's schema and rows. If ``whole`` is false, ignore extra columns."""
    with database(data_dir) as connection:
        expected = connection.sql(sql)
        if not whole:
            result_df = result_df.select(*expected.columns)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{result_df.dtypes} != {expected_types}"
        assert_rows_equal(result_df, expected.fetchall())


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
