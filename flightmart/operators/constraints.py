"""Report on or enforce NOT NULL and unique constraints, which Parquet does not enforce itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from flightmart.functions.numbers import total


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of their target table."""


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Return a null-count aggregate for each column, aliased to the column's name."""
    return [count_if(isnull(name)).alias(name) for name in columns]


def check_not_null(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Return one report row per column, counting nulls as violations. Scans ``df`` once."""
    counts = df.agg(count("*").alias("checked_rows"), *null_counts(columns))
    return _build_report(
        counts.unpivot("checked_rows", None, "column_names", "violations"),
        table_name,
        "not_null",
    )


def check_unique(
    df: DataFrame, table_name: str, key_cols: Sequence[str], check_name: str = "unique"
) -> DataFrame:
    """Return one report row, counting each duplicated key as a violation. Keys containing a null are exempt."""
    is_duplicate = col("_copies") > 1
    for name in key_cols:
        is_duplicate &= isnotnull(name)
    counts = (
        df.groupBy(*key_cols)
        .agg(count("*").alias("_copies"))
        .agg(
            total("_copies").alias("checked_rows"),
            count_if(is_duplicate).alias("violations"),
        )
    )
    return _build_report(
        counts.withColumn("column_names", lit(",".join(key_cols))),
        table_name,
        check_name,
    )


def enforce_constraints(report: DataFrame) -> None:
    """Raise if any check in ``report`` failed. Inside a load, this prevents the load from being published."""
    if failed_checks := report.filter(~col("passed")).collect():
        raise ConstraintViolation(
            "; ".join(
                f"{check.table_name}: {check.check_name}({check.column_names}) "
                f"has {check.violations} violations"
                for check in failed_checks
            )
        )


def _build_report(counts: DataFrame, table_name: str, check_name: str) -> DataFrame:
    return counts.select(
        lit(table_name).alias("table_name"),
        lit(check_name).alias("check_name"),
        "column_names",
        "checked_rows",
        "violations",
        (col("violations") == 0).alias("passed"),
    )
