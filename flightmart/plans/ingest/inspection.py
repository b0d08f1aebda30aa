"""Report rejected and malformed lines. Inputs have columns ``source_file``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    when,
)

from flightmart.functions.numbers import try_parse_long
from flightmart.operators.joins import union_all
from flightmart.sources.delimited import (
    NULL_TOKENS,
    Layout,
    reject_reason,
    split_fields,
    unquote,
)
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Warehouse

REJECTED_LINES = Table(
    "audit.rejected_lines",
    {
        "source_file": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
    },
)


def rejected_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines a load rejects, with their source file, line number and rejection reason."""
    return (
        _classify_lines(lines, layout)
        .filter("reason IS NOT NULL")
        .select(*REJECTED_LINES.columns)
    )


def quarantine_rejected_lines(
    warehouse: Warehouse, lines_by_layout: Mapping[Layout, DataFrame]
) -> DataFrame:
    """Overwrite the quarantine table with the ``rejected_lines`` of each layout, and return it."""
    rejected = union_all(
        rejected_lines(lines, layout) for layout, lines in lines_by_layout.items()
    )
    with warehouse.load() as load:
        return load.replace(REJECTED_LINES, rejected).rows


def ragged_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return lines that load despite a wrong field count, so their values may be in the wrong columns."""
    field_counts = _classify_lines(lines, layout).select(
        lit(layout.name).alias("layout"),
        "source_file",
        "line_no",
        array_size("fields").alias("field_count"),
        "line_text",
    )
    return field_counts.filter(col("field_count") != len(layout.fields))


def file_report(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count each file's rejected lines, and its loaded lines with a wrong field count or unparseable age."""
    expected_field_count = len(layout.fields)
    parsed = _classify_lines(lines, layout).withColumns(
        {
            "width": array_size("fields"),
            "age": unquote(get("fields", layout.fields.index("age"))),
        }
    )
    age = col("age")
    return parsed.groupBy(lit(layout.name).alias("layout"), "source_file").agg(
        count_if("is_data").alias("data_lines"),
        count("reason").alias("rejected"),
        count("width").alias("loaded"),
        count_if(col("width") < expected_field_count).alias("short_rows"),
        count_if(col("width") > expected_field_count).alias("long_rows"),
        count_if(~age.isin(*NULL_TOKENS) & try_parse_long(age).isNull()).alias(
            "bad_ages"
        ),
    )


def _classify_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add either a rejection ``reason`` or the parsed ``fields`` to each non-header line."""
    line = col("line_text")
    is_data = col("is_data")
    return (
        lines.withColumn("is_data", col("line_no") != 1)
        .withColumn("reason", when(is_data, reject_reason(line, layout)))
        .withColumn(
            "fields", when(is_data & isnull("reason"), split_fields(line, layout))
        )
    )
