"""Tests for reading landing files. The malformed lines are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import col, transform, when

from flightmart.sources import landing
from flightmart.sources.delimited import (
    CSV,
    TSV,
    parse_lines,
    reject_reason,
    split_fields,
    unquote,
)
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal
from tests.samples import write_landing_files


def reference_parse_line(
    line: str, delimiter: str
) -> tuple[str | None, list[str] | None]:
    """Parse a line, returning ``(reason, None)`` if it is rejected and ``(None, fields)`` otherwise."""
    if not line.strip(" "):
        return "blank", None
    fields, rest = [], line + delimiter
    while rest := rest.lstrip(" "):
        if not rest.startswith('"'):
            text, _, rest = rest.partition(delimiter)
            fields.append(text.rstrip(" "))
            continue
        text, rest = "", rest[1:]
        while rest.startswith('""') or not rest.startswith('"'):
            if not rest:
                return "unclosed_quote", None
            text = text + rest[0]
            rest = rest[2:] if rest.startswith('""') else rest[1:]
        trailing, _, rest = rest[1:].partition(delimiter)
        if trailing.strip(" "):
            return "text_after_quote", None
        fields.append(text)
    return None, fields


@pytest.mark.parametrize("layout", [CSV, TSV], ids=lambda layout: layout.name)
def test_line_splitting_matches_reference_parser(spark, layout):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a ",\t', repeat=length)
    ]
    lines += [
        '"' + 'a""' * 20_000 + '"',
        f'"a"{layout.delimiter}' * 20_000,
        " " * 50_000 + '"',
    ]
    line_col = col("line")
    reason_col = reject_reason(line_col, layout)
    fields_col = when(
        reason_col.isNull(), transform(split_fields(line_col, layout), unquote)
    )
    lines_df = create_local_df(spark, [(text,) for text in lines], "line string")
    assert_rows_equal(
        lines_df.select(line_col, reason_col, fields_col),
        [(text, *reference_parse_line(text, layout.delimiter)) for text in lines],
    )


def test_fields_map_by_position_and_null_tokens_become_null(spark):
    lines = ['1, "NULL" ,null,N/A,"",41.5," n/a "', "2,Null", "3" + ",x" * 20]
    lines_df = create_local_df(
        spark, [("f", text) for text in lines], "source_file string, line_text string"
    )
    assert_rows_equal(
        parse_lines(lines_df, CSV).select(*CSV.fields[:7], "ticket_type"),
        [
            ("1", None, None, None, None, 42, " n/a ", None),
            ("2", "Null", None, None, None, None, None, None),
            ("3", "x", "x", "x", "x", None, "x", "x"),
        ],
    )


def test_skips_only_first_line_of_each_file(spark, tmp_path):
    files = {
        "a b+100%.csv": "head\r\none\r\nhead\r\nc\rr",
        "blank.csv": "\nkept\n\t\t\n\n",
        "only.csv": "head\n",
    }
    assert_rows_equal(
        landing.read_lines(spark, write_landing_files(tmp_path, files)),
        [("a b+100%.csv", text) for text in ("one", "head", "c\rr")]
        + [("blank.csv", text) for text in ("kept", "\t\t", "")],
    )


def test_list_source_files_returns_files_present_at_read_time(spark, tmp_path):
    files = {"a b+100%.csv": "head\none", "only.csv": "head\n", "no bytes.csv": ""}
    lines_df = landing.read_lines(spark, write_landing_files(tmp_path, files))
    write_landing_files(tmp_path, {"too late.csv": "head\ntwo"})
    assert_rows_equal(landing.list_source_files(lines_df), [(name,) for name in files])
    assert_rows_equal(lines_df, [("a b+100%.csv", "one")])


def test_file_name_is_not_treated_as_glob(spark, tmp_path):
    folder = write_landing_files(
        tmp_path, {"day [1].csv": "head\nthis", "day 1.csv": "head\nother"}
    )
    assert_rows_equal(
        landing.read_lines(spark, folder, "day [1].csv"), [("day [1].csv", "this")]
    )


def test_reads_files_split_across_partitions_and_arrow_batches(
    spark, tmp_path, configure, many_partitions
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.execution.arrow.maxBytesPerBatch": "200",
        }
    )
    line_counts = {"long.csv": 900, "short.csv": 3, "tiny.csv": 1, "other.csv": 20}
    folder = write_landing_files(
        tmp_path,
        {
            name: "\n".join(map(str, range(1, count + 1)))
            for name, count in line_counts.items()
        },
    )
    numbered_lines = [
        (name, line_no, str(line_no))
        for name, count in line_counts.items()
        for line_no in range(1, count + 1)
    ]
    assert_rows_equal(landing.read_numbered_lines(spark, folder), numbered_lines)
    assert_rows_equal(
        landing.read_lines(spark, folder),
        [(name, text) for name, line_no, text in numbered_lines if line_no > 1],
    )


def test_restore_files_round_trips_archived_lines(spark, tmp_path):
    lines = [
        ("long one.csv", line_no, f" line {line_no}\r") for line_no in range(1, 200)
    ]
    lines += [
        ("no header.csv", 5, "kept"),
        ("_é/:*%20+.csv", 1, "head"),
        ("_é/:*%20+.csv", 2, ""),
    ]
    archive_df = create_local_df(
        spark, lines, "source_file string, line_no bigint, line_text string"
    )
    landing.restore_files(archive_df, str(tmp_path), lines_per_part=10)

    part_files = list((tmp_path / "source_file=long one.csv").glob("part-*"))
    assert len(part_files) > 1
    assert all(
        part_file.read_bytes().startswith(b" line 1\r\r\n") for part_file in part_files
    )
    assert_rows_equal(
        landing.read_lines(spark, str(tmp_path)),
        [(name, text) for name, line_no, text in lines if line_no > 1],
    )


def test_reads_multiline_quoted_fields(spark, tmp_path):
    folder = write_landing_files(
        tmp_path, {"two records.csv": 'head\n1, " a,\n""b""\\" ,"N/A",,x,"41.5"\n2\n'}
    )
    records_df = landing.read_multiline_records(spark, folder, CSV)
    assert_rows_equal(
        records_df.select(*CSV.fields[:6], "_source_file"),
        [
            ("1", ' a,\n"b"\\', None, None, "x", 42, "two records.csv"),
            ("2", *[None] * 5, "two records.csv"),
        ],
    )
