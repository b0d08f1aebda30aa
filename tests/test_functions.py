from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from flightmart.functions.choice import struct_field_paths, latest_row
from flightmart.functions.numbers import percent, try_parse_long
from flightmart.functions.times import (
    microseconds_since_year_one,
    seconds_between,
    timestamp,
    try_to_date,
)
from flightmart.sources.table import create_local_df
from tests.compare import assert_rows_equal


def reference_parse_date(text: str | None) -> date | None:
    parts = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return parts and date(int(parts[3]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


def test_try_to_date_matches_reference_parser(spark):
    date_parts = [f"{number:0{width}}" for number in range(33) for width in (1, 2)]
    date_strings = [
        f"{month}/{day}/{year}"
        for month in date_parts
        for day in date_parts
        for year in (1582, 2023, 2024)
    ]
    date_strings += [f"2/29/{year:04}" for year in range(10_000)]
    date_strings += [
        None,
        "",
        "1/1/0000",
        "6/8/23",
        "06-08-2023",
        "6/8/2023 10:00",
        " 6/8/2023",
        "6/8/2023\n",
    ]
    date_strings += ["006/8/2023", "6/8/20233", "6/8/+2023", "٦/٨/٢٠٢٣", "6/8/٢٠٢٣"]
    parsed_df = create_local_df(
        spark, [(text,) for text in date_strings], "text string"
    ).select("text", try_to_date(col("text")))
    assert_rows_equal(
        parsed_df, [(text, reference_parse_date(text)) for text in date_strings]
    )


def test_try_parse_long_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {
        "41.5": 42,
        "-41.5": -42,
        "41.49": 41,
        ".5": 1,
        "5.": 5,
        "+3": 3,
        "0" * 50 + "7": 7,
        "0." + "4" * 50: 0,
    }
    expected |= {"9223372036854775807.4": 2**63 - 1, "-9223372036854775808.4": -(2**63)}
    expected |= dict.fromkeys(
        [
            "9223372036854775807.5",
            "9" * 60,
            "",
            ".",
            "abc",
            "41 yrs",
            "1e2",
            "NaN",
            "٤٢",
            None,
        ]
    )
    input_df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert_rows_equal(
        input_df.select("text", try_parse_long(col("text"))), expected.items()
    )


def test_percent_rounds_half_up(spark):
    pairs = [
        (count, total) for total in (1, 3, 16, 80, 2000) for count in range(total + 1)
    ] + [(2**62, 2**63 - 1)]
    expected = [
        (
            count,
            total,
            float(
                (Decimal(100 * count) / total).quantize(Decimal("0.1"), ROUND_HALF_UP)
            ),
        )
        for count, total in pairs
    ]
    counts_df = create_local_df(spark, [*pairs, (0, 0)], "part bigint, whole bigint")
    assert_rows_equal(
        counts_df.select("*", percent(col("part"), col("whole"))),
        [*expected, (0, 0, None)],
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_count_unit_boundaries_in_any_session_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    intervals = [
        (
            datetime(2024, 1, 1, 0, 0, 0, 900_000),
            datetime(2024, 1, 1, 0, 0, 1, 100_000),
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 900_000),
            datetime(1970, 1, 1, 0, 0, 0, 100_000),
        ),
        (datetime(2024, 3, 10, 3, 30), datetime(2024, 3, 10, 2, 30)),
        (
            datetime(2024, 1, 1, 9, tzinfo=timezone(timedelta(hours=9))),
            datetime(2024, 1, 1),
        ),
    ]
    seconds = [
        seconds_between(timestamp(start), timestamp(end)) for start, end in intervals
    ]
    micros = [
        microseconds_since_year_one(timestamp(end))
        - microseconds_since_year_one(timestamp(start))
        for start, end in intervals
    ]
    assert_rows_equal(
        spark.range(1).select(*seconds, *micros),
        [(1, 1, -3600, 0, 200_000, 200_000, -3_600_000_000, 0)],
    )


def test_latest_row_selects_entire_row_and_breaks_ties_ascending_nulls_last(spark):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [
        (1, earlier, "a", 1),
        (1, later, None, None),
        (2, later, None, 1),
        (2, later, "b", None),
        (2, later, "b", 9),
    ]
    latest_df = (
        create_local_df(
            spark, rows, "id int, _loaded_at timestamp_ntz, name string, age int"
        )
        .groupBy("id")
        .agg(latest_row(["name", "age"]).alias("row"))
    )
    assert_rows_equal(
        latest_df.select("id", *struct_field_paths("row", ["name", "age"])),
        [(1, None, None), (2, "b", 9)],
    )
