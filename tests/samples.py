"""Test data builders. All passengers, users and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.datasets import SCHEMAS, dataset_path
from flightmart.sources.delimited import CSV, TSV, Layout
from flightmart.sources.table import create_local_df
from flightmart.tables import RAW_FLIGHTS

NOW = datetime(2024, 2, 15)

GOLDEN_FILE = """\
n,id,first,last,gender,age,nat,airport,cc,country,cont,continent,date,code,pilot,status,ticket
1,P1, Aki ,Mori,female,30,Japan,Narita,jp,Japan,asia,Asia,06/08/2022,NRT,Lee,On Time,Economy
2,P1,Aki,Mori,FEMALE,30,Japan,Narita,JP,Japan,ASIA,Asia,6/9/2022,NRT,Lee,Delayed,Economy
3,P2,Bo,Ray,Male,abc,N/A,"Kennedy, NY",US,United States,NAM,North America,07/01/2022,JFK,Kim,On Time,Business,extra
4,P3,Cy,Fox,Male,41,France,Orly,FR,France,EU,Europe,02/30/2022,ORY,Kim,On Time,Economy
5,NULL,Di,Poe,Female,22,Peru,Lima,PE,Peru,SAM,South America,07/02/2022,LIM,Kim,Delayed,Economy
6,P4,Ed,Ng,Male,50,Japan,null,JP,Japan,ASIA,Asia,07/03/2022,,Lee,On Time,Economy
7,P5,Flo,Oz,Female,28,India,Delhi,IN,India,AS,Asia,07/04/2022,DEL,Roy,Cancelled
8,P6,Gus,Yi,Male,35,Chile,North Field,CL,Chile,,,07/05/2022,DUP,Roy,On Time,Economy
9,P7,Hal,Wu,Male,36,Chile,South Field,CL,Chile,SAM,South America,07/06/2022,DUP,Roy,on time,Economy
10,P2,Bo,Ray,Male,,null,Narita,JP,Japan,ASIA,Asia,07/07/2022,NRT,Lee,On Time,Economy
"""

DEFAULT_RECORD = {
    "row_no": "1",
    "passenger_id": "P1",
    "first_name": "Aki",
    "last_name": "Mori",
    "gender": "FEMALE",
    "age": 30,
    "nationality": "Japan",
    "airport_name": "Narita",
    "airport_country_code": "JP",
    "country_name": "Japan",
    "airport_continent": "ASIA",
    "continents": "Asia",
    "departure_date": "6/8/2023",
    "arrival_airport": "NRT",
    "pilot_name": "Lee",
    "flight_status": "On Time",
    "ticket_type": "Economy",
    "passenger_status": None,
    "_loaded_at": datetime(2023, 6, 9),
    "_source_file": "first file.csv",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a raw flights DataFrame with one row per override dict, applied to ``DEFAULT_RECORD``."""
    return create_local_df(
        spark,
        [tuple((DEFAULT_RECORD | override).values()) for override in overrides],
        RAW_FLIGHTS.schema,
    )


def write_landing_files(folder: Path, files: dict[str, str]) -> str:
    """Write text files without newline translation and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every dataset as Parquet and return the folder path. Datasets missing from ``tables`` are empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), dataset_path(folder, name)
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with many ties, nulls, duplicates, boundary values and skewed keys."""
    rng = random.Random(seed)
    records = [_generate_record(rng) for _ in range(400)]
    records += records[:1] * 40 + rng.sample(records, 30)
    prior_records = rng.sample(records, 250) + [
        record | {"flight_status": "Delayed"} for record in records[:60]
    ]
    query_history = [_generate_query(rng, query_no) for query_no in range(400)]
    return {
        "raw_flights": [tuple(record.values()) for record in records],
        "raw_flights_prior": [
            tuple(record.values())
            for record in prior_records + [_generate_record(rng)] * 3
        ],
        "csv_lines": _generate_lines(
            rng, CSV, ["a b.csv", "_é 100%+[1]/=.csv", "", "header only.csv"]
        ),
        "tsv_lines": _generate_lines(
            rng, TSV, ["old one.tsv", "a b.csv", "nothing.tsv"]
        ),
        "passenger_versions": [
            _generate_passenger_version(rng, 3 * i - 9) for i in range(160)
        ],
        "etl_log": [
            _generate_log_entry(rng, log_id) for log_id in rng.sample(range(900), 240)
        ],
        "query_history": query_history + rng.sample(query_history, 60),
        "entitlements": [
            ("role_a", "ASIA", None),
            ("ROLE_A", "ASIA", False),
            ("ROLE_A", "nam", False),
            ("Rôle b/c", "NAM", False),
            ("Rôle b/c", None, True),
            ("", "", False),
            ("IDLE", None, False),
            (None, "EU", True),
        ],
        "access_policies": [("RAP", "S", "FLIGHT_DB", None)] * 2
        + [("X", "S", "flight_db", "()"), (None,) * 4],
        "policy_bindings": [
            ("RAP", "dim_airports", "C"),
            ("RAP", None, None),
            ("X", "FACT_FLIGHTS", ""),
            (None,) * 3,
        ],
    }


def _generate_record(rng: random.Random) -> dict:
    edge_cases = {
        "row_no": [None, "", "N/A"],
        "first_name": [
            None,
            "",
            " Aki ",
            "\tAki",
            "Aki\xa0",
            'A "k", i',
            "two\nlines",
            "a\\",
            "a\r\nb",
            "\U0001f600",
            "￮",
        ],
        "gender": [None, " female", "non précisé"],
        "age": [None, -1, 17, 18, 120, 121],
        "airport_name": [None, " Narita", "narita", "x" * 2100],
        "airport_continent": [None, " nam", "NAM", "AS", " "],
        "pilot_name": [None, "Kim ", "Kim", "NULL"],
        "flight_status": [None, " On Time ", "on time", "Delayed", "Cancelled"],
        "ticket_type": [None, "First ", "Business"],
        "passenger_status": [" Gold "],
    }
    edge_case_dates = [
        None,
        "2/29/2023",
        "2/29/2024",
        "1/1/0001",
        "1/1/0000",
        "12/31/9999",
        " 6/8/2023",
        "6/8/2023\n",
        "6/8/23",
    ]
    valid_dates = [
        template.format(day)
        for template in ("12/{}/2023", "01/{}/2024", "2/{}/2024")
        for day in (1, 2, "03", 28)
    ]
    load_times = [
        datetime(2023, 12, 31, 23, 59, 59, 999999),
        *(datetime(2024, 1, day) for day in (1, 15, 16, 29)),
        NOW,
    ]
    return DEFAULT_RECORD | {
        **{
            column: rng.choice(values)
            for column, values in edge_cases.items()
            if rng.random() < 0.12
        },
        "last_name": (
            f"L{rng.randrange(400)}" if rng.random() < 0.1 else f"M{rng.randrange(2)}"
        ),
        "passenger_id": rng.choice(
            [
                None,
                "",
                " P1",
                "p1",
                *["P1"] * 8,
                *(f"Q{rng.randrange(60)}" for _ in range(14)),
            ]
        ),
        "arrival_airport": rng.choice(
            [
                None,
                " ",
                "nrt",
                " NRT ",
                "NRT",
                *(f"A{rng.randrange(25)}" for _ in range(6)),
            ]
        ),
        "country_name": rng.choice(["Japan"] * 20 + [None, *"abcdefghijkl"]),
        "departure_date": rng.choice(
            edge_case_dates if rng.random() < 0.2 else valid_dates
        ),
        "_loaded_at": rng.choice(load_times),
        "_source_file": rng.choice(
            ["a b.csv", "A B.csv", "header only.csv", "other.csv"]
        ),
    }


def _generate_lines(
    rng: random.Random, layout: Layout, file_names: list[str]
) -> list[tuple]:
    """Generate numbered lines for each file. The first file has a blank header; the last has only a header."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return rng.choice(
            [text, text, f" {text} ", ' "{}" '.format(text.replace('"', '""'))]
        )

    def generate_line() -> str:
        ages = [
            "41.5",
            "-41.5",
            ".5",
            "+7",
            "1e2",
            "41 yrs",
            "9223372036854775807.4",
            "9223372036854775807.5",
            "null",
        ]
        record = _generate_record(rng) | (
            {"age": rng.choice(ages)} if rng.random() < 0.3 else {}
        )
        fields = [format_field(record[name]) for name in layout.fields]
        base_line = layout.delimiter.join(
            (fields + ["extra", ""])[: rng.choice([17] * 8 + [1, 6, 18, 19])]
        )
        malformed_lines = [
            "",
            "  ",
            "\t",
            "\t" * 16,
            ",",
            f'{base_line}{layout.delimiter}"open',
            f'"a" {base_line}',
            f"{base_line}\r",
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.2 else base_line

    return [
        (
            name,
            line_no,
            NOW - timedelta(days=rng.randrange(900)),
            generate_line() if line_no > 1 else "header" * file_index,
        )
        for file_index, name in enumerate(file_names)
        for line_no in range(1, 2 if name == file_names[-1] else 50)
    ]


def _generate_passenger_version(rng: random.Random, passenger_key: int) -> tuple:
    start_times = [
        datetime(2023, 12, 1),
        datetime(2023, 12, 2),
        datetime(2024, 1, 1),
        datetime(2024, 1, 3),
        NOW,
    ]
    timestamps = [
        None,
        *start_times,
        *(start + timedelta(microseconds=1) for start in start_times),
        datetime(1900, 1, 1),
    ]
    passenger_id = rng.choice(
        ["P1", "P1", "", "gone", f"Q{rng.randrange(20)}", f"Q{rng.randrange(20)}"]
    )
    attributes = (
        "Aki",
        f"M{rng.randrange(2)}",
        rng.choice(["FEMALE"] * 5 + [None]),
        30,
        "Japan",
    )
    validity = (
        rng.choice(timestamps),
        rng.choice(timestamps + [None] * 4),
        rng.choice([True, True, False, None]),
    )
    return (passenger_key, passenger_id, *attributes, *validity)


def _generate_timestamp(rng: random.Random) -> datetime:
    base_time = rng.choice([datetime(2024, 1, 15, 23), datetime(2024, 1, 31, 23)])
    return base_time + timedelta(
        minutes=rng.choice([0, 5, 30, 55, 60, 65, 95]),
        microseconds=rng.choice([0, 0, 1, 900_000]),
    )


def _generate_duration(rng: random.Random) -> timedelta:
    return timedelta(
        seconds=rng.choice([0, 0.2, 1, 300, 300, 1800, -300] * 4 + [400 * 86400])
    )


def _generate_log_entry(rng: random.Random, log_id: int) -> tuple:
    start_time = _generate_timestamp(rng)
    table = rng.choice(["fact_flights", "fact_flights", "Fact_Flights", "dim_airports"])
    status_and_error = (
        rng.choice(["SUCCESS"] * 4 + ["FAILED", "success"]),
        rng.choice([None, "out of\nspace"]),
    )
    rows_affected = rng.choice([0, 49, 50, 100, 100, 100, 200, 201])
    return (
        log_id,
        "job",
        "MARTS",
        table,
        "INSERT",
        rows_affected,
        *status_and_error,
        start_time,
        start_time + _generate_duration(rng),
        None,
    )


def _generate_query(rng: random.Random, query_no: int) -> tuple:
    start_time = _generate_timestamp(rng)
    return (
        f"q{query_no}",
        rng.choice(
            [
                "SVC",
                "SVC",
                "svc",
                None,
                "",
                f"U{rng.randrange(12)}",
                f"U{rng.randrange(12)}",
            ]
        ),
        rng.choice([None, "role_a", "ROLE_A", "IDLE", "PUBLIC"]),
        rng.choice(["FLIGHT_DB"] * 8 + ["flight_db", None]),
        "MARTS",
        rng.choice(
            [None, "FACT_FLIGHTS", "fact_flights", "DIM_AIRPORTS", "NEVER_LOADED"]
        ),
        "SELECT 1",
        start_time,
        rng.choice([None, *[start_time + _generate_duration(rng)] * 5]),
        *(rng.choice([None, 0, -1, rng.randrange(1000)]) for _ in range(3)),
        rng.choice(["SUCCESS"] * 4 + ["FAIL"] * 3 + ["fail", None]),
    )
