"""Jobs that load landing files into the raw table and refresh the marts from it.

Unless ``layout`` is given, it is inferred from each file's name. If a name matches no layout, or is
one that Spark would ignore, the load fails and leaves the raw table unchanged.
"""

from __future__ import annotations

from datetime import datetime

from flightmart.plans.audit.load_log import Job, RunClock, logged_load
from flightmart.plans.marts.jobs import FactOptions, rebuild_marts
from flightmart.sources.delimited import Layout
from flightmart.sources.landing import list_source_files, read_records
from flightmart.sources.warehouse import Warehouse
from flightmart.tables import RAW_FLIGHTS

LOAD_RAW = Job("sp_load_raw", "COPY_INTO", (RAW_FLIGHTS,))


def replace_raw(
    warehouse: Warehouse,
    landing: str,
    now: datetime | None = None,
    layout: Layout | None = None,
    file_name: str | None = None,
) -> str:
    """Overwrite the raw table from a landing directory or one file in it, log the load and return a status line.

    Previously loaded files are loaded again. Lines that cannot be parsed are skipped.
    """
    with logged_load(warehouse, LOAD_RAW, now) as load:
        written = load.replace(
            RAW_FLIGHTS, read_records(load.spark, landing, layout, file_name)
        )
    return _status_line(written.count)


def upsert_raw(
    warehouse: Warehouse,
    landing: str,
    now: datetime | None = None,
    layout: Layout | None = None,
) -> str:
    """Upsert a landing directory into the raw table by source file, log the load and return a status line.

    Reloading a file deletes its existing rows, even if the file now has no records. Only partitions
    that contain a reloaded file are rewritten. The upsert is idempotent.
    """
    with logged_load(warehouse, LOAD_RAW, now) as load:
        records = read_records(load.spark, landing, layout)
        load.delete(
            RAW_FLIGHTS, matching=list_source_files(records).toDF("_source_file")
        )
        written = load.append(RAW_FLIGHTS, records)
    return _status_line(written.count)


def refresh_warehouse(
    warehouse: Warehouse,
    landing: str,
    now: datetime | None = None,
    layout: Layout | None = None,
    options: FactOptions = FactOptions(),
) -> list[str]:
    """Overwrite the raw table from ``landing``, rebuild the marts from it, and return both status lines.

    Tables that do not exist yet are created with their declared schemas.
    """
    clock = RunClock(now)
    raw_status = replace_raw(warehouse, landing, clock.start, layout)
    return [raw_status, rebuild_marts(warehouse, now=clock.now(), options=options)]


def _status_line(row_count: int) -> str:
    return f"Loaded {row_count} rows into {RAW_FLIGHTS.name}"
