"""Write the load log: one entry per target table for every run, whether it succeeds or fails."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql.functions import lit

from flightmart.functions.times import seconds_between, timestamp, utc_now
from flightmart.sources.table import Table, create_local_df
from flightmart.sources.warehouse import ConcurrentLoadError, Load, Warehouse
from flightmart.tables import ETL_LOG

SUCCESS = "SUCCESS"
FAILED = "FAILED"


@dataclass(frozen=True)
class Job:
    """Job metadata recorded in the load log."""

    name: str
    operation: str
    targets: tuple[Table, ...]


class RunClock:
    """A clock that starts at a given time, by default the current UTC time, and advances in real time."""

    def __init__(self, start: datetime | None = None) -> None:
        self.start = start or utc_now()
        self._started = time.monotonic()

    def now(self) -> datetime:
        return self.start + timedelta(seconds=time.monotonic() - self._started)


@contextmanager
def logged_load(
    warehouse: Warehouse, job: Job, now: datetime | None = None
) -> Iterator[Load]:
    """Open a load and record its outcome in the load log.

    SUCCESS entries are published atomically with the tables. If the block fails, the target
    tables are left unchanged, FAILED entries are logged and the exception is re-raised.
    """
    clock = RunClock(now)
    try:
        with warehouse.load(clock.start) as load:
            yield load
            publish_with_log_entries(warehouse, load, job, clock)
    except Exception as error:
        with warehouse.load(clock.start) as failure_log_load:
            publish_with_log_entries(
                warehouse,
                failure_log_load,
                job,
                clock,
                error=f"{type(error).__name__}: {error}",
            )
        raise


def publish_with_log_entries(
    warehouse: Warehouse,
    load: Load,
    job: Job,
    clock: RunClock,
    error: str | None = None,
) -> None:
    """Publish ``load`` together with its log entries.

    All jobs share the log, so entries are appended last, after the slow checks. If a concurrent job
    still causes a write conflict on the log, only the entries are rewritten on retry.
    """
    load.check_keys()
    while True:
        load.catch_up(ETL_LOG, warehouse.release())
        _append_entries(load, job, clock, error)
        try:
            warehouse.publish(load)
            return warehouse.reclaim(set(load.new_folders))
        except ConcurrentLoadError as conflict:
            if conflict.names != [ETL_LOG.name]:
                raise


def _append_entries(load: Load, job: Job, clock: RunClock, error: str | None) -> None:
    """Append one entry per target of ``job``, all with the same start time, end time and duration."""
    targets = create_local_df(
        load.spark,
        [
            (
                table.layer.upper(),
                table.short_name,
                load.rows_written.get(table.name, 0),
            )
            for table in job.targets
        ],
        "layer string, table_name string, rows_affected bigint",
    )
    started_at = timestamp(clock.start)
    finished_at = timestamp(clock.now())
    run_metadata = {
        "job_name": lit(job.name),
        "operation": lit(job.operation),
        "status": lit(SUCCESS if error is None else FAILED),
        "error_message": lit(error),
        "started_at": started_at,
        "finished_at": finished_at,
        "execution_time_sec": seconds_between(started_at, finished_at),
    }
    load.append(ETL_LOG, targets.withColumns(run_metadata).coalesce(1))
