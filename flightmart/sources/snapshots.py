"""Table snapshots for point-in-time reads (time travel)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flightmart.functions.times import as_utc, timestamp
from flightmart.sources.table import Table
from flightmart.sources.warehouse import Load, Warehouse

_TIME_FORMAT = "%Y%m%dT%H%M%S%f"


def create_snapshots(load: Load, *tables: Table) -> None:
    """Create zero-copy snapshots of the current state of ``tables`` in ``load``, at the load's timestamp."""
    for table in tables:
        load.clone(table, _get_snapshot_table(table, load.now))


@dataclass(frozen=True)
class Snapshots:
    """Manages a table's snapshots. Each is stored as a separate table, so a read scans only one snapshot."""

    warehouse: Warehouse
    table: Table
    retention: timedelta = timedelta(days=30)

    def times(self) -> list[datetime]:
        """Return the UTC timestamps of the stored snapshots, oldest first."""
        prefix = f"{self.table.name}@"
        names = (
            name for name in self.warehouse.release().tables if name.startswith(prefix)
        )
        return sorted(
            datetime.strptime(name.removeprefix(prefix), _TIME_FORMAT) for name in names
        )

    def store(self, df: DataFrame, snapshot_at: datetime) -> None:
        """Store ``df`` as a snapshot unless one already exists for ``snapshot_at``."""
        if as_utc(snapshot_at) not in self.times():
            with self.warehouse.load(snapshot_at) as load:
                load.replace(_get_snapshot_table(self.table, snapshot_at), df)

    def read(self, snapshot_at: datetime) -> DataFrame:
        """Read the snapshot with this exact timestamp, adding a ``snapshot_at`` column; empty if none exists."""
        df = self.warehouse.read(_get_snapshot_table(self.table, snapshot_at))
        return df.select(timestamp(snapshot_at).alias("snapshot_at"), "*")

    def as_of(self, as_of_time: datetime, now: datetime) -> DataFrame:
        """Read the latest snapshot at or before ``as_of_time``; empty if that time precedes the retention window."""
        is_retained = as_utc(as_of_time) >= as_utc(now) - self.retention
        return self.read(max(self._times_until(as_of_time), default=as_of_time)).filter(
            lit(is_retained)
        )

    def expire(self, now: datetime) -> list[datetime]:
        """Drop snapshots no longer needed for reads within the retention window and return their timestamps.

        The snapshot in effect at the start of the window is kept even though it is older. Files written
        by an earlier run are not deleted; ``Warehouse.unused_folders`` lists them.
        """
        expired_times = self._times_until(now - self.retention)[:-1]
        with self.warehouse.load(now) as load:
            for snapshot_at in expired_times:
                load.drop(_get_snapshot_table(self.table, snapshot_at))
        self.warehouse.reclaim()
        return expired_times

    def _times_until(self, cutoff: datetime) -> list[datetime]:
        return [
            snapshot_at for snapshot_at in self.times() if snapshot_at <= as_utc(cutoff)
        ]


def _get_snapshot_table(table: Table, snapshot_at: datetime) -> Table:
    return replace(table, name=f"{table.name}@{as_utc(snapshot_at):{_TIME_FORMAT}}")
