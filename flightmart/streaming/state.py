"""Building blocks for streaming jobs: deduplication and upsert tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, max_by, struct

from flightmart.sources.table import Table
from flightmart.sources.warehouse import Load, Release, Warehouse


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, however late its duplicates arrive. Requires output mode ``update``.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation
    merges them before the shuffle. A row is new exactly when its first and last batch times are equal.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``key``. Upsert cost scales with batch size, not table size.

    An upsert appends its rows under a new revision, and reads keep the latest revision per key.
    Every ``compact_every`` upserts, the table is compacted to remove superseded rows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    compact_every: int = 32

    @property
    def revisions(self) -> Table:
        columns = {**self.columns, "_revision": "bigint", "_deleted": "boolean"}
        return Table(self.name, columns, defaults={"_deleted": False})

    def read(self, source: Warehouse | Release) -> DataFrame:
        """Return the table's current rows from ``source``."""
        return self.resolve(source.read(self.revisions))

    def resolve(self, revisions_df: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding keys whose latest revision is a tombstone."""
        values = struct(
            "_deleted", *(name for name in self.columns if name not in self.key)
        )
        latest_df = revisions_df.groupBy(*self.key).agg(
            max_by(values, "_revision").alias("latest")
        )
        return (
            latest_df.select(*self.key, "latest.*")
            .filter("NOT _deleted")
            .select(*self.columns)
        )

    def upsert(self, load: Load, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have at most one row per key. A true ``_deleted`` deletes the key."""
        load.positions[self.name] = revision = load.positions.get(self.name, 0) + 1
        load.append(self.revisions, updates_df.withColumn("_revision", lit(revision)))
        if revision % self.compact_every == 0:
            load.replace(
                self.revisions, self.read(load).withColumn("_revision", lit(revision))
            )
