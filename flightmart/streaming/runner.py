"""Streaming file sources and sinks with exactly-once semantics.

Each job takes a trigger interval, ``every``. If omitted, the job processes the available data and
stops, which suits scheduled runs. With an interval such as ``"5 minutes"`` it keeps running.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightmart.session import get_shuffle_partitions
from flightmart.sources.files import STREAM_OPTIONS, literal_path
from flightmart.sources.warehouse import Load, Warehouse

_STREAM_START_LOCK = threading.Lock()


def read_feed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet files added anywhere under ``path`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .options(**STREAM_OPTIONS)
        .parquet(literal_path(path))
    )


def start_folder_sink(
    stream_df: DataFrame,
    path: str,
    every: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append ``stream_df`` to a Parquet directory that downstream jobs can read with ``read_feed``."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start_query(stream_df.sparkSession, writer, f"{path}/_checkpoint", every)


def start_warehouse_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Load, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch of ``stream_df`` in a separate warehouse load.

    The batch ID is committed with the load as the position of ``name``, so replaying a batch after
    a restart is idempotent. Directories that the stream wrote and then superseded are reclaimed
    one batch later, which gives active readers a grace period to finish.
    """
    superseded: set[str] = set()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal superseded
        with warehouse.load() as load:
            committed_id = load.positions.get(name, -1)
            if batch_id == committed_id:
                # A replayed batch must still be evaluated so that the state store advances.
                batch_df.write.format("noop").mode("append").save()
            elif batch_id == committed_id + 1:
                load.positions[name] = batch_id
                write_batch(load, batch_df)
            else:
                raise RuntimeError(
                    f"{name}: the checkpoint is at batch {batch_id}, the warehouse at {committed_id}"
                )
        warehouse.reclaim(superseded)
        superseded = load.superseded

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(
        stream_df.sparkSession,
        writer,
        f"{warehouse.location}/_checkpoints/{name}",
        every,
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _stream_defaults(spark):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a streaming query copies at startup.

    State grows with the data, so it is stored in RocksDB on executor disks rather than on the heap.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
