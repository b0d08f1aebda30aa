"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor. It is removed when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from flightmart.session import is_local_mode
from flightmart.sources.files import Folder, literal_path

_APPLICATION_FOLDERS: WeakKeyDictionary[SparkContext, Folder] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return _get_application_folder(spark).new_child(purpose)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it when the context exits."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        _get_application_folder(spark).remove_if_own(path)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder on shared storage, by default from ``new_scratch_path``, and read it back.

    This truncates the lineage in a way that survives executor loss. It also replaces the planner's
    estimate with the actual size, so a later join broadcasts the result only if it really is small.
    """
    path = path or new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def _get_application_folder(spark: SparkSession) -> Folder:
    context = spark.sparkContext
    if context not in _APPLICATION_FOLDERS:
        path = Folder(spark, get_shared_root(spark)).new_temporary_child("flightmart")
        _APPLICATION_FOLDERS.setdefault(context, Folder(spark, path))
    return _APPLICATION_FOLDERS[context]
