"""Table definitions and the validated write path used by every insert."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from threading import Thread

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmart.functions.times import timestamp
from flightmart.operators.constraints import ConstraintViolation, null_counts
from flightmart.operators.keys import has_repeated_keys, generate_keys
from flightmart.sources.files import Folder, literal_path

PARTITION_GLOB = "part=*"

_METRICS_TIMEOUT_SECONDS = 60


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@dataclass(frozen=True)
class WriteResult:
    """The written rows, read back from storage, and the metrics collected during the write."""

    rows: DataFrame
    count: int
    least_key: int | None = None
    greatest_key: int | None = None
    folders: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table's name, schema and constraints.

    Attributes:
        name: Qualified name in the form ``layer.table``.
        columns: Column names and their SQL types, in order.
        required: Non-nullable columns.
        identity: The surrogate key. It is non-nullable and unique, and generated when an insert omits it.
        stamped: Columns that default to the load timestamp when an insert omits them.
        defaults: Default values for other omitted columns. Columns without a default become null.
        partition: A low-cardinality partition expression. Each value is written to its own folder, so
            later updates only rewrite the affected partitions.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    identity: str | None = None
    stamped: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    partition: Callable[[], Column] | None = None

    @property
    def layer(self) -> str:
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet ``paths`` with the declared schema, or return an empty DataFrame if there are none."""
        if not paths:
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*map(literal_path, paths))

    def conform(self, df: DataFrame, now: datetime, last_key: int = 0) -> DataFrame:
        """Conform ``df`` to the table schema. Only missing columns are filled; existing nulls are preserved."""
        input_types = dict(df.dtypes)
        if unknown_columns := [
            name for name in input_types if name not in self.columns
        ]:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")

        def resolve_column(name: str) -> Column:
            if name in input_types:
                return col(name)
            if name == self.identity:
                return generate_keys(last_key)
            return (
                timestamp(now) if name in self.stamped else lit(self.defaults.get(name))
            )

        return df.select(
            *(
                (
                    name
                    if input_types.get(name) == data_type
                    else resolve_column(name).cast(data_type).alias(name)
                )
                for name, data_type in self.columns.items()
            )
        )

    def write(self, df: DataFrame, path: str) -> WriteResult:
        """Write a conformed ``df`` to the new folder ``path``, and raise if a required column contains nulls.

        Metrics are collected during the write to avoid a second scan.
        """
        key_columns = [self.identity] if self.identity else []
        required_columns = [*key_columns, *self.required]
        metric_exprs = [F.count("*").alias("_rows"), *null_counts(required_columns)]
        for key in key_columns:
            metric_exprs += [F.min(key).alias("_least"), F.max(key).alias("_greatest")]
        observation = Observation()
        folders = self._write_folders(df.observe(observation, *metric_exprs), path)
        written_df = self.read(df.sparkSession, *folders)
        metrics = (
            _get_observed_metrics(observation)
            or written_df.agg(*metric_exprs).first().asDict()
        )

        if null_columns := [name for name in required_columns if metrics[name]]:
            raise ConstraintViolation(
                f"{self.name}: null in required column {', '.join(null_columns)}"
            )
        return WriteResult(
            written_df,
            metrics["_rows"],
            metrics.get("_least"),
            metrics.get("_greatest"),
            folders,
        )

    def check_identity(self, df: DataFrame) -> None:
        """Raise if ``df`` contains duplicate surrogate keys."""
        if self.identity and has_repeated_keys(df, self.identity):
            raise ConstraintViolation(f"{self.name}: repeated {self.identity}")

    def _write_folders(self, df: DataFrame, path: str) -> tuple[str, ...]:
        if not self.partition:
            df.write.parquet(path)
            return (path,)
        df.withColumn("part", self.partition()).write.partitionBy("part").parquet(path)
        return tuple(Folder(df.sparkSession, path).glob(PARTITION_GLOB))


def _get_observed_metrics(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict on timeout.

    Metrics are delivered through Spark's listener bus, which drops events when overloaded.
    """
    metrics: dict = {}
    metrics_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(_METRICS_TIMEOUT_SECONDS)
    return metrics
