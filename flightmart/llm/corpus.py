"""Schemas and readers for a data folder's text tables, and the train/test split of their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from flightmart.sources.datasets import dataset_path
from flightmart.sources.files import literal_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table from a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(dataset_path(data_dir, name))
    )


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
