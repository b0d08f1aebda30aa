"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task keeps only its
    local top ``k`` per group before the shuffle, so no task receives a whole group.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("place"), *other_cols).filter(
        col("place") <= k
    )
