"""Join and union helpers. None forces a broadcast; Spark chooses one when a side is small enough."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the join keys from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to an aggregate grouped by ``on``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    The join would otherwise reuse the aggregate's partitioning, leaving the hot key in a single
    task. The rebalance hint prevents that and gives Spark the aggregate's actual size.
    """
    return df.join(summary.hint("rebalance"), list(on), how)
