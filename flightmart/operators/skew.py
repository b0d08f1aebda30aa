"""Hot key detection, so that jobs incur the cost of splitting only for oversized groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightmart.session import get_shuffle_partitions

_MAX_HOT_KEYS = 50_000


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` that would each fill over half of an average shuffle partition.

    The result has at most twice as many keys as there are partitions. They are found by scanning
    the column once into a fixed-size sketch, without shuffling the keys.
    """
    max_keys = min(2 * get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS)
    row_count, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k(`{key}`, {max_keys}, {16 * max_keys})"
    ).first()
    return [
        value
        for value, frequency in top_keys
        if value is not None and frequency * max_keys > row_count
    ]
