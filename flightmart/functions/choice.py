"""Aggregates that select one row per group.

A ranking window would send an entire group to one task. Partial aggregation runs before the
shuffle, so a hot key costs one row per task. Aggregates also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from flightmart.functions.times import interval_since_year_one


def top_ranked_row(columns: Sequence[str], *sort_keys: Column) -> Column:
    """Return a struct with the ``columns`` of the row that has the smallest ``sort_keys``.

    Ties are broken by ``columns`` in the given order, ascending with nulls last, so the result
    is independent of input order.
    """
    fields = [
        sort_key.alias(f"_rank_{position}")
        for position, sort_key in enumerate(sort_keys)
    ]
    for name in columns:
        fields += [isnull(name).alias(f"_no_{name}"), name]
    return F.min(struct(*fields))


def latest_row(columns: Sequence[str], timestamp_col: str = "_loaded_at") -> Column:
    """Return the ``top_ranked_row`` struct for the row with the latest ``timestamp_col``."""
    return top_ranked_row(columns, -interval_since_year_one(col(timestamp_col)))


def struct_field_paths(struct_col: str, columns: Sequence[str]) -> list[str]:
    """Return the dotted paths that select ``columns`` from ``struct_col``."""
    return [f"{struct_col}.{name}" for name in columns]
