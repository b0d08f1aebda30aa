"""Window operations over the preceding rows of ordered groups that are too large for one task.

A standard window sends a whole group to one task. Here rows are range-partitioned on both the group
keys and the sort columns, which splits a large group into evenly sized *slices* regardless of skew.
The window runs within each slice and is combined with a one-row summary of the preceding slices.

``order_by`` should uniquely identify each row within its group. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    greatest,
    isnull,
    lit,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from flightmart.operators.joins import null_safe_join
from flightmart.sources.scratch import materialize


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    sliced = _range_partition(df, keys, order_by)
    slice_counts = sliced.groupBy(*keys, "_slice").count()
    with_carry = _with_carry(
        sliced, slice_counts, keys, F.sum("count").over(_preceding_slices_window(keys))
    )
    row_number = coalesce("_carry", lit(0)) + F.row_number().over(
        _current_slice_window(keys, order_by)
    )
    return with_carry.select(*df.columns, row_number.alias(output_col))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the maximum non-null ``value`` over the group's preceding rows, or null if none."""
    sliced = _range_partition(df, keys, order_by)
    slice_maxima = sliced.groupBy(*keys, "_slice").agg(F.max(value).alias("_peak"))
    with_carry = _with_carry(
        sliced, slice_maxima, keys, F.max("_peak").over(_preceding_slices_window(keys))
    )
    local_max = F.max(value).over(
        _current_slice_window(keys, order_by).rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_carry.select(
        *df.columns, greatest("_carry", local_max).alias(output_col)
    )


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with up to ``lookback`` preceding values, oldest first. ``value_col`` must be non-null."""

    def take_last(values: Column) -> Column:
        return reverse(F.slice(reverse(values), 1, lookback))

    sliced = _range_partition(df, keys, order_by)
    reverse_row_number = F.row_number().over(
        _current_slice_window(keys, [desc(name) for name in order_by])
    )
    slice_tails = (
        sliced.withColumn("_from_end", reverse_row_number)
        .filter(col("_from_end") <= lookback)
        .groupBy(*keys, "_slice")
        .agg(
            sort_array(collect_list(struct("_from_end", value_col)), asc=False)[
                value_col
            ].alias("_tail")
        )
    )
    preceding_tails = collect_list("_tail").over(
        _preceding_slices_window(keys).rowsBetween(-lookback, -1)
    )
    with_carry = _with_carry(
        sliced, slice_tails, keys, take_last(flatten(preceding_tails))
    )
    local_values = collect_list(value_col).over(
        _current_slice_window(keys, order_by).rowsBetween(-lookback, -1)
    )
    values = take_last(concat(coalesce("_carry", array()), local_values))
    return with_carry.select(*df.columns, values.alias(output_col))


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
) -> DataFrame:
    """Left join each row to the latest event with the same ``keys`` at or before the row's time.

    Ties on event time are broken by the greatest values of the remaining columns. Both sides are
    unioned into one timeline, so a row never matches more than one event.
    """
    payload_cols = [
        event_time,
        *(name for name in events.columns if name not in (*keys, event_time)),
    ]
    event_records = events.dropna(subset=[*keys, event_time]).select(
        *keys, col(event_time).alias("_at"), struct(*payload_cols).alias("_event")
    )
    timeline = (
        df.withColumn("_at", col(row_time))
        .unionByName(event_records, allowMissingColumns=True)
        .withColumns(
            {"_is_row": isnull("_event"), "_spread": xxhash64(*df.columns, "_event")}
        )
    )
    with_latest_event = with_preceding_max(
        timeline, keys, ["_at", "_is_row", "_spread"], col("_event"), "_seen"
    )
    return with_latest_event.filter("_is_row").select(*df.columns, "_seen.*")


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition into slices. Bounds are sampled, so materialize to give both later passes the same slices."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )


def _current_slice_window(
    keys: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(*order_by)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_carry(
    sliced: DataFrame, summaries: DataFrame, keys: Sequence[str], carry: Column
) -> DataFrame:
    """Add ``_carry``, the summary of the preceding slices, to every slice after a group's first.

    A range boundary splits at most one group, so there are fewer carry rows than shuffle partitions
    regardless of data size, which makes them safe to broadcast.
    """
    has_preceding_slice = count("*").over(_preceding_slices_window(keys)) > 0
    carry_rows = summaries.select(
        *keys, "_slice", carry.alias("_carry"), has_preceding_slice.alias("_continues")
    )
    return null_safe_join(
        sliced, broadcast(carry_rows.filter("_continues")), [*keys, "_slice"], "left"
    )
