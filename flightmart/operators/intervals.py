"""Aggregate the spans that overlap each probe interval, without enumerating the overlapping pairs.

A span overlaps a probe in exactly one of two ways: it *covers* the probe's start, or it starts
later, inside the probe. Both are point-in-range tests. The range is decomposed into aligned
power-of-two (dyadic) blocks and the point is expanded to the blocks containing it, so the two match
on exactly one block. Spans are pre-aggregated per block before that equi-join, so the cost per row
is logarithmic in the length of the longest interval, regardless of how many intervals overlap it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

_ENDS_PER_BLOCK = 16
_DENSITY_STEPS = 128


def aggregate_overlaps(
    probes: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return each probe that overlaps a span with the same ``keys``, with aggregates over those spans.

    A span overlaps a probe if ``span.start <= probe.end`` and ``span.end > probe.start``.

    Args:
        probes: Distinct rows with integer columns ``start <= end``.
        spans: Rows with integer ``start`` and ``end``, possibly reversed, and one column per measure.
        keys: Equi-join keys present on both sides; nulls never match.
        measures: The aggregate function for each measure column: ``F.sum``, ``F.min`` or ``F.max``.
    """
    start, end = col("start"), col("end")
    aggregates = [agg_func(name).alias(name) for name, agg_func in measures.items()]

    probe_bounds = probes.agg(F.min(start), F.max(end), F.max(end - start)).first()
    min_start, max_end, max_probe_length = (bound or 0 for bound in probe_bounds)
    spans = spans.filter((start <= max_end) & (end > min_start)).withColumns(
        {"start": greatest(start, lit(min_start)), "end": least(end, lit(max_end + 1))}
    )
    min_level, max_span_length = _finest_level_and_longest(spans)

    # Clip bounds to the block so that all spans covering it fully aggregate into one row. Only the
    # finest blocks can be partially covered, and a reversed span keeps its end for the overlap test.
    block_start = expr("shiftleft(_block, _level)")
    block_end = expr("shiftleft(_block + 1, _level)")
    span_range_blocks = _blocks_covering_range(
        spans, "start", "end - 1", min_level
    ).withColumns(
        {
            "_covers": lit(True),
            "_from": greatest(start, block_start),
            "_to": least(end, block_end),
        }
    )
    span_start_blocks = _blocks_containing_start(
        spans, min_level, max_probe_length
    ).withColumns(
        {
            "_covers": lit(False),
            "_from": when(col("_level") == min_level, start).otherwise(block_start),
            "_to": when(end < start, end).otherwise(max_end + 1),
        }
    )
    join_keys = ["_block", "_level", "_covers", *keys]
    block_aggregates = (
        span_range_blocks.unionByName(span_start_blocks)
        .groupBy(*join_keys, "_from", "_to")
        .agg(*aggregates)
    )

    probe_start_blocks = _blocks_containing_start(
        probes, min_level, max_span_length
    ).withColumn("_covers", lit(True))
    probe_range_blocks = _blocks_covering_range(
        probes, "start + 1", "end", min_level
    ).withColumn("_covers", lit(False))
    return (
        probe_start_blocks.unionByName(probe_range_blocks)
        .join(block_aggregates, join_keys)
        .filter("_from <= end AND _to > start AND _covers = (_from <= start)")
        .groupBy(*probes.columns)
        .agg(*aggregates)
    )


def _finest_level_and_longest(spans: DataFrame) -> tuple[int, int]:
    """Return the finest block level, sized so even the densest blocks hold few endpoints, and the longest span length."""
    percentiles_sql = f"array({', '.join(f'{step / _DENSITY_STEPS}D' for step in range(_DENSITY_STEPS + 1))})"
    span_count, max_span_length, *quantiles = spans.selectExpr(
        "count(*)",
        "max(end - start)",
        f"percentile_approx(start, {percentiles_sql})",
        f"percentile_approx(end, {percentiles_sql})",
    ).first()
    if not span_count:
        return 0, 0
    gaps = [
        upper - lower
        for cut_points in quantiles
        for lower, upper in pairwise(cut_points)
        if upper > lower
    ]
    block_length = (
        min(gaps, default=1) * _ENDS_PER_BLOCK // max(span_count // _DENSITY_STEPS, 1)
    )
    return _block_level(block_length), max_span_length


def _block_level(length: int) -> int:
    """Return the highest level whose block size, ``2 ** level``, fits within ``length``."""
    return max(length, 1).bit_length() - 1


def _blocks_containing_start(
    df: DataFrame, min_level: int, max_range_length: int
) -> DataFrame:
    """Explode each row into the blocks containing ``start``, one for each level that a range can use."""
    levels = sequence(
        lit(min_level), lit(max(min_level, _block_level(max_range_length)))
    )
    return df.withColumn("_level", explode(levels)).withColumn(
        "_block", expr("shiftright(bigint(start), _level)")
    )


def _blocks_covering_range(
    df: DataFrame, start_sql: str, end_sql: str, min_level: int
) -> DataFrame:
    """Explode each row into the disjoint blocks covering ``start_sql`` to ``end_sql``, inclusive.

    The cover consists of the finest block at each endpoint plus, at each level, the sibling of
    either endpoint's block if it lies between the two.
    """
    levels = f"sequence({min_level}, greatest({min_level}, int(ceil(log2(({end_sql}) - ({start_sql}) + 1)))))"
    low = f"shiftright(bigint({start_sql}), _level)"
    high = f"shiftright(bigint({end_sql}), _level)"
    blocks = f"""array(
        IF(_level = {min_level}, {low}, NULL),
        IF(_level = {min_level} AND {high} > {low}, {high}, NULL),
        IF({high} - {low} > 1 AND {low} & 1 = 0, {low} + 1, NULL),
        IF({high} - {low} > 1 AND {high} & 1 = 1, {high} - 1, NULL))"""
    return (
        df.withColumn(
            "_level", explode(expr(f"IF({start_sql} <= {end_sql}, {levels}, NULL)"))
        )
        .withColumn("_block", explode(expr(blocks)))
        .filter("_block IS NOT NULL")
    )
