"""Helpers for inspecting executed Spark query plans."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return the shuffle exchange nodes in its final physical plan."""
    df.collect()
    return [
        node
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_shuffle_nodes(df)
    )


def walk_plan(node) -> Iterator:
    """Yield a plan node and all its descendants in pre-order."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from walk_plan(node.children().apply(index))
