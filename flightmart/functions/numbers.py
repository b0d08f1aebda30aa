"""Numeric parsing, plus the sum and percentage expressions shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"


def try_parse_long(text: Column) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero. Return null if invalid or on overflow."""
    return when(
        text.rlike(_DECIMAL_NUMBER), text.try_cast("decimal(38,0)").try_cast("bigint")
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage to one decimal place. Decimal arithmetic ensures half-up rounding: 1 of 16 is 6.3."""
    return F.round(
        try_divide(numerator.cast("decimal(19,0)") * 100, denominator), 1
    ).cast("double")


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, amount: Column | int = 1) -> Column:
    """Sum ``amount`` over the rows that meet ``condition``. Other rows count as 0; empty input returns null."""
    return F.sum(when(condition, amount).otherwise(0))
