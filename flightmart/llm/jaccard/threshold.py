"""Jaccard similarity threshold checks in integer arithmetic, for Spark columns and NumPy arrays."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

Counts = TypeVar("Counts", Column, np.ndarray)


class Threshold(NamedTuple):
    numerator: int
    denominator: int

    @classmethod
    def of(cls, min_similarity: float) -> Threshold:
        return cls(
            *Fraction(min_similarity).limit_denominator(10_000).as_integer_ratio()
        )

    def reached(self, count: Counts, total: Counts) -> Counts:
        return count * self.denominator >= total * self.numerator

    def links(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return self.reached(overlap, size + other_size - overlap)
