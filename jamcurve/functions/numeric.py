"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits kept before the final half-even rounding: values within 1e-9 of a
# tie count as the tie, so the result does not depend on the order in which
# partial sums were added across partitions.
STABLE_DIGITS = 9


def round_half_even(x: Column, scale: int) -> Column:
    """Round to ``scale`` decimals, exact halves to the even digit."""
    return F.bround(F.bround(x, STABLE_DIGITS), scale)
